"""Handling for dates that complete more than once in a batch, e.g. when an exchange resends a whole day.

Each completion depends on the previous one, so the quotes for these few investor-days are processed sequentially:
as a fold over an array or, if a day has too many quotes for an array, as a sorted stream.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lag

from markbook.operators.sequences import with_preceding_max
from markbook.operators.skew import (
    apply_bloom_filter,
    find_skewed_keys,
    fan_out,
    salted_join,
)
from markbook.schemas import INVESTOR_DAY_KEY, TICKER_DAY_KEY
from markbook.sources.scratch import checkpoint, checkpoint_with_flags
from markbook.streaming.buffers import COMPLETION_KEY, COMPLETIONS_SCHEMA

# Maximum number of arrivals per investor-day to collect into an array.
MAX_FOLDED = 10_000

_ARRIVAL_COLUMNS = [*COMPLETION_KEY, "ticker", "required_count"]
_BUFFER_KEY = [*INVESTOR_DAY_KEY, "apart"]


def find_subsequent_completions(
    first_completions: DataFrame, quotes: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return the completions triggered by `quotes` after `first_completions`."""
    arrivals = (
        get_relevant_arrivals(
            first_completions.filter("completes_again"), quotes, subscriptions
        )
        # With a single required ticker every quote completes the date, so its quotes needn't share a partition.
        .withColumn("apart", expr("if(required_count = 1, seq, 0)"))
        .withColumn(
            "is_long", count("*").over(Window.partitionBy(*_BUFFER_KEY)) > MAX_FOLDED
        )
        .withColumn(
            "previous",
            lag("seq").over(Window.partitionBy(*_BUFFER_KEY, "ticker").orderBy("seq")),
        )
    )
    arrivals, flags = checkpoint_with_flags(arrivals, is_long="is_long")
    completions = _find_completing_arrivals(arrivals.filter("not is_long"))
    if flags["is_long"]:
        sorted_arrivals = (
            arrivals.filter("is_long")
            .repartition(*INVESTOR_DAY_KEY)
            .sortWithinPartitions(*COMPLETION_KEY)
        )
        completions = completions.union(
            sorted_arrivals.mapInArrow(_filter_completing_arrivals, COMPLETIONS_SCHEMA)
        )
    return completions


def get_relevant_arrivals(
    flushed_buffers: DataFrame, quotes: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return the quotes that reach each buffer after its flush, pruning those that can't affect a completion.

    A buffer completes at most once between two quotes of its least frequent ticker. Within such an interval, a skewed
    ticker's first quote may complete the buffer and its last then starts the next one, so only those two are kept.
    """
    investor_days = flushed_buffers.selectExpr(
        *INVESTOR_DAY_KEY, "required_count", "seq as emptied_seq"
    )
    required = fan_out(
        subscriptions.select("investor_id", "ticker"),
        investor_days,
        ["investor_id"],
        subscriptions,
    )
    # Prefilter and checkpoint the quotes: they are scanned several times, and few match a required ticker and date.
    quotes = checkpoint(
        apply_bloom_filter(
            quotes.select(*TICKER_DAY_KEY, "seq"), required, TICKER_DAY_KEY
        )
    )
    skewed_keys = find_skewed_keys(quotes, TICKER_DAY_KEY)
    if skewed_keys is None:
        return _get_all_arrivals(required, quotes).select(*_ARRIVAL_COLUMNS)

    counts = (
        quotes.groupBy(*TICKER_DAY_KEY)
        .count()
        .join(skewed_keys, TICKER_DAY_KEY, "left")
        .withColumnRenamed("salts", "busy")
    )
    required = checkpoint(fan_out(required, counts, TICKER_DAY_KEY, subscriptions))
    rarest_tickers = required.groupBy(*INVESTOR_DAY_KEY).agg(
        expr("min(struct(count, ticker)).ticker as rarest")
    )
    required = fan_out(required, rarest_tickers, INVESTOR_DAY_KEY, subscriptions)
    is_prunable = "(busy is not null and ticker != rarest)"
    unpruned = checkpoint(
        _get_all_arrivals(required.filter(f"not {is_prunable}"), quotes)
    )
    boundary_seqs = unpruned.filter("ticker = rarest").selectExpr(
        *INVESTOR_DAY_KEY, "explode(array(emptied_seq, seq)) as seq"
    )
    boundaries = checkpoint(
        fan_out(
            required.filter(is_prunable),
            boundary_seqs.distinct(),
            INVESTOR_DAY_KEY,
            subscriptions,
        )
    )
    join_key = [*TICKER_DAY_KEY, "seq"]
    boundary_arrivals = (
        fan_out(
            boundaries,
            _find_adjacent_quotes(boundaries.select(*join_key).distinct(), quotes),
            join_key,
            subscriptions,
        )
        .withColumn("seq", col("quote_seq"))
        .filter("seq > emptied_seq")
    )
    return unpruned.select(*_ARRIVAL_COLUMNS).union(
        boundary_arrivals.select(*_ARRIVAL_COLUMNS).distinct()
    )


def _get_all_arrivals(required: DataFrame, quotes: DataFrame) -> DataFrame:
    return salted_join(
        quotes.select(*TICKER_DAY_KEY, "seq"), required, TICKER_DAY_KEY, like=quotes
    ).filter("seq > emptied_seq")


def _find_adjacent_quotes(boundaries: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return two rows per `(ticker, trade_date, seq)`, with the `quote_seq` of the previous and the next quote."""
    ticker_days = boundaries.select(*TICKER_DAY_KEY).distinct()
    quote_events = salted_join(
        quotes.selectExpr(*TICKER_DAY_KEY, "seq", "true as is_quote"),
        ticker_days,
        TICKER_DAY_KEY,
        like=quotes,
    )
    # Negating `seq` reverses the order, so the same preceding-max lookup also finds the next quote.
    events = quote_events.unionByName(boundaries, allowMissingColumns=True).selectExpr(
        "*", "explode(array(1, -1)) as sign"
    )
    events = checkpoint(events.withColumn("seq", expr("sign * seq")))
    events = with_preceding_max(
        events, [*TICKER_DAY_KEY, "sign"], expr("if(is_quote, seq, null)"), "nearest"
    )
    return events.filter("is_quote is null").selectExpr(
        *TICKER_DAY_KEY, "sign * seq as seq", "sign * nearest as quote_seq"
    )


def _find_completing_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return arrivals that complete a buffer. A ticker is buffered if its `previous` quote follows the last completion."""
    fold_expr = """aggregate(quotes, struct(cast(array() as array<bigint>) as ends, 0 as buffered), (state, quote) -> case
        when quote.previous is not null and coalesce(quote.previous > try_element_at(state.ends, -1), true) then state
        when state.buffered + 1 < required_count then struct(state.ends as ends, state.buffered + 1 as buffered)
        else struct(array_append(state.ends, quote.seq) as ends, 0 as buffered) end)"""
    investor_days = arrivals.groupBy(*_BUFFER_KEY, "required_count")
    investor_days = investor_days.agg(
        expr("sort_array(collect_list(struct(seq, previous))) as quotes")
    )
    return investor_days.selectExpr(
        *INVESTOR_DAY_KEY, f"explode({fold_expr}.ends) as seq"
    )


def _filter_completing_arrivals(
    arrivals: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield completions from arrivals sorted by investor, date and `seq`, keeping one buffer in memory at a time."""
    current_key, buffered_tickers = None, set()
    for batch in arrivals:
        keys = zip(
            batch["investor_id"].to_pylist(),
            batch["trade_date"].cast(pa.int32()).to_pylist(),
        )
        completion_mask = []
        for key, ticker, required_count in zip(
            keys, batch["ticker"].to_pylist(), batch["required_count"].to_pylist()
        ):
            if key != current_key or len(buffered_tickers) == required_count:
                current_key, buffered_tickers = key, set()
            buffered_tickers.add(ticker)
            completion_mask.append(len(buffered_tickers) == required_count)
        yield batch.select(COMPLETION_KEY).filter(pa.array(completion_mask, pa.bool_()))
