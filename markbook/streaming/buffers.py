"""Determine when a date becomes fully priced for an investor, and at which prices.

Conceptually, each investor has a buffer per date. It collects the latest price of each required ticker,
completes when it has them all, is flushed, and may fill again. Buffers are never materialized: each is
just the tickers whose latest quote came after the date's last completion. All investors therefore share
one table of latest quotes, and the only per-investor state is the `seq` of each completion.

In this module, `quotes` holds the new quotes and `quote_summary` aggregates them per ticker and date.
`known_quotes` holds the latest prior quote per ticker and date, and `prior_completions` the completions
triggered by prior quotes. `subscriptions` holds the tickers that each investor requires.

Subscriptions and positions are shuffled once per month rather than once per date. Each ticker's daily values are
packed into arrays and exploded only in the task that aggregates them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    map_entries,
    map_from_entries,
    max_by,
    sort_array,
    struct,
)

from markbook.functions import day_masks
from markbook.functions.calendar import month_start
from markbook.functions.money import PRICE, from_cents, to_cents
from markbook.operators import skew
from markbook.operators.completeness import INVESTOR_MONTH_KEY
from markbook.operators.positions import market_value
from markbook.operators.sequences import with_preceding_max
from markbook.operators.skew import fan_out, salted_join
from markbook.schemas import (
    INVESTOR_DAY_KEY,
    PORTFOLIO_KEY,
    QUOTES_SCHEMA,
    TICKER_DAY_KEY,
)
from markbook.sources.scratch import checkpoint

COMPLETION_KEY = [*INVESTOR_DAY_KEY, "seq"]
COMPLETIONS_SCHEMA = "investor_id string, trade_date date, seq bigint"
LATEST_QUOTES_SCHEMA = (
    f"{QUOTES_SCHEMA}, first_seq bigint, known_seq bigint, known_price decimal(12,2)"
)

# File inputs up to this size are aggregated in a single task, which is faster than a shuffle.
SINGLE_TASK_BYTES = 256_000

_TICKER_MONTH_KEY = ["ticker", "month_start"]


def summarise_quotes(quotes: DataFrame, known_quotes: DataFrame) -> DataFrame:
    """Return the latest new quote per ticker and date, with the first new `seq` and the previously known quote."""
    daily_quotes = quotes.groupBy(*TICKER_DAY_KEY).agg(
        F.max("seq").alias("seq"),
        max_by("price", "seq").alias("price"),
        F.min("seq").alias("first_seq"),
    )
    return daily_quotes.join(
        known_quotes.selectExpr(
            *TICKER_DAY_KEY, "seq as known_seq", "price as known_price"
        ),
        TICKER_DAY_KEY,
        "left",
    )


def first_completions(
    quote_summary: DataFrame,
    known_quotes: DataFrame,
    prior_completions: DataFrame,
    subscriptions: DataFrame,
) -> DataFrame:
    """Find each investor-day's first new completion, flagging later quotes (`is_overtaken`) and repeats (`completes_again`).

    Only a ticker's first and last quote of a date matter here, so a hot ticker fans out as one row.
    """
    quote_seqs = quote_summary.selectExpr(
        *TICKER_DAY_KEY, "first_seq", "seq as last_seq"
    )
    quote_seqs = quote_seqs.unionByName(
        known_quotes.selectExpr(*TICKER_DAY_KEY, "seq as known_seq"),
        allowMissingColumns=True,
    )
    seq_columns = ["known_seq", "first_seq", "last_seq"]
    quote_seqs = (
        _coalesce_or_repartition(quote_seqs, "ticker")
        .groupBy(*TICKER_DAY_KEY)
        .agg(*(F.max(name).alias(name) for name in seq_columns))
    )
    ticker_months = _pack_by_ticker_month(
        quote_seqs, fresh_days="day.last_seq is not null"
    )
    due_subscriptions = fan_out(
        subscriptions,
        _find_due_months(ticker_months, prior_completions, subscriptions),
        ["investor_id"],
        subscriptions,
    )
    # Salt the aggregation to avoid skew from investors with very many tickers.
    salt = expr(f"pmod(hash(ticker), 1 + required_count div {skew.ROWS_PER_SALT})")
    salted = _coalesce_or_repartition(
        fan_out(
            due_subscriptions, ticker_months, _TICKER_MONTH_KEY, subscriptions
        ).withColumn("part", salt),
        *INVESTOR_MONTH_KEY,
        "part",
    )
    entry_seq_expr = "if(known_seq is not null and coalesce(known_seq > emptied[trade_date], true), known_seq, first_seq)"
    return (
        day_masks.explode_days(
            salted.withColumn("emptied", map_from_entries("emptied")),
            "due_days",
            "trade_date",
        )
        .withColumns(
            {
                name: day_masks.value_on_day(name, "priced_days", "trade_date")
                for name in seq_columns
            }
        )
        .withColumn("entered", expr(entry_seq_expr))
        .groupBy(*INVESTOR_MONTH_KEY, "part", "trade_date", "required_count")
        .agg(
            expr("count(entered) as buffered"),
            expr("max(entered) as entered"),
            expr("count(last_seq) as quoted"),
            expr("min(last_seq) as lowest"),
            expr("max(last_seq) as highest"),
        )
        .groupBy(*INVESTOR_DAY_KEY, "required_count")
        .agg(
            expr("sum(buffered) as buffered_count"),
            expr("max(entered) as seq"),
            expr("max(highest) > max(entered) as is_overtaken"),
            expr(
                "sum(quoted) = required_count and min(lowest) > max(entered) as completes_again"
            ),
        )
        .filter("buffered_count = required_count")
    )


def value_at_latest_prices(
    completions: DataFrame,
    quote_summary: DataFrame,
    known_quotes: DataFrame,
    holdings: DataFrame,
) -> DataFrame:
    """Compute each portfolio's exact `total_value` for each completion of its investor, at the date's latest prices."""
    all_quotes = quote_summary.select(*TICKER_DAY_KEY, "seq", "price").union(
        known_quotes.select(*TICKER_DAY_KEY, "seq", "price")
    )
    prices = (
        _coalesce_or_repartition(all_quotes, "ticker")
        .groupBy(*TICKER_DAY_KEY)
        .agg(max_by(to_cents("price"), "seq").alias("cents"))
    )
    monthly_completions = _coalesce_if_small(completions).groupBy(
        "investor_id", month_start("trade_date")
    )
    monthly_completions = monthly_completions.agg(
        day_masks.build_day_mask("trade_date").alias("complete_days")
    )
    priced_holdings = fan_out(
        fan_out(holdings, monthly_completions, ["investor_id"], holdings),
        _pack_by_ticker_month(prices),
        _TICKER_MONTH_KEY,
        holdings,
    )
    valuations = (
        day_masks.explode_days(
            _coalesce_or_repartition(priced_holdings, *PORTFOLIO_KEY, "month_start"),
            "complete_days",
            "trade_date",
        )
        .withColumn(
            "price",
            from_cents(
                day_masks.value_on_day("cents", "priced_days", "trade_date"), PRICE
            ),
        )
        .groupBy(*PORTFOLIO_KEY, "month_start", "trade_date")
        .agg(market_value().alias("total_value"))
        .groupBy(*PORTFOLIO_KEY, "month_start")
        .agg(
            day_masks.build_day_mask("trade_date").alias("valued_days"),
            expr(
                "sort_array(collect_list(struct(trade_date, total_value))).total_value as totals"
            ),
        )
    )
    valuations = fan_out(
        valuations,
        completions.select(*COMPLETION_KEY, month_start("trade_date")),
        INVESTOR_MONTH_KEY,
        holdings,
    )
    total_value = day_masks.value_on_day("totals", "valued_days", "trade_date")
    return valuations.select(
        *PORTFOLIO_KEY,
        "seq",
        col("trade_date").alias("as_of"),
        total_value.alias("total_value"),
    )


def find_superseded_prices(
    completions: DataFrame, quote_summary: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return the tickers that were requoted after each completion, with their latest `price`."""
    requoted = quote_summary.filter("coalesce(known_seq, first_seq) < seq").selectExpr(
        *TICKER_DAY_KEY, "price", "seq as last_seq"
    )
    superseded = (
        _fan_out_to_investors(requoted, subscriptions)
        .join(completions, INVESTOR_DAY_KEY)
        .filter("seq < last_seq")
    )
    return superseded.select(*COMPLETION_KEY, "ticker", "price")


def value_as_of_completion(
    latest_valuations: DataFrame,
    overtaken: DataFrame,
    quotes: DataFrame,
    quote_summary: DataFrame,
    holdings: DataFrame,
) -> DataFrame:
    """Adjust valuations to the prices at completion. Only the few superseded prices in `overtaken` need an as-of join.

    `latest_valuations` is read twice, so it should be materialized.
    """
    prior_quotes = quote_summary.filter("known_seq is not null").select(
        *TICKER_DAY_KEY, "known_seq", "known_price"
    )
    quote_history = quotes.select(*TICKER_DAY_KEY, "seq", "price").union(prior_quotes)
    as_of_key = [*TICKER_DAY_KEY, "seq"]
    requotes = skew.apply_bloom_filter(quote_history, overtaken, TICKER_DAY_KEY)
    price_pairs = salted_join(
        overtaken,
        _join_prices_as_of(overtaken.select(*as_of_key).distinct(), requotes),
        as_of_key,
    )
    adjustments = checkpoint(
        fan_out(
            holdings,
            price_pairs.filter("price_then != price"),
            ["investor_id", "ticker"],
            holdings,
        )
        .groupBy(*PORTFOLIO_KEY, "seq")
        .agg(market_value("(price_then - price)").alias("adjustment"))
    )
    flagged = skew.with_bloom_filter_match(
        latest_valuations, adjustments, ["investor_id", "seq"]
    )
    adjusted = flagged.filter("may_match").join(
        adjustments, [*PORTFOLIO_KEY, "seq"], "left"
    )
    adjusted = adjusted.withColumn(
        "total_value", expr("total_value + coalesce(adjustment, 0)")
    )
    return (
        flagged.filter("not may_match")
        .drop("may_match")
        .union(checkpoint(adjusted.select(*latest_valuations.columns)))
    )


def find_open_buffers(
    known_quotes: DataFrame, prior_completions: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return the investor-days with a non-empty buffer, along with their missing tickers."""
    subscription_months = _fan_out_to_investors(
        _pack_by_ticker_month(
            _coalesce_or_repartition(
                known_quotes.select(*TICKER_DAY_KEY, "seq"), "ticker"
            )
        ),
        subscriptions,
    )
    monthly_completions = _aggregate_completions_by_month(
        prior_completions, struct("emptied_seq", "completions"), "completed"
    )
    joined = salted_join(
        subscription_months,
        monthly_completions,
        INVESTOR_MONTH_KEY,
        "left",
        like=subscriptions,
    )
    buffered = (
        day_masks.explode_days(joined, "priced_days", "trade_date")
        .withColumn("seq", day_masks.value_on_day("seq", "priced_days", "trade_date"))
        .filter("coalesce(seq > completed[trade_date].emptied_seq, true)")
        .groupBy(*INVESTOR_MONTH_KEY, "ticker")
        .agg(day_masks.build_day_mask("trade_date").alias("days"))
        .groupBy(*INVESTOR_MONTH_KEY)
        .agg(
            expr("bit_or(days) as open_days"),
            expr("collect_list(struct(ticker, days)) as buffered"),
        )
        .join(monthly_completions, INVESTOR_MONTH_KEY, "left")
    )
    required_tickers = subscriptions.groupBy("investor_id").agg(
        expr("sort_array(collect_list(ticker)) as required")
    )
    return (
        day_masks.explode_days(
            buffered.join(required_tickers, "investor_id"), "open_days", "trade_date"
        )
        .withColumn(
            "buffered",
            expr(
                "filter(buffered, held -> getbit(held.days, dayofmonth(trade_date) - 1) = 1)"
            ),
        )
        .selectExpr(
            *INVESTOR_DAY_KEY,
            "zeroifnull(completed[trade_date].completions) as completions",
            "bigint(size(buffered)) as buffered_count",
            "array_except(required, buffered.ticker) as missing_tickers",
        )
    )


def _coalesce_or_repartition(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.coalesce(1)
        if skew.is_small_file_input(df, SINGLE_TASK_BYTES)
        else skew.repartition_by_keys(df, *keys)
    )


def _coalesce_if_small(df: DataFrame) -> DataFrame:
    return df.coalesce(1) if skew.is_small_file_input(df, SINGLE_TASK_BYTES) else df


def _pack_by_ticker_month(daily_df: DataFrame, **conditions: str) -> DataFrame:
    """Aggregate to one row per ticker and month, with a `priced_days` bitmask and an array of daily values per column.

    Each of the `conditions` is a SQL predicate on `day` that produces an additional bitmask.
    """
    value_columns = [name for name in daily_df.columns if name not in TICKER_DAY_KEY]
    day_struct = struct(
        expr("shiftleft(1, dayofmonth(trade_date) - 1) as bit"), *value_columns
    )
    ticker_months = daily_df.groupBy("ticker", month_start("trade_date")).agg(
        sort_array(collect_list(day_struct)).alias("days")
    )
    mask_exprs = (
        f"aggregate(days, 0, (mask, day) -> mask | if({predicate}, day.bit, 0)) as {name}"
        for name, predicate in {"priced_days": "true", **conditions}.items()
    )
    # Spark infers this filter for joins on the month. Applying it up front lets all consumers reuse one shuffle.
    ticker_months = ticker_months.filter("month_start is not null")
    return ticker_months.selectExpr(
        *_TICKER_MONTH_KEY, *mask_exprs, *(f"days.{name}" for name in value_columns)
    )


def _find_due_months(
    ticker_months: DataFrame, prior_completions: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Find each investor-month's fully priced days with a new quote (`due_days`) and their last flush `seq` (`emptied`)."""
    due_months = (
        _coalesce_if_small(
            _fan_out_to_investors(
                ticker_months.select(*_TICKER_MONTH_KEY, "priced_days", "fresh_days"),
                subscriptions,
            )
        )
        .groupBy(*INVESTOR_MONTH_KEY)
        .agg(
            expr("count(*) = max(required_count) as has_all"),
            expr("bit_and(priced_days) & bit_or(fresh_days) as due_days"),
        )
        .filter("has_all and due_days != 0")
    )
    flush_seqs = _aggregate_completions_by_month(
        prior_completions, col("emptied_seq"), "emptied"
    )
    due_flush_seqs = expr(
        "map_filter(emptied, (day, seq) -> getbit(due_days, dayofmonth(day) - 1) = 1)"
    )
    # Salting hashes whole rows, and Spark can hash an array of map entries but not a map.
    entries = map_entries(due_flush_seqs).alias("emptied")
    return due_months.join(flush_seqs, INVESTOR_MONTH_KEY, "left").select(
        *INVESTOR_MONTH_KEY, "due_days", entries
    )


def _aggregate_completions_by_month(
    completions: DataFrame, value_column: Column, name: str
) -> DataFrame:
    """Build a map column `name` per investor-month, from each completed date to `value_column` of its last completion."""
    grouped = _get_last_completions(_coalesce_if_small(completions)).groupBy(
        "investor_id", month_start("trade_date")
    )
    return grouped.agg(
        map_from_entries(collect_list(struct("trade_date", value_column))).alias(name)
    )


def _fan_out_to_investors(ticker_df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return fan_out(subscriptions, ticker_df, ["ticker"], subscriptions)


def _get_last_completions(completions: DataFrame) -> DataFrame:
    return completions.groupBy(*INVESTOR_DAY_KEY).agg(
        F.max("seq").alias("emptied_seq"), count("*").alias("completions")
    )


def _join_prices_as_of(lookup_keys: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add `price_then` to each `(ticker, trade_date, seq)` row: the latest price quoted at or before that `seq`."""
    # The as-of match is inclusive, so order each quote just before its own `seq`.
    events = quotes.selectExpr(
        *TICKER_DAY_KEY, "struct(seq, price) as quote", "seq - 1 as seq"
    )
    events = checkpoint(events.unionByName(lookup_keys, allowMissingColumns=True))
    events = with_preceding_max(events, TICKER_DAY_KEY, col("quote"), "last_quote")
    return events.filter("quote is null").selectExpr(
        *TICKER_DAY_KEY, "seq", "last_quote.price as price_then"
    )
