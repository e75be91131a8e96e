"""Streaming jobs that ingest, deduplicate and monitor the tick feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    datediff,
    desc,
    expr,
    lead,
    row_number,
    zeroifnull,
)

from markbook.functions.money import AMOUNT, daily_changes
from markbook.jobs.concurrency import run_concurrently
from markbook.operators.completeness import deliver
from markbook.operators.messages import decode_ticks
from markbook.operators.sequences import (
    latest_per_key,
    with_preceding_max,
    with_previous,
)
from markbook.operators.skew import join_across_groups, salted_join
from markbook.schemas import (
    INVESTOR_DAY_KEY,
    QUOTES_SCHEMA,
    TICKER_DAY_KEY,
    TICKS_SCHEMA,
)
from markbook.sources.feeds import Source
from markbook.sources.scratch import cached
from markbook.streaming.job import Batch, FeedJob, union_new_and_stored


class TickJob(FeedJob):
    def check(self, messages: DataFrame) -> DataFrame:
        return decode_ticks(messages)


class TickIngest(TickJob):
    """Appends every valid message to the typed `quotes` table."""

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        self.quotes = self.append_table("quotes", f"{TICKS_SCHEMA}, sent_at timestamp")

    def process(self, batch: Batch) -> None:
        self.quotes.append(batch.rows, batch.name)

    def result(self) -> DataFrame:
        return self.quotes.read()


class TickDedup(TickJob):
    """Drops consecutive duplicate prices per ticker and date. Corrections are kept, including reversals (A, B, A)."""

    needs_order = True

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        self.kept = self.append_table("kept", QUOTES_SCHEMA)
        self.prices = self.keyed_table("prices", QUOTES_SCHEMA, TICKER_DAY_KEY)

    def process(self, batch: Batch) -> None:
        quotes = union_new_and_stored(
            batch.rows, batch.before_on_its_dates(self.prices)
        )
        quotes = with_previous(quotes, TICKER_DAY_KEY, ["price"], batch.size)
        run_concurrently(
            self.spark,
            lambda: self.kept.append(
                quotes.filter("is_new and not price <=> previous.price"), batch.name
            ),
            lambda: self.prices.upsert(
                latest_per_key(batch.rows, TICKER_DAY_KEY), batch.name
            ),
        )

    def result(self) -> DataFrame:
        return self.kept.read()


class LateTicks(TickJob):
    """Reports each tick that arrives after its ticker was quoted for a later date."""

    needs_order = True

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        self.late = self.append_table(
            "late", f"{QUOTES_SCHEMA}, newest_date date, days_late int"
        )
        self.newest = self.keyed_table(
            "newest", "ticker string, seq bigint, trade_date date", ["ticker"]
        )

    def process(self, batch: Batch) -> None:
        quotes = union_new_and_stored(
            batch.rows, batch.before_for_its_keys(self.newest)
        )
        late_ticks = (
            with_preceding_max(
                quotes, ["ticker"], col("trade_date"), "newest_date", batch.size
            )
            .filter("trade_date < newest_date")
            .withColumn("days_late", datediff("newest_date", "trade_date"))
        )
        high_watermarks = quotes.groupBy("ticker").agg(
            F.max("seq").alias("seq"), F.max("trade_date").alias("trade_date")
        )
        run_concurrently(
            self.spark,
            lambda: self.late.append(late_ticks, batch.name),
            lambda: self.newest.upsert(high_watermarks, batch.name),
        )

    def result(self) -> DataFrame:
        return self.late.read()


class PriceBoard(TickJob):
    """Maintains each ticker's prices for its two latest dates. The `board` table is the only state required."""

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        previous_ddl = (
            "previous_seq bigint, previous_date date, previous_price decimal(12,2)"
        )
        self.board = self.keyed_table(
            "board", f"{QUOTES_SCHEMA}, {previous_ddl}, change_pct {AMOUNT}", ["ticker"]
        )

    def process(self, batch: Batch) -> None:
        unpivot_expr = "stack(2, seq, trade_date, price, previous_seq, previous_date, previous_price)"
        stored_quotes = (
            batch.before_for_its_keys(self.board)
            .selectExpr("ticker", f"{unpivot_expr} as (seq, trade_date, price)")
            .filter("trade_date is not null")
        )
        newest_first = Window.partitionBy("ticker").orderBy(desc("trade_date"))
        previous_columns = {
            "previous_seq": "seq",
            "previous_date": "trade_date",
            "previous_price": "price",
        }
        change_pct = daily_changes(col("price"), zeroifnull("previous_price"))[
            "daily_change_pct"
        ]
        board = (
            latest_per_key(
                union_new_and_stored(batch.rows, stored_quotes), TICKER_DAY_KEY
            )
            .withColumns(
                {
                    name: lead(column).over(newest_first)
                    for name, column in previous_columns.items()
                }
            )
            .withColumn("place", row_number().over(newest_first))
            .filter("place = 1")
            .withColumn("change_pct", change_pct)
        )
        self.board.upsert(board, batch.name)

    def result(self) -> DataFrame:
        return self.board.read().drop("seq", "previous_seq")


class InvestorFanOut(TickJob):
    """Tracks the tick count and `seq` range per investor and date, across all tickers the investor holds."""

    def __init__(self, source: Source, holdings: DataFrame, folder: str):
        super().__init__(source, folder)
        self.holdings = holdings
        schema = "investor_id string, trade_date date, tick_count bigint, first_seq bigint, last_seq bigint"
        self.deliveries = self.keyed_table("deliveries", schema, INVESTOR_DAY_KEY)

    def process(self, batch: Batch) -> None:
        agg_exprs = [
            F.sum("tick_count").alias("tick_count"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        ]
        # Pre-aggregate before the fan-out, so a high-volume ticker produces only one row per holder per day.
        ticks = batch.rows.selectExpr(
            *TICKER_DAY_KEY, "1 as tick_count", "seq as first_seq", "seq as last_seq"
        )
        new_deliveries = deliver(
            self.holdings, ticks.groupBy(*TICKER_DAY_KEY).agg(*agg_exprs)
        )
        combined = union_new_and_stored(
            new_deliveries, batch.before_on_its_dates(self.deliveries)
        )
        updates = (
            combined.groupBy(*INVESTOR_DAY_KEY)
            .agg(*agg_exprs, bool_or("is_new").alias("is_new"))
            .filter("is_new")
        )
        self.deliveries.upsert(updates, batch.name)

    def result(self) -> DataFrame:
        return self.deliveries.read()


class CrossExchangeSpreads(TickJob):
    """Pairs quotes for the same ticker and date sent by different exchanges at most `max_time_gap` apart."""

    def __init__(
        self,
        source: Source,
        folder: str,
        max_time_gap: timedelta = timedelta(minutes=10),
    ):
        super().__init__(source, folder)
        self.within_micros = max_time_gap // timedelta(microseconds=1)
        self.quotes = self.keyed_table(
            "quotes",
            f"{QUOTES_SCHEMA}, exchange_id string, sent_at timestamp, slot bigint",
            [*TICKER_DAY_KEY, "slot", "seq"],
        )
        self.spreads = self.append_table(
            "spreads",
            "seq_a bigint, seq_b bigint, ticker string, trade_date date, "
            f"exchange_a string, exchange_b string, spread {AMOUNT}",
        )

    def process(self, batch: Batch) -> None:
        time_bucket = expr(f"unix_micros(sent_at) div {self.within_micros}")
        new_quotes = batch.rows.filter("exchange_id is not null").withColumn(
            "slot", time_bucket
        )
        quotes = union_new_and_stored(
            new_quotes, self.stored_partners(new_quotes, batch)
        )
        run_concurrently(
            self.spark,
            lambda: self._add_pairs(quotes, batch.name),
            lambda: self.quotes.upsert(new_quotes, batch.name),
        )

    def stored_partners(self, new_quotes: DataFrame, batch: Batch) -> DataFrame:
        """Return stored quotes that match `new_quotes` on ticker and date, in the same or an adjacent time bucket."""
        if not self.quotes.exists(without=batch.name):
            return self.quotes.empty()
        min_bucket, max_bucket = new_quotes.selectExpr(
            "min(slot) - 1", "max(slot) + 1"
        ).first()
        lookup_keys = new_quotes.selectExpr(
            *TICKER_DAY_KEY, "explode(sequence(slot - 1, slot + 1)) as slot"
        ).distinct()
        in_range = col("slot").between(min_bucket, max_bucket) & col("trade_date").isin(
            batch.trade_dates
        )
        return batch.before(
            self.quotes,
            lambda df: df.filter(in_range).join(
                lookup_keys, lookup_keys.columns, "left_semi"
            ),
        )

    def result(self) -> DataFrame:
        return self.spreads.read()

    def _add_pairs(self, quotes: DataFrame, batch_name: str) -> None:
        exchange_counts = quotes.groupBy("ticker").agg(
            count_distinct("exchange_id").alias("senders")
        )
        with cached(
            salted_join(quotes, exchange_counts.filter("senders > 1"), ["ticker"])
        ) as candidates:
            self.spreads.append(self._pairs(candidates), batch_name)

    def _pairs(self, quotes: DataFrame) -> DataFrame:
        """Return pairs with at least one new quote. Matches can only be in the same or an adjacent time bucket."""
        bucketed_quotes = quotes.selectExpr(
            *TICKER_DAY_KEY,
            "is_new",
            "exchange_id",
            "struct(exchange_id, seq, price, unix_micros(sent_at) as micros) as quote",
            "slot",
        )
        probe_quotes = bucketed_quotes.filter("is_new").selectExpr(
            *TICKER_DAY_KEY,
            "quote as own",
            "explode(sequence(slot - 1, slot + 1)) as slot",
        )
        is_cross_exchange = expr("own.exchange_id != exchange_id")
        return (
            join_across_groups(
                probe_quotes,
                bucketed_quotes,
                [*TICKER_DAY_KEY, "slot"],
                "exchange_id",
                is_cross_exchange,
            )
            .filter(
                f"abs(own.micros - quote.micros) <= {self.within_micros} and (own < quote or not is_new)"
            )
            .selectExpr(
                *TICKER_DAY_KEY, "least(own, quote) as a", "greatest(own, quote) as b"
            )
            .selectExpr(
                *TICKER_DAY_KEY,
                "a.seq as seq_a",
                "b.seq as seq_b",
                "a.exchange_id as exchange_a",
                "b.exchange_id as exchange_b",
                f"cast(b.price - a.price as {AMOUNT}) as spread",
            )
        )
