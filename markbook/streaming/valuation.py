"""Live valuation: streaming jobs that compute portfolio values from the tick feed."""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_or, col, expr, lag, struct

from markbook.functions.money import AMOUNT, daily_changes
from markbook.jobs.concurrency import run_concurrently
from markbook.jobs.feeds import publish_by_date
from markbook.operators.completeness import (
    INVESTOR_MONTH_KEY,
    compute_complete_days,
    deliver,
    compute_priced_days,
    get_subscriptions,
)
from markbook.operators.messages import (
    VALUATION_FIELDS,
    filter_accepted,
    decode_ticks,
    encode_valuations,
    decode_trusted,
)
from markbook.operators.positions import repartition_by_ticker, pack_monthly_prices
from markbook.operators.prices import get_closing_prices
from markbook.operators.sequences import latest_per_key, with_previous
from markbook.operators.skew import spread
from markbook.operators.valuation import (
    compute_daily_values,
    reconcile,
    value_portfolios,
    with_changes,
)
from markbook.schemas import (
    PORTFOLIO_KEY,
    PORTFOLIO_DAY_KEY,
    QUOTES_SCHEMA,
    TICKER_DAY_KEY,
)
from markbook.sources.feeds import Feed, MergedFeeds, Source
from markbook.sources.scratch import (
    cached,
    checkpoint,
    set_aside,
    set_aside_noting,
    materialize_as_parquet,
)
from markbook.streaming import buffers
from markbook.streaming.job import Batch, union_new_and_stored
from markbook.streaming.refills import find_subsequent_completions
from markbook.streaming.ticks import TickJob


class OpenDates(TickJob):
    """Tracks which dates are fully priced for each investor. The result is the dates still missing a ticker's price.

    State never expires, but each batch reads only the state for the dates it has quotes for.
    """

    needs_order = True

    def __init__(self, source: Source, holdings: DataFrame, folder: str):
        super().__init__(source, folder)
        self.holdings = holdings
        self.prices = self.keyed_table(
            "prices", buffers.LATEST_QUOTES_SCHEMA, TICKER_DAY_KEY
        )
        self.completions = self.keyed_table(
            "completions", buffers.COMPLETIONS_SCHEMA, buffers.COMPLETION_KEY
        )

    @cached_property
    def wanted(self) -> DataFrame:
        """The investors' subscriptions, materialized once and reused across batches."""
        return materialize_as_parquet(get_subscriptions(self.holdings), "subscriptions")

    def process(self, batch: Batch) -> None:
        stored_prices, stored_completions = map(
            batch.before_on_its_dates, (self.prices, self.completions)
        )
        self.prices.upsert(
            buffers.summarise_quotes(batch.rows, stored_prices), batch.name
        )
        new_prices = self.prices.read_batch(batch.name)
        first_completions = buffers.first_completions(
            new_prices, stored_prices, stored_completions, self.wanted
        )
        conditions = {
            "completed": "true",
            "again": "completes_again",
            "overtaken": "is_overtaken",
        }
        with set_aside_noting(first_completions, "first_completions", **conditions) as (
            first_completions,
            flags,
        ):
            completions = first_completions.select(*buffers.COMPLETION_KEY)
            if flags["again"]:
                completions = completions.unionByName(
                    find_subsequent_completions(
                        first_completions, batch.rows, self.wanted
                    )
                )
            if flags["completed"]:
                self.completions.upsert(completions, batch.name)
                self.on_completions(
                    batch, new_prices, stored_prices, flags["overtaken"]
                )

    def on_completions(
        self,
        batch: Batch,
        new_prices: DataFrame,
        stored_prices: DataFrame,
        any_superseded: bool,
    ) -> None:
        """Hook called after a batch's completions are stored, if it has any."""

    def open_dates(self) -> DataFrame:
        return buffers.find_open_buffers(
            self.prices.read(), self.completions.read(), self.wanted
        )

    def result(self) -> DataFrame:
        return self.open_dates()


class CompletionValues(OpenDates):
    """Values all of an investor's portfolios each time a date completes, and passes the valuations to `emit`.

    Each valuation has the `seq` of the tick that completed its date. Changes are relative to the
    portfolio's last emitted value, regardless of that value's date.
    """

    def __init__(self, source: Source, holdings: DataFrame, folder: str):
        super().__init__(source, holdings, folder)
        self.last_values = self.keyed_table(
            "last_values",
            f"investor_id string, portfolio_id string, seq bigint, total_value {AMOUNT}",
            PORTFOLIO_KEY,
        )

    @abstractmethod
    def emit(self, valuations: DataFrame, batch_name: str) -> None:
        """Emit one batch's valuations. After a failure, the call is retried with the same arguments."""

    def on_completions(
        self,
        batch: Batch,
        new_prices: DataFrame,
        stored_prices: DataFrame,
        any_superseded: bool,
    ) -> None:
        completions = self.completions.read_batch(batch.name)
        last_values = batch.before(
            self.last_values,
            lambda df: df.join(completions, "investor_id", "left_semi"),
        )
        with set_aside(
            buffers.value_at_latest_prices(
                completions, new_prices, stored_prices, self.holdings
            ),
            "values",
        ) as values:
            if any_superseded:
                superseded_prices = checkpoint(
                    buffers.find_superseded_prices(completions, new_prices, self.wanted)
                )
                values = buffers.value_as_of_completion(
                    values, superseded_prices, batch.rows, new_prices, self.holdings
                )
            values = values.withColumn(
                "total_value", col("total_value").try_cast(AMOUNT)
            )
            self._emit_with_changes(
                batch, union_new_and_stored(values, checkpoint(last_values))
            )

    def _emit_with_changes(self, batch: Batch, series: DataFrame) -> None:
        changes = daily_changes(
            col("total_value"), expr("if(previous is null, 0, previous.total_value)")
        )
        valuations = (
            with_previous(series, PORTFOLIO_KEY, ["total_value"], batch.size)
            .filter("is_new")
            .withColumns(changes)
        )
        run_concurrently(
            self.spark,
            lambda: self.emit(valuations.drop("previous", "is_new"), batch.name),
            lambda: self.last_values.upsert(
                latest_per_key(series, PORTFOLIO_KEY), batch.name
            ),
        )


class LiveValuation(CompletionValues):
    """Publishes each valuation to a feed."""

    def __init__(
        self, source: Source, holdings: DataFrame, destination: Feed, folder: str
    ):
        super().__init__(source, holdings, folder)
        self.destination = destination.create()

    def emit(self, valuations: DataFrame, batch_name: str) -> None:
        self.destination.publish(encode_valuations(valuations), batch_name)

    def result(self) -> DataFrame:
        """Return the published valuations, read back from the destination feed."""
        published = decode_trusted(self.destination.read(), VALUATION_FIELDS)
        return published.select(
            *PORTFOLIO_KEY,
            "seq",
            "as_of",
            "total_value",
            "daily_change",
            "daily_change_pct",
        )

    def differences_from_batch(self) -> DataFrame:
        """Return mismatches between each date's last published valuation and a full recomputation from the source."""
        quotes = filter_accepted(decode_ticks(spread(self.source.read()))).select(
            *TICKER_DAY_KEY, "seq", "price"
        )
        latest_quotes = materialize_as_parquet(
            latest_per_key(quotes, TICKER_DAY_KEY), "latest_quotes"
        )
        # Partitioning by ticker lets closing prices be computed and packed without another shuffle.
        recomputed = value_portfolios(
            repartition_by_ticker(latest_quotes), self.holdings
        )
        return reconcile(latest_per_key(self.result(), PORTFOLIO_DAY_KEY), recomputed)


class MultiFeedValuation(TickJob):
    """Maintains a table of portfolio values from multiple feeds that have no global ordering.

    Prices are selected deterministically, so the result doesn't depend on how the feeds interleave: by highest
    `seq` within a feed, then by latest `sent_at` across feeds, with the feed name as the tie-breaker.
    A date is valued once it is fully priced, and revalued whenever one of its prices is resent.
    If set, `destination` receives each such valuation, plus the next date's, whose daily change depends on it.
    """

    def __init__(
        self,
        source: MergedFeeds,
        holdings: DataFrame,
        folder: str,
        destination: Feed | None = None,
    ):
        super().__init__(source, folder)
        self.destination = destination
        self.holdings = holdings
        self.offers = self.keyed_table(
            "offers",
            f"{QUOTES_SCHEMA}, feed string, sent_at timestamp",
            [*TICKER_DAY_KEY, "feed"],
        )
        self.values = self.keyed_table(
            "values",
            f"investor_id string, portfolio_id string, as_of date, total_value {AMOUNT}",
            PORTFOLIO_DAY_KEY,
        )

    def process(self, batch: Batch) -> None:
        feed_quotes = union_new_and_stored(
            batch.rows, batch.before_on_its_dates(self.offers)
        )
        with cached(latest_per_key(feed_quotes, self.offers.key)) as feed_quotes:
            # Rank the latest quotes from each feed by (`sent_at`, `feed`) instead of by arrival order.
            monthly_prices = pack_monthly_prices(
                get_closing_prices(
                    feed_quotes.withColumn("seq", struct("sent_at", "feed"))
                )
            )
            affected_months = deliver(
                self.holdings, compute_priced_days(feed_quotes.filter("is_new"))
            ).groupBy(*INVESTOR_MONTH_KEY)
            days_to_value = (
                compute_complete_days(feed_quotes, self.holdings)
                .join(
                    affected_months.agg(bit_or("priced_days").alias("touched_days")),
                    INVESTOR_MONTH_KEY,
                )
                .selectExpr(
                    *INVESTOR_MONTH_KEY, "complete_days & touched_days as complete_days"
                )
                .filter("complete_days != 0")
            )
            run_concurrently(
                self.spark,
                lambda: self.values.upsert(
                    compute_daily_values(monthly_prices, self.holdings, days_to_value),
                    batch.name,
                ),
                lambda: self.offers.upsert(feed_quotes.filter("is_new"), batch.name),
            )
        if self.destination:
            publish_by_date(self._changed_by(batch), self.destination, batch.name)

    def _changed_by(self, batch: Batch) -> DataFrame:
        updated_keys = self.values.read_batch(batch.name).selectExpr(
            *PORTFOLIO_DAY_KEY, "true as is_new"
        )
        histories = with_changes(
            self.values.read(
                only=lambda df: df.join(updated_keys, PORTFOLIO_KEY, "left_semi")
            )
        )
        follows_new = lag("is_new").over(
            Window.partitionBy(*PORTFOLIO_KEY).orderBy("as_of")
        )
        flagged = histories.join(updated_keys, PORTFOLIO_DAY_KEY, "left").withColumn(
            "follows_new", follows_new
        )
        return flagged.filter("is_new or follows_new").select(*histories.columns)

    def result(self) -> DataFrame:
        """Return the values with changes computed in date order, since there is no global arrival order."""
        return with_changes(self.values.read())
