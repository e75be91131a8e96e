"""Cut over from a backfill to the live feed while keeping one continuous NAV history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from markbook.functions import day_masks
from markbook.functions.calendar import HOLIDAYS, Holidays
from markbook.jobs.concurrency import run_concurrently
from markbook.jobs.nav import (
    REJECTED_VALUES,
    NavStore,
    merge,
    own_nav,
    start_from_values,
)
from markbook.jobs.quarantine import Quarantine
from markbook.operators.completeness import compute_complete_days
from markbook.operators.positions import repartition_by_ticker
from markbook.operators.prices import get_closing_prices
from markbook.operators.trading_days import filter_trading_days
from markbook.operators.valuation import value_portfolios
from markbook.schemas import TICKER_DAY_KEY
from markbook.sources.feeds import Source
from markbook.sources.folders import Folder
from markbook.streaming.valuation import CompletionValues

# Archive and feed `seq` values aren't comparable. Archived rows get this sentinel, which sorts before any message.
ARCHIVE_SEQ = -(2**63) + 2


class BackfillToLivePipeline(CompletionValues):
    """Backfills the NAV table from a quote archive, then merges live valuations into the same table.

    A portfolio's first live change is computed against its latest archived value. A trading day that the
    archive left incomplete for an investor completes as soon as the missing prices arrive. The backfill runs
    once: a job restarted on the same `folder` goes straight to the feed.
    """

    def __init__(
        self,
        archive: DataFrame,
        source: Source,
        holdings: DataFrame,
        shares: DataFrame,
        nav_store: NavStore,
        folder: str,
        holidays: Holidays = HOLIDAYS,
    ):
        super().__init__(source, holdings, folder)
        self.archive = filter_trading_days(archive, holidays)
        self.shares = shares
        self.nav = nav_store
        self.rejected_values = Quarantine(
            self.spark, f"{folder}/rejected_values", REJECTED_VALUES
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        job_folder = Folder(self.spark, self.folder)
        if not job_folder.has("handed_over"):
            self._take_over()
            job_folder.create("handed_over")
        return super().start(every)

    def emit(self, valuations: DataFrame, batch_name: str) -> None:
        with self.rejected_values.screen(
            own_nav(valuations, self.shares), batch_name
        ) as valid_df:
            merge(self.nav, valid_df, self.source.name, self.quarantine, batch_name)

    def result(self) -> DataFrame:
        return self.nav.history()

    def _take_over(self) -> None:
        """Backfill the NAV table and bootstrap the job's state as if it had just ingested the archive's closing prices."""
        seq_columns = {
            name: lit(ARCHIVE_SEQ) for name in ("seq", "first_seq", "known_seq")
        }
        closing_prices = get_closing_prices(self.archive).withColumns(
            {**seq_columns, "known_price": col("price")}
        )
        self.prices.replace(closing_prices.sortWithinPartitions("trade_date"))
        prices = self.prices.read().select(*TICKER_DAY_KEY, "seq", "price")
        # Quotes partitioned by ticker are reduced to closing prices and packed without another shuffle.
        valuations = value_portfolios(repartition_by_ticker(prices), self.holdings)
        latest_valuations = start_from_values(
            valuations, self.shares, self.nav, self.rejected_values.folder.path
        )
        completions = day_masks.explode_days(
            compute_complete_days(prices, self.holdings), "complete_days", "trade_date"
        )
        run_concurrently(
            self.spark,
            lambda: self.completions.replace(
                completions.withColumns(seq_columns).sortWithinPartitions("trade_date")
            ),
            lambda: self.last_values.replace(
                latest_valuations.withColumns(seq_columns)
            ),
        )
