"""Streaming jobs on the valuation feed: NAV loading, incremental statistics, and drawdown alerts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, greatest, min_by, when

from markbook.functions.calendar import month_start
from markbook.functions.money import AMOUNT, NAV_MEASURE
from markbook.jobs.concurrency import run_concurrently
from markbook.jobs.nav import NavStore, NavTable, merge
from markbook.operators import statistics
from markbook.operators.messages import decode_valuations
from markbook.operators.nav import messages_to_nav
from markbook.operators.sequences import with_preceding_max
from markbook.operators.statistics import PORTFOLIO_MONTH
from markbook.schemas import INVESTOR_PORTFOLIOS_SCHEMA, PORTFOLIO_KEY
from markbook.sources.feeds import Source
from markbook.sources.scratch import cached
from markbook.streaming.job import Batch, FeedJob, union_new_and_stored


class NavLoader(FeedJob):
    """Converts valuation messages to NAV per share and upserts them, keeping the highest `seq` for each date."""

    def __init__(self, source: Source, shares: DataFrame, nav: NavStore, folder: str):
        super().__init__(source, folder)
        self.shares = shares
        self.nav = nav

    def check(self, messages: DataFrame) -> DataFrame:
        return messages_to_nav(messages, self.shares)

    def process(self, batch: Batch) -> None:
        merge(self.nav, batch.rows, self.source.name, self.quarantine, batch.name)

    def result(self) -> DataFrame:
        return self.nav.history()


class LiveStatistics(NavLoader):
    """Maintains each portfolio's extremes, mean and standard deviation in the `statistics` table.

    A restatement must fully replace the old value, but a min or max can't be retracted. The months affected by a
    batch are therefore re-aggregated from daily rows, and the portfolio totals from the monthly aggregates.
    """

    def __init__(self, source: Source, shares: DataFrame, folder: str):
        super().__init__(
            source, shares, NavTable(source.spark, f"{folder}/nav"), folder
        )
        extremes_ddl = ", ".join(
            f"{name} {NAV_MEASURE}" for name in statistics.EXTREMES
        )
        moments_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in statistics.MOMENT_TYPES.items()
        )
        self.months = self.keyed_table(
            "months",
            f"{INVESTOR_PORTFOLIOS_SCHEMA}, month_start date, {extremes_ddl}, {moments_ddl}",
            PORTFOLIO_MONTH,
        )
        self.statistics = self.keyed_table(
            "statistics",
            f"{INVESTOR_PORTFOLIOS_SCHEMA}, nav_days bigint, {extremes_ddl}, mean_nav double, stddev_nav double",
            PORTFOLIO_KEY,
        )

    def process(self, batch: Batch) -> None:
        super().process(batch)
        affected_months = batch.rows.select(
            *PORTFOLIO_KEY, month_start("as_of")
        ).distinct()

        def filter_affected_months(df: DataFrame) -> DataFrame:
            return (
                df.select("*", month_start("as_of"))
                .join(affected_months, PORTFOLIO_MONTH, "semi")
                .drop("month_start")
            )

        daily_nav = self.nav.read_months(
            affected_months.agg(collect_set("month_start")).first()[0],
            filter_affected_months,
        )
        monthly_stats = daily_nav.groupBy(*PORTFOLIO_KEY, month_start("as_of")).agg(
            *statistics.extremes(), *statistics.moments()
        )
        self.months.upsert(monthly_stats, batch.name)

        updated_months = self.months.read_batch(batch.name)
        histories = self.months.read(
            only=lambda df: statistics.of_portfolios(df, updated_months)
        )
        totals = histories.groupBy(*PORTFOLIO_KEY).agg(
            *statistics.merged_extremes(), *statistics.merged_moments()
        )
        self.statistics.upsert(
            totals.select("*", statistics.mean_nav(), statistics.stddev_nav()),
            batch.name,
        )

    def result(self) -> DataFrame:
        return self.statistics.read()


class DrawdownAlerts(FeedJob):
    """Raises one alert per peak, the first time a portfolio's drawdown from that peak reaches `threshold`.

    Messages dated before the portfolio's latest date so far are restatements and are ignored.
    """

    needs_order = True

    def __init__(
        self, source: Source, folder: str, threshold: Decimal = Decimal("0.05")
    ):
        super().__init__(source, folder)
        self.fall = threshold
        valuation_ddl = f"seq bigint, {INVESTOR_PORTFOLIOS_SCHEMA}, as_of date, total_value {AMOUNT}"
        self.alerts = self.append_table(
            "alerts", f"{valuation_ddl}, peak_value {AMOUNT}"
        )
        # Per-portfolio state, stored as a single valuation row holding the latest date and the peak value.
        self.peaks = self.keyed_table(
            "peaks", f"{valuation_ddl}, alerted_peak {AMOUNT}", PORTFOLIO_KEY
        )

    def check(self, messages: DataFrame) -> DataFrame:
        return decode_valuations(messages)

    def process(self, batch: Batch) -> None:
        state = batch.before_for_its_keys(self.peaks)
        combined = with_preceding_max(
            union_new_and_stored(batch.rows, state),
            PORTFOLIO_KEY,
            col("as_of"),
            "newest_date",
            batch.size,
        )
        with cached(
            combined.filter("coalesce(as_of >= newest_date, true)").select(
                *self.peaks.columns
            )
        ) as in_order:
            peak = greatest("total_value", "earlier_peak")
            is_breach = (peak > 0) & (col("total_value") <= peak * (1 - self.fall))
            valuations = with_preceding_max(
                in_order, PORTFOLIO_KEY, col("total_value"), "earlier_peak", batch.size
            )
            valuations = valuations.withColumn("peak_value", when(is_breach, peak))
            alerts = (
                valuations.filter("peak_value is not null")
                .groupBy(*PORTFOLIO_KEY, "peak_value")
                .agg(
                    *(
                        min_by(name, "seq").alias(name)
                        for name in ("seq", "as_of", "total_value")
                    )
                )
                .join(
                    state.withColumnRenamed("alerted_peak", "peak_value"),
                    [*PORTFOLIO_KEY, "peak_value"],
                    "left_anti",
                )
            )
            peaks = valuations.groupBy(*PORTFOLIO_KEY).agg(
                *(F.max(name).alias(name) for name in ("seq", "as_of", "total_value")),
                F.max(coalesce("peak_value", "alerted_peak")).alias("alerted_peak"),
            )
            run_concurrently(
                self.spark,
                lambda: self.alerts.append(alerts, batch.name),
                lambda: self.peaks.upsert(peaks, batch.name),
            )

    def result(self) -> DataFrame:
        return self.alerts.read()
