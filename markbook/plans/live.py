"""Queries that run a streaming job over a full table of messages and return its output."""

from pyspark.sql import DataFrame, SparkSession

from markbook.jobs.nav import NavTable
from markbook.schemas import EXCHANGE_FEEDS
from markbook.sources.catalog import open_feed, read_table, read_tables
from markbook.sources.feeds import FolderFeed, SharedFeed
from markbook.sources.scratch import new_scratch_path
from markbook.streaming import monitors, nav, ticks, valuation
from markbook.streaming.handover import BackfillToLivePipeline
from markbook.streaming.network import run_pipeline
from markbook.streaming.producers import FeedRecorder, relay_messages


def tick_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw tick feed into a typed table of quotes."""
    feed = open_feed(spark, folder, "tick_messages")
    return ticks.TickIngest(feed, new_scratch_path(spark, "tick_ingest")).run().result()


def stream_tick_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the tick feed, dropping retries and replays but keeping price corrections."""
    feed = open_feed(spark, folder, "tick_messages")
    return ticks.TickDedup(feed, new_scratch_path(spark, "tick_dedup")).run().result()


def stream_late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticks that arrived after their ticker had been quoted for a later date."""
    feed = open_feed(spark, folder, "tick_messages")
    return ticks.LateTicks(feed, new_scratch_path(spark, "late_ticks")).run().result()


def stream_price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Track each ticker's current price and its change since the previous quoted date."""
    feed = open_feed(spark, folder, "tick_messages")
    return ticks.PriceBoard(feed, new_scratch_path(spark, "price_board")).run().result()


def stream_cross_exchange_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-simultaneous quotes for a ticker from two exchanges, where arrival order determines the price."""
    feed = open_feed(spark, folder, "tick_messages")
    return (
        ticks.CrossExchangeSpreads(feed, new_scratch_path(spark, "spreads"))
        .run()
        .result()
    )


def stream_investor_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Fan out ticks to the investors holding each ticker, and report deliveries per investor and date."""
    feed = open_feed(spark, folder, "tick_messages")
    holdings = read_table(spark, folder, "holdings")
    return (
        ticks.InvestorFanOut(feed, holdings, new_scratch_path(spark, "fan_out"))
        .run()
        .result()
    )


def stream_feed_rate_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and invalid tick messages in one-hour windows that slide by 15 minutes."""
    feed = open_feed(spark, folder, "tick_messages")
    return (
        monitors.FeedRates(feed, new_scratch_path(spark, "feed_rates")).run().result()
    )


def stream_feed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each exchange's messages to reveal publishing gaps and incomplete deliveries."""
    feed = open_feed(spark, folder, "tick_messages")
    return (
        monitors.FeedSessions(feed, new_scratch_path(spark, "feed_sessions"))
        .run()
        .result()
    )


def stream_open_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each investor's dates that are pending live valuation, with the tickers still missing a price."""
    feed = open_feed(spark, folder, "tick_messages")
    holdings = read_table(spark, folder, "holdings")
    return (
        valuation.OpenDates(feed, holdings, new_scratch_path(spark, "open_dates"))
        .run()
        .result()
    )


def stream_portfolio_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Value an investor's portfolios as soon as a date is fully priced, and publish the valuations."""
    return _run_live_valuation(spark, folder).result()


def stream_batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find live valuations that differ from a batch recomputation due to late, corrected or replayed ticks."""
    return _run_live_valuation(spark, folder).differences_from_batch()


def stream_nav_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valuation feed into a copy of NAV history, and return the resulting table."""
    shares, history = read_tables(spark, folder, "portfolio_shares", "nav_history")
    feed = open_feed(spark, folder, "valuation_messages")
    work_dir = new_scratch_path(spark, "nav_load")
    return (
        nav.NavLoader(
            feed,
            shares,
            NavTable(spark, f"{work_dir}/nav").start_from(history),
            work_dir,
        )
        .run()
        .result()
    )


def stream_live_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's min, max, mean and standard deviation from the valuation feed, applying restatements."""
    feed = open_feed(spark, folder, "valuation_messages")
    shares = read_table(spark, folder, "portfolio_shares")
    return (
        nav.LiveStatistics(feed, shares, new_scratch_path(spark, "live_statistics"))
        .run()
        .result()
    )


def stream_drawdown_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert each time a portfolio's live value falls 5% below its running peak."""
    feed = open_feed(spark, folder, "valuation_messages")
    return (
        nav.DrawdownAlerts(feed, new_scratch_path(spark, "drawdown_alerts"))
        .run()
        .result()
    )


def feed_to_reports_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from tick feed to report files, and return the registered portfolios' statistics."""
    tables = read_tables(
        spark, folder, "holdings", "portfolio_shares", "investor_portfolios"
    )
    return run_pipeline(
        open_feed(spark, folder, "tick_messages"),
        *tables,
        new_scratch_path(spark, "network"),
    )


def archive_to_live_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill NAV from the quote archive, cut over to the live feed, and return the resulting table."""
    archive, holdings, shares = read_tables(
        spark, folder, "ticks", "holdings", "portfolio_shares"
    )
    feed = open_feed(spark, folder, "tick_messages")
    work_dir = new_scratch_path(spark, "handover")
    return (
        BackfillToLivePipeline(
            archive,
            feed,
            holdings,
            shares,
            NavTable(spark, f"{work_dir}/nav"),
            work_dir,
        )
        .run()
        .result()
    )


def multi_producer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages consumed when independent exchanges publish to a shared feed ordered by arrival."""
    outboxes = {name: read_table(spark, folder, name) for name in EXCHANGE_FEEDS}
    work_dir = new_scratch_path(spark, "shared_feed")
    return relay_messages(
        outboxes, FeedRecorder(SharedFeed(spark, f"{work_dir}/feed"), work_dir)
    ).result()


def _run_live_valuation(spark: SparkSession, folder: str) -> valuation.LiveValuation:
    feed = open_feed(spark, folder, "tick_messages")
    holdings = read_table(spark, folder, "holdings")
    work_dir = new_scratch_path(spark, "live_valuation")
    return valuation.LiveValuation(
        feed, holdings, FolderFeed(spark, f"{work_dir}/feed").create(), work_dir
    ).run()
