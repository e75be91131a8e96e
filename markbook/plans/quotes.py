"""Queries on the quote archive: closing prices, the trading calendar, data quality and market summaries."""

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics import estimates, factors, market, neighbours
from markbook.jobs import feeds
from markbook.operators import messages, prices, quality, trading_days
from markbook.plans.inputs import read_closes, read_returns
from markbook.sources.catalog import read_table, read_tables
from markbook.sources.feeds import FolderFeed
from markbook.sources.scratch import new_scratch_path


def closing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last price received per ticker and date, which is the price used for valuation."""
    return prices.get_closing_quotes(read_table(spark, folder, "ticks"))


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered trading days from the feed's start date to the latest quote."""
    return trading_days.build_trading_calendar(read_table(spark, folder, "ticks"))


def off_calendar_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Find quotes dated on a weekend or holiday, when no exchange should have sent any."""
    return trading_days.find_off_calendar_quotes(read_table(spark, folder, "ticks"))


def quote_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quotes expected from a complete feed: one row per listed ticker and trading day."""
    return trading_days.quote_grid(*read_tables(spark, folder, "ticks", "instruments"))


def missing_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each listed ticker and trading day for which no price was received."""
    return trading_days.missing_quotes(
        *read_tables(spark, folder, "ticks", "instruments")
    )


def feed_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates, incomplete quotes, re-quotes and non-positive prices per exchange and day."""
    return quality.compute_daily_feed_quality(read_table(spark, folder, "ticks"))


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find closes deviating more than 30% from the median of the previous 21, as these would distort valuations."""
    return quality.find_price_spikes(read_closes(spark, folder))


def frozen_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of three or more identical closes, which suggest that a feed is repeating a stale price."""
    return quality.frozen_prices(read_closes(spark, folder))


def unlisted_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find quoted or held tickers that no exchange lists, each with a suggested spelling from the listed tickers."""
    return quality.unlisted_tickers(
        *read_tables(spark, folder, "ticks", "holdings", "instruments")
    )


def monthly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per ticker and month."""
    return market.compute_monthly_bars(read_table(spark, folder, "ticks"))


def exchange_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-weighted daily index per exchange, as a benchmark for portfolios."""
    return market.compute_exchange_indexes(
        read_returns(spark, folder), read_table(spark, folder, "instruments")
    )


def approx_busiest_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickers that account for at least 1% of a month's feed rows, using a sketch."""
    return estimates.find_frequent_tickers(read_table(spark, folder, "ticks"))


def approx_correlated_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours by return correlation across the whole market."""
    return neighbours.find_similar_tickers(read_returns(spark, folder))


def return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's loadings on the three common factors that explain the most variance in returns."""
    return factors.return_factors(read_returns(spark, folder))


def exchange_feed_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the trading-day quotes to one feed as JSON messages, and return the decoded messages."""
    feed = FolderFeed(spark, new_scratch_path(spark, "tick_feed"))
    feeds.publish_ticks(read_table(spark, folder, "ticks"), feed, batch="archive")
    return messages.decode_trusted(feed.read(), messages.TICK_FIELDS).drop("sent_at")


def price_archive_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the live feed's new and corrected prices into a table of the archive's closing prices."""
    work_dir = new_scratch_path(spark, "price_archive")
    closes_table = feeds.open_closes_table(spark, f"{work_dir}/closes")
    closes_table.replace(read_closes(spark, folder))
    return feeds.merge_feed_prices(
        read_table(spark, folder, "tick_messages"),
        closes_table,
        f"{work_dir}/quarantine",
    )
