"""Queries that value holdings from the quote archive and identify missing prices that block valuations."""

from pyspark.sql import DataFrame, SparkSession

from markbook.jobs import feeds
from markbook.operators import (
    completeness,
    messages,
    positions,
    prices,
    statistics,
    valuation,
)
from markbook.operators.skew import spread
from markbook.operators.trading_days import filter_trading_days
from markbook.sources.catalog import read_table, read_tables
from markbook.sources.feeds import FolderFeed
from markbook.sources.scratch import checkpoint, new_scratch_path


def required_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickers each investor needs prices for, with positions summed across their portfolios."""
    return completeness.get_required_tickers(read_table(spark, folder, "holdings"))


def investor_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether all of an investor's tickers are priced on each date, a prerequisite for its valuations."""
    return completeness.compute_daily_completeness(
        *read_tables(spark, folder, "ticks", "holdings")
    )


def blocking_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickers whose missing prices block valuations on trading days, and count how often."""
    ticks, holdings = read_tables(spark, folder, "ticks", "holdings")
    return completeness.blocking_tickers(filter_trading_days(ticks), holdings)


def position_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each position's value on every date its ticker has a closing price."""
    return positions.compute_position_values(
        *read_tables(spark, folder, "ticks", "holdings")
    )


def batch_portfolio_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Value every portfolio on every fully priced date, with daily changes, and publish the valuations."""
    feed = FolderFeed(spark, new_scratch_path(spark, "valuation_feed"))
    return feeds.publish_valuations(
        *read_tables(spark, folder, "ticks", "holdings"), feed, batch="archive"
    )


def investor_total_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each investor's total daily value and daily change across all their portfolios."""
    return valuation.value_investors(*read_tables(spark, folder, "ticks", "holdings"))


def carried_forward_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Value portfolios, forward-filling missing quotes with closing prices up to a week old."""
    return valuation.value_with_stale_prices(
        *read_tables(spark, folder, "ticks", "holdings")
    )


def monthly_change_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each portfolio's monthly gain or loss to its positions."""
    return valuation.attribute_monthly_changes(
        *read_tables(spark, folder, "ticks", "holdings")
    )


def yearly_extremes_from_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's best and worst daily changes per year directly from trading-day quotes."""
    ticks, holdings = read_tables(spark, folder, "ticks", "holdings")
    return statistics.yearly_extremes(
        valuation.value_portfolios(filter_trading_days(ticks), holdings)
    )


def valuation_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the historical valuations that are restated or backfilled by backdated prices in the live feed."""
    ticks, raw_df, holdings = read_tables(
        spark, folder, "ticks", "tick_messages", "holdings"
    )
    corrections = checkpoint(
        prices.get_closing_prices(
            messages.filter_accepted(messages.decode_ticks(spread(raw_df)))
        )
    )
    return valuation.compute_restated_values(ticks, corrections, holdings)
