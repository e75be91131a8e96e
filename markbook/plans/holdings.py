"""Queries on portfolio holdings: exposure, overlap, and the risk of the current allocation."""

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics import allocation, correlations, exposure, networks, overlap
from markbook.operators import nav
from markbook.operators.prices import get_latest_prices
from markbook.plans.inputs import read_closes, read_returns
from markbook.sources.catalog import read_table, read_tables


def share_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each portfolio's share count with its total quantity, and flag portfolios that use the default."""
    return nav.audit_share_counts(
        *read_tables(spark, folder, "holdings", "portfolio_shares")
    )


def portfolio_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each portfolio's concentration in its largest positions, at the latest known prices."""
    ticks, holdings = read_tables(spark, folder, "ticks", "holdings")
    return exposure.compute_concentration(get_latest_prices(ticks), holdings)


def ticker_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total investor exposure to each ticker at its latest price, with the gain over its list price."""
    ticks, holdings, instruments = read_tables(
        spark, folder, "ticks", "holdings", "instruments"
    )
    return exposure.compute_exposure_by_ticker(
        get_latest_prices(ticks), holdings, instruments
    )


def historical_stress_test(spark: SparkSession, folder: str) -> DataFrame:
    """Find each portfolio's worst day by applying historical daily price moves to its current positions."""
    return exposure.stress_test(
        read_closes(spark, folder), read_table(spark, folder, "holdings")
    )


def portfolio_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of portfolios from different investors that share at least half of their combined tickers."""
    return overlap.find_overlapping_portfolios(read_table(spark, folder, "holdings"))


def holding_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank for tickers and investors in the holdings graph, through which forced selling spreads."""
    return networks.compute_holdings_page_rank(read_table(spark, folder, "holdings"))


def coheld_ticker_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of tickers held in the same portfolio."""
    return correlations.compute_coheld_correlations(
        read_returns(spark, folder), read_table(spark, folder, "holdings")
    )


def minimum_variance_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the long-only weights of each portfolio's tickers that minimize its daily variance."""
    return allocation.minimum_variance_weights(
        read_returns(spark, folder), read_table(spark, folder, "holdings")
    )
