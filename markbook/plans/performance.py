"""Queries on NAV history: data quality, portfolio returns and risk."""

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics import (
    anomalies,
    clusters,
    estimates,
    forecast,
    performance,
    risk,
)
from markbook.operators import quality
from markbook.plans.inputs import read_returns
from markbook.sources.catalog import read_table, read_tables


def nav_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing trading days within each portfolio's history."""
    return quality.find_history_gaps(read_table(spark, folder, "nav_history"))


def lagging_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Find registered portfolios whose report would be missing or based on stale history."""
    return quality.lagging_portfolios(
        *read_tables(spark, folder, "nav_history", "investor_portfolios", "holdings")
    )


def nav_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored percent changes inconsistent with the NAV series, e.g. after a producer restart or a lost row."""
    return quality.find_inconsistent_changes(read_table(spark, folder, "nav_history"))


def nav_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag likely valuation errors: days when a portfolio deviated from its usual relationship to its peers."""
    return anomalies.detect_anomalous_days(read_table(spark, folder, "nav_history"))


def monthly_nav_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's month-end NAV with its monthly and year-to-date returns."""
    return performance.compute_monthly_returns(read_table(spark, folder, "nav_history"))


def yearly_performance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all portfolios by their return in each calendar year."""
    return performance.rank_yearly_returns(read_table(spark, folder, "nav_history"))


def top_daily_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five gainers and losers among all portfolios on each day."""
    return performance.find_top_movers(read_table(spark, folder, "nav_history"))


def assets_by_city_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up month-end assets by investor city and cumulative flag, with city subtotals and monthly totals."""
    tables = read_tables(
        spark, folder, "nav_history", "portfolio_shares", "investors", "portfolios"
    )
    return performance.aggregate_assets_by_city(*tables)


def rolling_nav_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-day mean and standard deviation and the 52-week range of NAV per share, by portfolio and day."""
    return risk.compute_rolling_statistics(read_table(spark, folder, "nav_history"))


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponentially weighted daily volatility, which reacts quickly to recent moves."""
    return risk.compute_ewma_volatility(read_table(spark, folder, "nav_history"))


def nav_max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's maximum NAV drawdown, with its peak, trough and recovery dates."""
    return risk.compute_max_drawdowns(read_table(spark, folder, "nav_history"))


def historical_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's one-day 95% value at risk and expected shortfall from its own history."""
    return risk.compute_value_at_risk(read_table(spark, folder, "nav_history"))


def portfolio_market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's market beta from its daily changes."""
    return risk.compute_market_betas(
        read_table(spark, folder, "nav_history"), read_returns(spark, folder)
    )


def portfolio_risk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster portfolios into four peer groups with similar daily risk."""
    return clusters.cluster_points(
        clusters.build_risk_features(read_table(spark, folder, "nav_history"))
    )


def volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next-month volatility with a model trained on pre-2024 data, alongside actuals from 2024 onward."""
    return forecast.forecast_volatility(read_table(spark, folder, "nav_history"))


def approx_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of daily percent changes across all portfolios for each year, using a sketch."""
    return estimates.estimate_change_quantiles(read_table(spark, folder, "nav_history"))


def approx_active_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct investors and portfolios valued in each month and year, using sketches."""
    return estimates.estimate_active_portfolios(
        read_table(spark, folder, "nav_history")
    )
