"""Queries for portfolio statistics and the reports built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from markbook.jobs.reports import write_reports
from markbook.operators import statistics
from markbook.schemas import PORTFOLIO_KEY
from markbook.sources.catalog import read_table, read_tables
from markbook.sources.scratch import new_scratch_path


def overall_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each portfolio's best and worst daily change and percent change over its full history."""
    return statistics.overall_extremes(read_table(spark, folder, "nav_history"))


def yearly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each portfolio's best and worst daily changes per calendar year, numbered from the oldest year."""
    yearly_df = statistics.yearly_extremes(read_table(spark, folder, "nav_history"))
    position = statistics.position_in_portfolio(asc("nav_year"))
    return yearly_df.select(
        *PORTFOLIO_KEY,
        "nav_year",
        position.alias("year_position"),
        *statistics.EXTREMES
    )


def nav_mean_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of each portfolio's NAV per share over its full history."""
    return statistics.nav_levels(read_table(spark, folder, "nav_history"))


def period_mean_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of NAV per share for each requested portfolio and period."""
    return statistics.requested_levels(
        *read_tables(spark, folder, "nav_history", "report_requests")
    )


def monthly_average_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each portfolio's mean NAV per share per calendar month, numbered from the latest month."""
    monthly_df = statistics.monthly_averages(read_table(spark, folder, "nav_history"))
    position = statistics.position_in_portfolio(desc("month_start"))
    return monthly_df.select(
        *PORTFOLIO_KEY,
        "month_start",
        position.alias("month_position"),
        "nav_days",
        "mean_nav"
    )


def nav_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the NAV history for each requested portfolio and period, ordered by date."""
    return statistics.statements(
        *read_tables(spark, folder, "nav_history", "report_requests")
    )


def portfolio_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return all five groups of statistics as one nested record per registered portfolio."""
    return statistics.analyse(
        *read_tables(spark, folder, "nav_history", "investor_portfolios")
    )


def portfolio_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write each registered portfolio's five-section report as a text file, and return the reports."""
    nav_history, portfolios = read_tables(
        spark, folder, "nav_history", "investor_portfolios"
    )
    return write_reports(
        nav_history, portfolios, new_scratch_path(spark, "reports")
    ).drop("path")
