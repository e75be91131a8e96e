"""Derived inputs shared by several queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import prices
from markbook.operators.nav import messages_to_nav
from markbook.operators.skew import spread
from markbook.sources import database
from markbook.sources.catalog import read_table, read_tables
from markbook.sources.scratch import new_scratch_path


def read_closes(spark: SparkSession, folder: str) -> DataFrame:
    return prices.get_closing_prices(read_table(spark, folder, "ticks"))


def read_returns(spark: SparkSession, folder: str) -> DataFrame:
    return prices.compute_log_returns(read_closes(spark, folder))


def read_validated_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valuation messages into NAV rows, with a rejection `reason` for each invalid message."""
    raw_messages, shares = read_tables(
        spark, folder, "valuation_messages", "portfolio_shares"
    )
    return messages_to_nav(spread(raw_messages), shares)


def copy_history_to_database(spark: SparkSession, folder: str) -> database.NavDatabase:
    """Copy NAV history to a new table in the `spark.markbook.jdbc.*` database, or in an embedded one if unset."""
    options = database.get_jdbc_options(spark) or database.open_embedded_database(
        spark, new_scratch_path(spark, "derby")
    )
    nav_db = database.NavDatabase(spark, options, table=f"nav_{uuid.uuid4().hex}")
    return nav_db.start_from(read_table(spark, folder, "nav_history"))
