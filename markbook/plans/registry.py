"""Queries on the registry of investors, portfolios and ownership."""

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics import networks
from markbook.jobs.registry import Registry
from markbook.operators import registry
from markbook.sources.catalog import read_table, read_tables
from markbook.sources.scratch import new_scratch_path


def registry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the incoming batch to a copy of the registry, enforcing not-null, length and foreign key constraints."""
    registry_dfs = read_tables(
        spark, folder, "investors", "portfolios", "investor_portfolios"
    )
    registry_copy = Registry(spark, new_scratch_path(spark, "registry")).start_from(
        *registry_dfs
    )
    registry_copy.load(read_table(spark, folder, "registry_updates"))
    return registry_copy.records()


def registry_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find all not-null and length constraint violations in the incoming batch."""
    return registry.find_constraint_violations(
        read_table(spark, folder, "registry_updates")
    )


def registry_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the incoming batch and flag those with conflicting values."""
    return registry.find_duplicate_keys(read_table(spark, folder, "registry_updates"))


def registry_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find holdings, NAV rows and incoming ownership rows that reference an unregistered investor or portfolio."""
    sources = {
        name: read_table(spark, folder, name) for name in ("holdings", "nav_history")
    }
    sources["registry_updates"] = read_table(spark, folder, "registry_updates").filter(
        "entity = 'ownership'"
    )
    return registry.find_orphan_records(
        sources, *read_tables(spark, folder, "investors", "portfolios")
    )


def ownership_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of investors connected, directly or transitively, by jointly owned portfolios."""
    return networks.ownership_groups(
        *read_tables(spark, folder, "investors", "investor_portfolios")
    )
