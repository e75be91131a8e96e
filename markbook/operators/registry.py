"""Table-level constraint checks for the registry of investors, portfolios and ownership."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from markbook.schemas import PORTFOLIO_KEY


class EntitySchema(NamedTuple):
    """The required, non-nullable columns of an update for one entity type."""

    key: list[str]
    attributes: list[str]


ENTITIES = {
    "investor": EntitySchema(["investor_id"], ["entity_name", "city"]),
    "portfolio": EntitySchema(["portfolio_id"], ["entity_name", "cumulative"]),
    "ownership": EntitySchema(PORTFOLIO_KEY, []),
}
ATTRIBUTES = ["entity_name", "city", "cumulative"]

# Maximum length of each string column, in Unicode code points.
MAX_LENGTHS = {"investor_id": 10, "portfolio_id": 10, "entity_name": 100, "city": 100}


def find_constraint_violations(updates: DataFrame) -> DataFrame:
    """Return one row per update and invalid column, marked `null_value`, `too_long` or `unknown_entity`."""
    return updates.select("seq", inline(array(*_build_constraint_checks()))).filter(
        "violation is not null"
    )


def validate_updates(updates: DataFrame) -> DataFrame:
    """Add a `reason` column with each update's first violation, or null if it is valid."""
    return updates.withColumn(
        "reason",
        coalesce(*(check["violation"] for check in _build_constraint_checks())),
    )


def find_duplicate_keys(updates: DataFrame) -> DataFrame:
    """Find keys that appear in multiple updates, with the number of distinct records as `variant_count`."""
    has_key = " or ".join(
        " and ".join(
            [f"entity = '{name}'", *(f"{column} is not null" for column in schema.key)]
        )
        for name, schema in ENTITIES.items()
    )
    required_cols = (
        when(_is_required(name), col(name)).alias(name)
        for name in PORTFOLIO_KEY + ATTRIBUTES
    )
    variants = (
        updates.filter(has_key)
        .groupBy("entity", *required_cols)
        .agg(
            count("*").alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    return (
        variants.groupBy("entity", *PORTFOLIO_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("variant_count"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
        .filter("row_count > 1")
    )


def flag_unknown_ids(
    df: DataFrame, investors: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Add `unknown_investor` and `unknown_portfolio` flags for foreign key violations."""
    for entity, registry_df in (("investor", investors), ("portfolio", portfolios)):
        known_ids = registry_df.select(
            f"{entity}_id", lit(False).alias(f"unknown_{entity}")
        )
        df = df.join(known_ids, f"{entity}_id", "left").fillna(
            {f"unknown_{entity}": True}
        )
    return df


def find_orphan_records(
    sources: Mapping[str, DataFrame], investors: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Count rows per source table and portfolio key where the investor or portfolio id is unregistered."""
    tagged_dfs = (
        df.select(lit(name).alias("source_table"), *PORTFOLIO_KEY)
        for name, df in sources.items()
    )
    row_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .dropna(subset=PORTFOLIO_KEY)
        .groupBy("source_table", *PORTFOLIO_KEY)
        .agg(count("*").alias("row_count"))
    )
    return (
        flag_unknown_ids(row_counts, investors, portfolios)
        .filter("unknown_investor or unknown_portfolio")
        .select(
            "source_table",
            *PORTFOLIO_KEY,
            "unknown_investor",
            "unknown_portfolio",
            "row_count",
        )
    )


def _is_required(column: str) -> Column:
    return col("entity").isin(
        [
            name
            for name, schema in ENTITIES.items()
            if column in schema.key + schema.attributes
        ]
    )


def _build_constraint_checks() -> list[Column]:
    """Build one `(column_name, violation, text_length)` struct per column; `violation` is null if it is valid."""
    is_known_entity = coalesce(col("entity").isin(list(ENTITIES)), lit(False))
    null_length = lit(None).cast("int")
    checks = [("entity", when(~is_known_entity, "unknown_entity"), null_length)]
    for name in PORTFOLIO_KEY + ATTRIBUTES:
        violation, length = when(isnull(name), "null_value"), null_length
        if name in MAX_LENGTHS:
            length = F.length(name)
            violation = violation.when(length > MAX_LENGTHS[name], "too_long")
        checks.append((name, when(_is_required(name), violation), length))
    return [
        struct(
            lit(name).alias("column_name"),
            violation.alias("violation"),
            length.alias("text_length"),
        )
        for name, violation, length in checks
    ]
