"""Load the registry of investors, portfolios and ownership."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from markbook import schemas
from markbook.jobs.concurrency import run_concurrently
from markbook.jobs.quarantine import Quarantine
from markbook.operators.messages import filter_accepted, filter_rejected
from markbook.operators.registry import (
    ATTRIBUTES,
    ENTITIES,
    validate_updates,
    flag_unknown_ids,
)
from markbook.operators.sequences import latest_per_key
from markbook.schemas import PORTFOLIO_KEY
from markbook.sources.tables import KeyedTable


class Registry:
    """The three registry tables and their quarantine table, under one directory. Each is created on first write."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.tables = {
            entity: KeyedTable(
                spark,
                f"{base_dir}/{name}",
                schemas.INPUT_TABLE_SCHEMAS[name],
                ENTITIES[entity].key,
            )
            for entity, name in zip(
                ENTITIES, ("investors", "portfolios", "investor_portfolios")
            )
        }
        self.quarantine = Quarantine(
            spark,
            f"{base_dir}/quarantine",
            f"{schemas.REGISTRY_UPDATES_SCHEMA}, reason string",
        )

    def start_from(
        self, investors: DataFrame, portfolios: DataFrame, ownership: DataFrame
    ) -> "Registry":
        """Overwrite the registry tables with data that is already valid."""
        table_data = zip(self.tables.values(), (investors, portfolios, ownership))
        run_concurrently(
            self.spark, *(partial(table.replace, df) for table, df in table_data)
        )
        return self

    def load(self, updates: DataFrame) -> None:
        """Upsert valid updates and quarantine invalid ones. Records are never deleted.

        Investors and portfolios are written first, so ownership rows can reference ids from the same batch
        and an interrupted load leaves no orphaned records.
        """
        validated = validate_updates(updates)
        run_concurrently(
            self.spark,
            lambda: self._upsert_records("investor", filter_accepted(validated)),
            lambda: self._upsert_records("portfolio", filter_accepted(validated)),
        )
        ownership = filter_accepted(validated).filter("entity = 'ownership'")
        ownership = flag_unknown_ids(
            ownership, self.tables["investor"].read(), self.tables["portfolio"].read()
        )
        reason = coalesce(
            *(
                when(col(flag), flag)
                for flag in ("unknown_investor", "unknown_portfolio")
            )
        )
        remaining = ownership.select(
            *updates.columns, reason.alias("reason")
        ).unionByName(filter_rejected(validated))
        with self.quarantine.screen(remaining) as valid_ownership:
            self.tables["ownership"].upsert(
                valid_ownership.select(*PORTFOLIO_KEY).distinct()
            )

    def records(self) -> DataFrame:
        """Return the union of all three tables in the update record layout."""
        entity_dfs = (
            table.read()
            .withColumn("entity", lit(entity))
            .withColumnRenamed(f"{entity}_name", "entity_name")
            for entity, table in self.tables.items()
        )
        records = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entity_dfs
        )
        return records.select("entity", *PORTFOLIO_KEY, *ATTRIBUTES)

    def _upsert_records(self, entity: str, updates: DataFrame) -> None:
        table = self.tables[entity]
        latest = latest_per_key(updates.filter(col("entity") == entity), table.key)
        table.upsert(latest.withColumnRenamed("entity_name", f"{entity}_name"))
