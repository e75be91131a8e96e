"""Quarantine for invalid rows and their rejection reasons, so that a job can continue with the valid rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from markbook.operators.messages import filter_accepted, filter_rejected
from markbook.schemas import REJECTED_MESSAGES_SCHEMA
from markbook.sources.scratch import cached
from markbook.sources.tables import AppendTable


class Quarantine(AppendTable):
    def __init__(
        self, spark: SparkSession, path: str, schema: str = REJECTED_MESSAGES_SCHEMA
    ):
        super().__init__(spark, path, schema)

    @contextmanager
    def screen(self, df: DataFrame, batch: str | None = None) -> Iterator[DataFrame]:
        """Quarantine rows with a rejection `reason` and yield the rest. The input is cached so validation runs once."""
        if "payload" in df.columns:
            df = df.selectExpr(
                "* except (payload)", "if(reason is null, null, payload) as payload"
            )
        with cached(df) as cached_df:
            self.append(filter_rejected(cached_df), batch)
            yield filter_accepted(cached_df)
