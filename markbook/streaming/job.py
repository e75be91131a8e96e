"""Shared infrastructure for streaming jobs: checkpointing, quarantine and the micro-batch loop.

These feeds allow arbitrarily late messages and may be heavily skewed towards one ticker or investor.
Jobs whose state is more than a running aggregate therefore keep it in tables and update it with
ordinary joins, which can pre-aggregate and split a hot key; a stateful function would receive all of
that key's messages in one task.

Every write is named after its micro-batch, and state is read as it was before that batch, so a batch
that fails between two writes can be retried safely.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.streaming import StreamingQuery

from markbook.jobs.quarantine import Quarantine
from markbook.operators.skew import spread
from markbook.sources.feeds import Source
from markbook.sources.tables import AppendTable, KeyedTable, RowFilter
from markbook.streaming.arrivals import ArrivalTracker

# Batches of at most this many messages are decoded and aggregated in a single task to avoid shuffles.
SMALL_BATCH_THRESHOLD = 1_000


@dataclass
class Batch:
    """The valid rows of one micro-batch, the name that identifies its writes, and an upper bound on its size."""

    rows: DataFrame
    name: str
    size: int | None = None

    def before(
        self, table: KeyedTable, row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Read `table` as it was before this batch's first attempt, optionally applying `row_filter`."""
        return table.read(without=self.name, only=row_filter)

    def before_for_its_keys(self, table: KeyedTable) -> DataFrame:
        """Read the pre-batch state of `table` for the keys in this batch."""
        keys = self.rows.select(*table.key).distinct()
        return self.before(table, lambda df: df.join(keys, table.key, "left_semi"))

    def before_on_its_dates(self, table: KeyedTable) -> DataFrame:
        """Read the pre-batch state of `table` for this batch's trade dates. The filter is pushed down to the scan."""
        if not table.exists(without=self.name):
            return table.empty()
        date_literals = ", ".join(
            ["null", *(f"date'{day}'" for day in self.trade_dates)]
        )
        return self.before(table).filter(f"trade_date in ({date_literals})")

    @cached_property
    def trade_dates(self) -> list[date]:
        return self.rows.agg(collect_set("trade_date")).first()[0]


def union_new_and_stored(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union both DataFrames with an `is_new` flag. Columns missing from either side are filled with nulls."""
    new_df = new_df.withColumn("is_new", lit(True))
    stored_df = stored_df.withColumn("is_new", lit(False))
    return new_df.unionByName(stored_df, allowMissingColumns=True)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in `folder`.

    A job started on a previously used folder resumes from its checkpoint.
    """

    output_mode = "append"

    def __init__(self, source: Source, folder: str):
        self.spark = source.spark
        self.source = source
        self.folder = folder

    def stream(self) -> DataFrame:
        return self.source.stream()

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch of `stream`. After a failure, the call is retried with the same arguments."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "10 seconds"). If unset, process available data and stop."""
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_named)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .start()
        )

    def run(self, every: str | None = None) -> Self:
        """Start the job and block until it terminates."""
        self.start(every).awaitTermination()
        return self

    def keyed_table(self, name: str, schema: str, key: list[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)

    @staticmethod
    def store_aggregates(
        table: KeyedTable, batch_df: DataFrame, batch_name: str
    ) -> None:
        """Upsert the output of a streaming aggregation.

        Spark commits aggregation state only when the output is consumed, so a retry evaluates it even if
        the batch was already written.
        """
        if table.has_batch(batch_name):
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, batch_name)

    def _write_named(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is persisted in the checkpoint. It distinguishes a retry from another job's batch with the same ID.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.write_batch(batch_df, f"{batch_id:08d}-{query_id}")


class FeedJob(StreamJob):
    """A job that decodes messages, quarantines invalid ones and processes the rest.

    Set `needs_order` if the result depends on arrival order. Batches are then passed to `process` in
    `seq` order, and previously ingested messages are quarantined with the reason `replay`.
    """

    needs_order = False

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        self.quarantine = Quarantine(self.spark, f"{folder}/quarantine")
        self.arrivals = ArrivalTracker(self.spark, folder)
        self.most_at_once: int | None = None

    def stream(self) -> DataFrame:
        if not self.needs_order:
            return super().stream()
        messages, self.most_at_once = self.source.stream_in_order()
        return messages

    @abstractmethod
    def check(self, messages: DataFrame) -> DataFrame:
        """Decode and validate messages, setting `reason` on invalid ones."""

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Update the job's tables from the valid rows of one micro-batch."""

    def write_batch(self, batch_df: DataFrame, batch_name: str) -> None:
        if not self.needs_order:
            self._screen_and_process(self.check(spread(batch_df)), batch_name)
            return
        for messages, step_name, size in self.arrivals.steps(
            batch_df, batch_name, self.most_at_once
        ):
            decoded_df = self.check(
                messages if size <= SMALL_BATCH_THRESHOLD else spread(messages)
            )
            decoded_df = decoded_df.withColumn(
                "reason", expr("if(is_replay, 'replay', reason)")
            ).drop("is_replay")
            self._screen_and_process(decoded_df, step_name, size)

    def _screen_and_process(
        self, decoded_df: DataFrame, batch_name: str, size: int | None = None
    ) -> None:
        with self.quarantine.screen(decoded_df, batch_name) as valid_df:
            self.process(
                Batch(
                    (
                        valid_df.coalesce(1)
                        if size and size <= SMALL_BATCH_THRESHOLD
                        else valid_df
                    ),
                    batch_name,
                    size,
                )
            )
