"""Parquet tables that support safe retries of failed writes.

Every write adds one new subdirectory and leaves existing ones unchanged, so an interrupted job loses no
data and no files are removed during a read. A write may carry a `batch` name, which makes it idempotent.
A keyed table can also be read as it was before that batch, which a retried micro-batch requires. Each
table supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    isnull,
    lit,
    md5,
    row_number,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from markbook.sources.folders import Folder

# Deltas are compacted after this many upserts. The snapshot is rewritten only once they reach this fraction
# of its size, so the cost of compaction stays proportional to the volume of upserted data.
COMPACT_EVERY = 16
COMPACTION_RATIO = 0.25

_VERSION_PATTERN = re.compile(r"\d{10}-(snapshot$|changes-|folded-)")

RowFilter = Callable[[DataFrame], DataFrame]


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()

    def empty(self) -> DataFrame:
        return self._scan([], self.schema)

    def _scan(self, names: Sequence[str], schema: str) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        df = reader.parquet(*map(self.folder.child, names))
        # limit(0) tells Catalyst that the relation is empty, so it can eliminate joins against it.
        return df if names else df.limit(0)


class AppendTable(_Table):
    """An append-only table. Any Parquet reader sees it as partitioned by `batch`."""

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append `df` unless `batch` was already written. The batch name defaults to a content hash."""
        df = df.select(*self.columns)
        name = f"batch={batch or fingerprint(df)}"
        if not self.folder.has(name):
            self.folder.publish(name, parquet_writer(df).save)

    def read(self) -> DataFrame:
        return self._scan(self.folder.names(), self.schema)


class DeduplicationLog(_Table):
    """A log of each ingested message's `seq` and `digest`, used to distinguish replays from late messages.

    Each batch's directory name includes its `seq` range, so checking a batch of new messages reads no files.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "seq bigint, digest bigint")

    def add(self, messages: DataFrame, low: int, high: int, batch: str) -> None:
        if not self.folder.has(name := f"{low}_{high}_{batch}"):
            self.folder.publish(
                name, parquet_writer(messages.select(*self.columns)).save
            )

    def between(self, low: int, high: int, without: str | None = None) -> DataFrame:
        """Return the entries in an inclusive `seq` range, excluding the batch named `without`."""
        names = [
            name
            for name, min_seq, max_seq in self._ranges(without)
            if min_seq <= high and max_seq >= low
        ]
        return self._scan(names, self.schema).filter(col("seq").between(low, high))

    def highest(self, without: str | None = None) -> int | None:
        return max((max_seq for _, _, max_seq in self._ranges(without)), default=None)

    def _ranges(self, without: str | None) -> list[tuple[str, int, int]]:
        parts = ((name, *name.split("_", 2)) for name in self.folder.names())
        return [
            (name, int(low), int(high))
            for name, low, high, batch in parts
            if batch != without
        ]


class KeyedTable(_Table):
    """A merge-on-read table with one row per non-null `key`, stored as a snapshot plus later deltas.

    An upsert writes only its own rows, so restating one old day doesn't rewrite a year of history.
    `partitions` optionally maps partition column names to expressions over the key. Their values become
    directories, which `read_partitions` can read selectively.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partitions: Mapping[str, Column] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.partitions = dict(partitions or {})

    def exists(self, without: str | None = None) -> bool:
        return any(self._live_versions(without))

    def read(
        self, without: str | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were before the batch named `without`.

        `only` filters each scan to the required keys, so other rows are not shuffled when merging versions.
        """
        return self._merge(*self._live_versions(without), only)

    def has_batch(self, batch: str) -> bool:
        return bool(self._versions_of(batch))

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by `batch`."""
        return self._scan(self._versions_of(batch), self.schema)

    def read_partitions(
        self, partition_values: Iterable[Sequence], only: RowFilter | None = None
    ) -> DataFrame:
        """Read the current rows of the partitions in `partition_values`. All other partitions are pruned."""
        paths = {
            "/".join(f"{name}={value}" for name, value in zip(self.partitions, values))
            for values in partition_values
        }

        def list_existing_paths(version: str) -> list[str]:
            if len(self.partitions) == 1 and len(paths) > 1:
                return [path for path in self.folder.names(version) if path in paths]
            return [path for path in paths if self.folder.has(f"{version}/{path}")]

        return self._read_directories(list_existing_paths, only)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, which must have one row per key."""
        self._write(f"{self._next_version():010d}-snapshot", df.select(*self.columns))

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Upsert `df`, which must have one row per key, unless `batch` was already written."""
        if batch and self.has_batch(batch):
            return
        # Compact before writing, so compaction never includes a batch that may still be retried.
        self._tidy()
        self._write_changes(f"changes-{batch or 'unnamed'}", df)

    def compact(self) -> None:
        """Compact the deltas into a new snapshot. Unpartitioned tables are sorted by date for data skipping."""
        df = self.read()
        sort_columns = sorted(
            self.key, key=lambda name: df.schema[name].dataType != DateType()
        )
        self.replace(df if self.partitions else df.orderBy(*sort_columns))

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer use. Removing them is left to a retention policy."""
        snapshot, deltas = self._live_versions()
        return [
            self.folder.child(name)
            for name in self.folder.names()
            if name not in snapshot + deltas
        ]

    def _live_versions(self, without: str | None = None) -> tuple[list[str], list[str]]:
        """Return the latest snapshot, if any, and the later deltas that compaction has not superseded."""
        names = [
            name
            for name in self.folder.names()
            if not name.endswith(f"-changes-{without}")
        ]
        if not all(map(_VERSION_PATTERN.match, names)):
            raise ValueError(
                f"{self.folder.path} holds other files than those of a keyed table"
            )
        deltas = []
        max_live_version = max(names, default="")[:10]
        for name in reversed(names):
            if name[10:] == "-snapshot":
                return [name], deltas
            if name[:10] <= max_live_version:
                deltas.insert(0, name)
                max_live_version = (
                    name[-10:] if name[10:].startswith("-folded-") else max_live_version
                )
        return [], deltas

    def _read_directories(
        self, select_paths: Callable[[str], Iterable[str]], only: RowFilter | None
    ) -> DataFrame:
        """Read the current rows from the directories that `select_paths` returns for each version."""
        paths = (
            [f"{name}/{path}" for name in names for path in select_paths(name)]
            for names in self._live_versions()
        )
        return self._merge(*paths, only)

    def _versions_of(self, batch: str) -> list[str]:
        return [
            name for name in self.folder.names() if name.endswith(f"-changes-{batch}")
        ]

    def _next_version(self) -> int:
        snapshot, deltas = self._live_versions()
        return max((int(name[:10]) for name in snapshot + deltas), default=0) + 1

    def _tidy(self) -> None:
        """Compact recent upserts with earlier compacted deltas that are not much larger, keeping their count logarithmic."""
        snapshot, deltas = self._live_versions()
        start_index = sum(name[10:].startswith("-folded-") for name in deltas)
        if len(deltas) - start_index < COMPACT_EVERY:
            return
        sizes = [self.folder.size_of(name) for name in deltas]
        if sum(sizes) >= COMPACTION_RATIO * sum(map(self.folder.size_of, snapshot)):
            self.compact()
            return
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        self._write_changes(
            f"folded-after-{[*snapshot, *deltas][start_index][:10]}",
            self._merge([], deltas[start_index:]),
        )

    def _merge(
        self, snapshot: list[str], deltas: list[str], only: RowFilter | None = None
    ) -> DataFrame:
        only = only or (lambda df: df)
        if not deltas:
            return only(self._scan(snapshot, self.schema)).select(*self.columns)
        updates = only(self._scan(deltas, f"{self.schema}, version int"))
        if len({name[:10] for name in deltas}) > 1:
            version_window = Window.partitionBy(*self.key).orderBy(desc("version"))
            updates = updates.withColumn(
                "age", row_number().over(version_window)
            ).filter("age = 1")
        updates = updates.select(*self.columns)
        if not snapshot:
            return updates
        return updates.unionByName(
            only(self._scan(snapshot, self.schema)).join(updates, self.key, "left_anti")
        )

    def _write_changes(self, label: str, df: DataFrame) -> None:
        version = self._next_version()
        self._write(
            f"{version:010d}-{label}",
            df.select(*self.columns, lit(version).alias("version")),
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition `df` so that each partition directory is written by few tasks."""
        return df.repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            next(iter(self.partitions)),
        )

    def _write(self, name: str, df: DataFrame) -> None:
        if self.partitions:
            df = self._arranged(df.withColumns(self.partitions))
        self.folder.publish(name, parquet_writer(df).partitionBy(*self.partitions).save)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer using Zstandard, whose output is a third smaller than Snappy's for feeds, prices and NAV."""
    return df.write.format("parquet").option("compression", "zstd")


def is_keyed_table(spark: SparkSession, path: str) -> bool:
    return any(map(_VERSION_PATTERN.match, Folder(spark, path).names()))


def fingerprint(df: DataFrame) -> str:
    """Compute a content hash of `df` that is independent of row order, for use as a batch name."""
    null_flags = (isnull(column) for column in df.columns)
    hash_sum = F.sum(xxhash64(*df.columns, *null_flags).cast("decimal(20,0)"))
    return df.agg(md5(concat_ws(":", count("*"), hash_sum))).first()[0]
