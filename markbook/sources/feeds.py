"""Message feeds. Jobs consume `(seq, payload, sent_at)` rows and publish `(seq, key, payload)` rows."""

import math
import re
from collections.abc import Iterator, Mapping
from copy import copy
from functools import reduce
from itertools import count
from typing import Protocol, Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit

from markbook.operators.sequences import with_rank
from markbook.schemas import MESSAGES_SCHEMA
from markbook.sources.folders import Folder
from markbook.sources.tables import AppendTable, fingerprint

# A shared feed offset is the delivery id followed by this many bits for the message's rank within the delivery.
DELIVERY_BITS = 36


class Source(Protocol):
    """A message source. `name` identifies the feed, since `seq` is only comparable within a single feed."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Read the messages as a stream. A job without a checkpoint starts from the earliest message."""

    def stream_in_order(self) -> tuple[DataFrame, int | None]:
        """Return a stream with no rate limit, and the maximum number of messages a job should process per batch."""
        return self.stream(), None


class Feed(Source, Protocol):
    def create(self) -> Self:
        """Initialize the feed so that consumers can start before anything is published."""
        return self

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        """Publish `messages`. `batch` is an idempotency key used to detect retries."""

    def last_seq(self) -> int:
        """Return the highest published `seq`, or 0 if the feed is empty."""
        return self.read().agg(F.max("seq")).first()[0] or 0


class FolderFeed(Feed):
    """A feed backed by Parquet files, which are read in write order.

    Each batch is published atomically and exactly once. `options` are passed to Spark's file stream source.
    Files may have overlapping `seq` ranges, so a job that needs arrival order converts `maxFilesPerTrigger` and
    `maxBytesPerTrigger` to an equivalent message limit, applied in ascending `seq` order.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.options = {"recursiveFileLookup": "true", **(options or {})}
        self.table = AppendTable(spark, path, f"{MESSAGES_SCHEMA}, key string")
        self.name = self.table.folder.uri()

    def create(self) -> Self:
        self.table.folder.create()
        return self

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(MESSAGES_SCHEMA)
            .options(**self.options)
            .parquet(self.table.folder.path)
        )

    def stream(self) -> DataFrame:
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        path_glob = re.sub(r"([^/]+\.parquet)$", r"{\1}", self.table.folder.path)
        return (
            self.spark.readStream.schema(MESSAGES_SCHEMA)
            .options(**self.options)
            .parquet(path_glob)
        )

    def stream_in_order(self) -> tuple[DataFrame, int | None]:
        unthrottled = copy(self)
        unthrottled.options = {
            name.lower(): value for name, value in self.options.items()
        }
        max_files, max_bytes = (
            unthrottled.options.pop(f"max{unit}pertrigger", None)
            for unit in ("files", "bytes")
        )
        if (
            max_files is None
            and max_bytes is None
            or not (input_files := self.read().inputFiles())
        ):
            return unthrottled.stream(), None
        fraction = (
            int(max_files) / len(input_files)
            if max_files
            else int(max_bytes) / self.table.folder.size_of("")
        )
        return unthrottled.stream(), math.ceil(fraction * self.read().count()) or None

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        batch = batch or fingerprint(messages)
        self.table.append(messages.withColumn("sent_at", current_timestamp()), batch)

    def last_seq(self) -> int:
        return super().last_seq() if self.table.folder.names() else 0


class SharedFeed(FolderFeed):
    """A folder feed that supports independent, concurrent producers and orders their messages by arrival.

    Each delivery acquires the next available id through an atomic rename. Consumers receive a message's feed
    offset as `seq`, along with its `producer` and original `producer_seq`. Publishing requires a `producer`
    name, and each name supports only one writer at a time.
    """

    STORED = "producer string, producer_seq bigint, rank bigint, key string, payload string, sent_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        producer: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, options)
        self.producer = producer
        self.folder = self.table.folder
        self.folder.create("_producers")

    def read(self) -> DataFrame:
        return self._positioned(self.spark.read)

    def stream(self) -> DataFrame:
        return self._positioned(self.spark.readStream)

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        """Publish `messages` in `seq` order, skipping any that this producer has already published."""
        claims = self._claims()
        commit_marker = f"_receipt/{self._producer_folder()}/{batch}"
        if batch and any(
            name == batch and self.folder.has(f"{delivery_id}/{commit_marker}")
            for _, _, delivery_id, name in claims
        ):
            return
        min_seq, max_seq = messages.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return
        overlapping_ids = {
            delivery_id
            for start, end, delivery_id, _ in claims
            if start <= max_seq and end >= min_seq
        }
        ranked_df, row_count = with_rank(
            self._not_in(overlapping_ids, messages), "seq", "payload"
        )

        def write_delivery(path: str) -> None:
            defaults = {"key": lit(None).cast("string"), "sent_at": current_timestamp()}
            df = ranked_df.withColumns(
                {
                    name: defaults[name]
                    for name in defaults.keys() - set(ranked_df.columns)
                }
            )
            df = df.withColumns(
                {"producer": lit(self.producer), "producer_seq": col("seq")}
            )
            df.select(
                "producer", "producer_seq", "rank", "key", "payload", "sent_at"
            ).write.parquet(path)
            Folder(self.spark, path).create(commit_marker)

        def claim_delivery_ids() -> Iterator[str]:
            for delivery_id in count(int(max(self.folder.names(), default=-1)) + 1):
                # Record the claim first. If the write fails or the id is taken, the stale claim only costs a lookup.
                self.folder.create(
                    f"{self._producer_folder()}/{min_seq}_{max_seq}_{delivery_id:09d}_{batch or ''}"
                )
                yield f"{delivery_id:09d}"

        if row_count:
            self.folder.publish_first_free(claim_delivery_ids(), write_delivery)

    def last_seq(self) -> int:
        return max((max_seq for _, max_seq, _, _ in self._claims()), default=0)

    def _producer_folder(self) -> str:
        if not self.producer:
            raise ValueError(
                f"name the producer to publish to the shared feed {self.name}"
            )
        return f"_producers/name={quote(self.producer, safe='')}"

    def _claims(self) -> list[tuple[int, int, str, str]]:
        """Return `(min_seq, max_seq, delivery_id, batch)` for each delivery this producer has attempted."""
        parts = (
            name.split("_", 3) for name in self.folder.names(self._producer_folder())
        )
        return [
            (int(min_seq), int(max_seq), delivery_id, batch)
            for min_seq, max_seq, delivery_id, batch in parts
        ]

    def _not_in(self, delivery_ids: set[str], messages: DataFrame) -> DataFrame:
        messages = messages.dropDuplicates(["seq", "payload"])
        if not (
            paths := [
                self.folder.child(name)
                for name in delivery_ids
                if self.folder.has(name)
            ]
        ):
            return messages
        published_df = (
            self.spark.read.schema(self.STORED)
            .parquet(*paths)
            .filter(col("producer") == self.producer)
        )
        published_df = published_df.selectExpr(
            "producer_seq as sent_seq", "payload as sent_payload"
        )
        return messages.join(
            published_df,
            expr("seq = sent_seq and payload <=> sent_payload"),
            "left_anti",
        )

    def _positioned(self, reader) -> DataFrame:
        delivery_id_expr = (
            "bigint(regexp_extract(_metadata.file_path, '([0-9]+)/[^/]+$'))"
        )
        df = (
            reader.schema(self.STORED).options(**self.options).parquet(self.folder.path)
        )
        offset_expr = f"shiftleft({delivery_id_expr}, {DELIVERY_BITS}) + rank as seq"
        return df.selectExpr(
            offset_expr, "payload", "sent_at", "producer", "producer_seq"
        )


def is_shared_feed(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).has("_producers")


class KafkaFeed(Feed):
    """A Kafka topic feed. Requires the `spark-sql-kafka` connector on the classpath and passes `options` to it.

    Publishing is at-least-once. `seq` is stored in a header, so a redelivered message keeps its `seq` and
    doesn't affect the NAV loader. With `by_offset`, the Kafka offset is used instead. That gives the arrival
    order of a single-partition topic, and suits a consumer running alongside multiple producers.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
        by_offset: bool = False,
    ):
        self.spark = spark
        self.name = f"kafka://{bootstrap_servers}/{topic}"
        self.topic = topic
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
        self.by_offset = by_offset

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").load(**self.read_options), self.by_offset
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").load(**self.read_options),
            self.by_offset,
        )

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        records = to_kafka_records(messages.sortWithinPartitions("seq"))
        records.write.format("kafka").options(topic=self.topic, **self.options).save()


class MergedFeeds(Source):
    """A union of feeds. Each message is tagged with its `feed`, and `seq` only orders messages within that feed."""

    def __init__(self, spark: SparkSession, feeds: Mapping[str, Source]):
        self.spark = spark
        self.name = ",".join(sorted(feeds))
        self.feeds = feeds

    def read(self) -> DataFrame:
        return self._merge({name: feed.read() for name, feed in self.feeds.items()})

    def stream(self) -> DataFrame:
        return self._merge({name: feed.stream() for name, feed in self.feeds.items()})

    @staticmethod
    def _merge(messages_by_feed: Mapping[str, DataFrame]) -> DataFrame:
        # Streaming checkpoints identify sources by position, so the union order must not depend on the caller.
        tagged_dfs = (
            messages_by_feed[name].withColumn("feed", lit(name))
            for name in sorted(messages_by_feed)
        )
        return reduce(DataFrame.unionByName, tagged_dfs)


def from_kafka_records(records: DataFrame, by_offset: bool = False) -> DataFrame:
    """Convert Kafka records to messages. `seq` comes from the `seq` header, falling back to the offset.

    Offsets are only ordered within a partition, so producers to a multi-partition topic must set the header.
    """
    header_expr = (
        "cast(get(filter(headers, header -> header.key = 'seq'), 0).value as string)"
    )
    return records.selectExpr(
        (
            "offset as seq"
            if by_offset
            else f"coalesce(try_cast({header_expr} as bigint), offset) as seq"
        ),
        "cast(value as string) as payload",
        "timestamp as sent_at",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, storing `seq` in a header."""
    header_expr = (
        "named_struct('key', 'seq', 'value', cast(cast(seq as string) as binary))"
    )
    return messages.selectExpr(
        "key", "payload as value", f"array({header_expr}) as headers"
    )
