"""Independent producers publishing to a shared feed, and a consumer that records all their messages."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from markbook.jobs.concurrency import run_concurrently
from markbook.sources.feeds import SharedFeed
from markbook.streaming.job import StreamJob


class FeedRecorder(StreamJob):
    """Records each raw message from a shared feed exactly once, with its producer and arrival sequence number."""

    def __init__(self, source: SharedFeed, folder: str):
        super().__init__(source, folder)
        self.received = self.append_table(
            "received",
            "producer string, producer_seq bigint, arrival_seq bigint, payload string, sent_at timestamp",
        )

    def write_batch(self, df: DataFrame, batch_name: str) -> None:
        self.received.append(df.withColumnRenamed("seq", "arrival_seq"), batch_name)

    def result(self) -> DataFrame:
        return self.received.read()


def relay_messages(
    outboxes: Mapping[str, DataFrame], consumer: StreamJob, num_batches: int = 3
) -> StreamJob:
    """Publish each producer's messages to the consumer's shared feed, split into `num_batches` ranges of `seq`.

    The producers publish concurrently, and the consumer catches up after each round of batches.
    """
    spark, path = consumer.spark, consumer.source.name
    probabilities = [batch_index / num_batches for batch_index in range(1, num_batches)]
    boundaries = {
        name: outbox.approxQuantile("seq", probabilities, 0.01)
        for name, outbox in outboxes.items()
    }

    def publish_batch(producer: str, batch_index: int) -> None:
        bucket = sum(
            (
                (col("seq") > int(boundary)).cast("int")
                for boundary in boundaries[producer]
            ),
            lit(0),
        )
        SharedFeed(spark, path, producer).publish(
            outboxes[producer].filter(bucket == batch_index)
        )

    for batch_index in range(num_batches):
        run_concurrently(
            spark,
            *(partial(publish_batch, producer, batch_index) for producer in outboxes)
        )
        consumer.run()
    return consumer
