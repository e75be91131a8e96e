"""Track arrival order across micro-batches for order-dependent jobs.

Within a batch, `seq` defines the order. A message may still arrive at or below the high-water mark of earlier
batches. If the same `seq` and payload were already ingested, it is a replay and has no effect. Otherwise it is
late or from another producer, so it is treated as a new arrival and assigned the next available `seq`.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, shiftright, xxhash64

from markbook.operators.sequences import with_rank
from markbook.operators.skew import coalesce_if_single_partition
from markbook.sources.folders import Folder
from markbook.sources.scratch import materialize_as_parquet
from markbook.sources.tables import DeduplicationLog


class ArrivalTracker:
    """Tracks the messages a job has ingested, persisting that state in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = DeduplicationLog(spark, f"{folder}/taken")
        self.begun = Folder(spark, f"{folder}/steps")

    def steps(
        self, messages: DataFrame, batch_name: str, max_step_size: int | None
    ) -> Iterator[tuple[DataFrame, str, int]]:
        """Split a micro-batch into ordered `(messages, name, size)` steps of at most `max_step_size` new messages.

        Replays are flagged with `is_replay`. After a failure, iteration resumes at the step that was in progress.
        """
        messages = messages.withColumn("digest", xxhash64("payload"))
        min_seq, max_seq, batch_size, distinct_count = _compute_seq_stats(
            coalesce_if_single_partition(messages)
        )
        if not batch_size:
            return
        high_water_mark = self.ledger.highest(without=batch_name)
        high_water_mark = min_seq - 1 if high_water_mark is None else high_water_mark
        boundaries = [0, *map(int, self.begun.names(batch_name))]
        start, end = (
            boundaries[-2:] if len(boundaries) > 1 else (0, max_step_size or batch_size)
        )
        if (
            min_seq > high_water_mark
            and distinct_count == batch_size
            and start == 0
            and end >= batch_size
        ):
            self.begun.create(f"{batch_name}/{end:019d}")
            self.ledger.add(messages, min_seq, max_seq, batch_name)
            yield messages.drop("digest").withColumn(
                "is_replay", lit(False)
            ), batch_name, batch_size
            return

        seen = self.ledger.between(min_seq, max_seq, without=batch_name)
        dedup_key = ["seq", "digest"]
        replays = messages.join(seen, dedup_key, "left_semi").selectExpr(
            "*", "1L as rank", "true as is_replay"
        )
        new_messages, new_count = with_rank(
            messages.join(seen, dedup_key, "left_anti").dropDuplicates(dedup_key),
            *dedup_key,
        )
        # Preserve the original `seq` where possible. Renumber if distinct messages share a `seq`.
        has_seq_collision = (
            distinct_count < batch_size
            and new_messages.select("seq").distinct().count() < new_count
        )
        seq = (
            col("rank") + high_water_mark
            if has_seq_collision
            else greatest("seq", col("rank") + high_water_mark)
        )
        ordered = materialize_as_parquet(
            new_messages.withColumns({"seq": seq, "is_replay": lit(False)}).unionByName(
                replays
            ),
            "arrivals",
        )
        self.ledger.add(
            new_messages, min_seq, max(max_seq, high_water_mark + new_count), batch_name
        )
        while start < max(new_count, 1):
            self.begun.create(f"{batch_name}/{end:019d}")
            step_messages = ordered.filter(f"rank > {start} and rank <= {end}").drop(
                "rank", "digest"
            )
            yield step_messages, f"{batch_name}-{start}" if start else batch_name, min(
                end, batch_size
            ) - start
            start = end
            end = end + (max_step_size or batch_size)


def _compute_seq_stats(messages: DataFrame) -> Row:
    """Return the minimum and maximum `seq`, the message count, and the exact count of distinct `seq` values."""
    # Nearby sequence numbers differ only in their low two bytes, so only those are shuffled for each message.
    block_stats = messages.groupBy(shiftright("seq", 16)).agg(
        expr("min(seq) as low"),
        expr("max(seq) as high"),
        expr("count(*) as messages"),
        expr("size(collect_set(smallint((seq & 65535) - 32768))) as different"),
    )
    return block_stats.selectExpr(
        "min(low)", "max(high)", "sum(messages)", "sum(different)"
    ).first()
