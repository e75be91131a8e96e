"""Monitor the tick feed's volume and activity sessions by event time (`sent_at`).

Both jobs are plain streaming aggregations. They have no watermark, because a sender's clock can lag by months
and late messages are never dropped; their state grows with the time range covered, not with the message count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    octet_length,
    window,
    zeroifnull,
)

from markbook.operators.messages import filter_accepted, decode_ticks
from markbook.operators.skew import spread
from markbook.sources.feeds import Source
from markbook.streaming.job import StreamJob


class FeedRates(StreamJob):
    """Counts messages, invalid messages and payload bytes in sliding windows."""

    output_mode = "update"

    def __init__(
        self,
        source: Source,
        folder: str,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
    ):
        super().__init__(source, folder)
        self.window = window("sent_at", window_duration, slide_duration)
        metrics_schema = (
            "message_count bigint, invalid_count bigint, payload_bytes bigint"
        )
        self.windows = self.keyed_table(
            "windows",
            f"window_start timestamp, window_end timestamp, {metrics_schema}",
            ["window_start"],
        )

    def stream(self) -> DataFrame:
        counts = (
            _read_decoded_stream(self.source)
            .select(
                "sent_at", "reason", zeroifnull(octet_length("payload")).alias("size")
            )
            .groupBy(self.window)
            .agg(
                count("*").alias("message_count"),
                count("reason").alias("invalid_count"),
                F.sum("size").alias("payload_bytes"),
            )
        )
        return counts.selectExpr(
            "window.start as window_start", "window.end as window_end", "*"
        )

    def write_batch(self, batch_df: DataFrame, batch_name: str) -> None:
        self.store_aggregates(self.windows, batch_df, batch_name)

    def result(self) -> DataFrame:
        return self.windows.read()


class FeedSessions(StreamJob):
    """Sessionizes each exchange's valid messages. A session ends after more than `gap_minutes` of inactivity.

    Messages are pre-aggregated into tumbling windows as long as the gap. No window can span two sessions, so
    merging the windows gives the same sessions as merging the messages, from a few rows per exchange and hour.
    """

    output_mode = "update"

    def __init__(self, source: Source, folder: str, gap_minutes: int = 30):
        super().__init__(source, folder)
        self.gap = f"{gap_minutes} minutes"
        metrics_schema = (
            "first_sent_at timestamp, last_sent_at timestamp, message_count bigint"
        )
        self.slots = self.keyed_table(
            "slots",
            f"exchange_id string, slot timestamp, {metrics_schema}",
            ["exchange_id", "slot"],
        )

    def stream(self) -> DataFrame:
        return (
            filter_accepted(_read_decoded_stream(self.source))
            .filter("exchange_id is not null")
            .groupBy("exchange_id", window("sent_at", self.gap))
            .agg(
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
                count("*").alias("message_count"),
            )
            .withColumn("slot", col("window.start"))
        )

    def write_batch(self, batch_df: DataFrame, batch_name: str) -> None:
        self.store_aggregates(self.slots, batch_df, batch_name)

    def result(self) -> DataFrame:
        exchange_window = Window.partitionBy("exchange_id").orderBy("slot")
        is_new_session = col("first_sent_at") > lag("last_sent_at").over(
            exchange_window
        ) + expr(f"interval {self.gap}")
        return (
            self.slots.read()
            .withColumn("starts_anew", is_new_session)
            .withColumn("session", count_if("starts_anew").over(exchange_window))
            .groupBy("exchange_id", "session")
            .agg(
                F.min("first_sent_at").alias("first_sent_at"),
                F.max("last_sent_at").alias("last_sent_at"),
                F.sum("message_count").alias("message_count"),
            )
            .drop("session")
        )


def _read_decoded_stream(source: Source) -> DataFrame:
    return decode_ticks(spread(source.stream(), like=source.read()))
