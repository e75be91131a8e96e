"""Batch jobs that publish to and ingest from the tick and valuation feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from markbook.functions.calendar import HOLIDAYS, Holidays
from markbook.jobs.quarantine import Quarantine
from markbook.operators import messages, prices
from markbook.operators.skew import spread
from markbook.operators.trading_days import filter_trading_days
from markbook.operators.valuation import value_portfolios
from markbook.schemas import TICKER_DAY_KEY, VALUATIONS_SCHEMA
from markbook.sources.feeds import Feed
from markbook.sources.scratch import checkpoint
from markbook.sources.tables import AppendTable, KeyedTable, fingerprint


def publish_ticks(
    ticks: DataFrame,
    feed: Feed,
    holidays: Holidays = HOLIDAYS,
    batch: str | None = None,
) -> None:
    """Publish the deduplicated, complete trading-day quotes of all exchanges to one feed.

    `batch` is the idempotency key. It defaults to a fingerprint of the quotes, which costs an extra pass.
    """
    quotes = filter_trading_days(prices.filter_complete_quotes(ticks), holidays)
    feed.publish(messages.encode_ticks(quotes.distinct()), batch or fingerprint(quotes))


def publish_valuations(
    ticks: DataFrame, holdings: DataFrame, feed: Feed, batch: str | None = None
) -> DataFrame:
    """Value every portfolio on every fully priced date, then publish and return the valuations."""
    return publish_by_date(value_portfolios(ticks, holdings), feed, batch)


def publish_by_date(
    valuations: DataFrame, feed: Feed, batch: str | None = None
) -> DataFrame:
    """Publish and return valuations. Each gets a unique `seq` that increases with date and exceeds the feed's last.

    Each date is allocated a `seq` range large enough for all rows, so assigning them requires no sort.
    """
    checkpointed = checkpoint(
        valuations.withColumn("row", monotonically_increasing_id())
    )
    # The ID holds the partition ID in its upper bits and the row's offset within the partition in its lower 33 bits.
    partition_id = shiftright("row", 33)
    row_offset = col("row") % 2**33
    min_date, num_partitions, max_partition_rows = checkpointed.agg(
        F.min("as_of"), F.max(partition_id) + 1, F.max(row_offset) + 1
    ).first()
    day_offset = datediff("as_of", lit(min_date)).cast("bigint")
    sequenced = checkpointed.withColumn(
        "seq",
        (day_offset * num_partitions + partition_id) * max_partition_rows
        + row_offset
        + (feed.last_seq() + 1),
    )
    feed.publish(
        messages.encode_valuations(sequenced),
        batch or fingerprint(checkpointed.drop("row")),
    )
    return checkpointed.drop("row")


def ingest_valuations(
    raw_messages: DataFrame, path: str, quarantine_path: str
) -> AppendTable:
    """Append valid valuation messages to a typed table and quarantine the rest."""
    table = AppendTable(raw_messages.sparkSession, path, VALUATIONS_SCHEMA)
    with Quarantine(table.spark, quarantine_path).screen(
        messages.decode_valuations(spread(raw_messages))
    ) as valid_df:
        table.append(valid_df)
    return table


def open_closes_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        "ticker string, trade_date date, price decimal(12,2)",
        TICKER_DAY_KEY,
    )


def merge_feed_prices(
    raw_messages: DataFrame, table: KeyedTable, quarantine_path: str
) -> DataFrame:
    """Upsert the tick feed's closing prices into `table` and return a per-key comparison with its prior state."""
    with Quarantine(table.spark, quarantine_path).screen(
        messages.decode_ticks(spread(raw_messages))
    ) as quotes:
        incoming = checkpoint(prices.get_closing_prices(quotes))
    existing = table.read()
    table.upsert(incoming)
    return prices.compare_closes(existing, incoming)
