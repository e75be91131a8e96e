"""Skew-tolerant window operations over messages in arrival order.

A window partitioned by key sorts all of a key's rows in one task. To avoid that, each skewed key is split into
buckets at the quantiles of its `seq`. Buckets are processed independently, then combined using one summary row
per bucket. Keys must not be null. The input is scanned several times, so it should be cached or materialized.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    shiftright,
    struct,
    when,
)

from markbook.functions.arrays import array_literal, rank_among
from markbook.operators import skew
from markbook.sources.scratch import checkpoint

# Maximum buckets per key. Together with the number of skewed keys, this limits the size of the broadcast boundaries.
MAX_SEQ_BUCKETS = 1024


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest `seq` for each key. Hot keys are partially aggregated before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, "seq")]
    latest_values = (max_by(name, "seq").alias(name) for name in value_cols)
    return df.groupBy(*keys).agg(F.max("seq").alias("seq"), *latest_values)


def with_rank(df: DataFrame, *order_cols: str) -> tuple[DataFrame, int]:
    """Return checkpointed `df` with a 1-based global `rank`, and its row count. Collects only partition counts."""
    sorted_df = checkpoint(
        df.orderBy(*order_cols).withColumn("rank", monotonically_increasing_id())
    )
    # The generated ID holds the row's offset within its partition in the lower 33 bits and the partition ID above them.
    partition_id = shiftright("rank", 33).cast("int")
    row_offset = col("rank") % 2**33
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    start_ranks = list(
        accumulate((counts.get(i, 0) for i in range(max(counts, default=0))), initial=1)
    )
    return sorted_df.withColumn(
        "rank", array_literal(start_ranks, "bigint")[partition_id] + row_offset
    ), sum(counts.values())


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Add `output_col`: the maximum `value` among rows with the same `keys` and a lower `seq`.

    Pass a known upper bound as `max_rows_per_key` to skip skew detection when the bound is low enough.
    """
    skip_skew_check = (
        max_rows_per_key is not None and max_rows_per_key <= skew.ROWS_PER_SALT
    )
    bucketed = None if skip_skew_check else bucket_skewed_keys(df, keys)
    if bucketed is None:
        return df.withColumn(
            output_col, F.max(value).over(_preceding_window(keys, "seq"))
        )
    bucket_keys = [*keys, "stretch"]
    preceding_bucket_max = (
        bucketed.filter("is_cut")
        .groupBy(*bucket_keys)
        .agg(F.max(value).alias("largest"))
        .select(
            *bucket_keys,
            F.max("largest")
            .over(_preceding_window(keys, "stretch"))
            .alias("handed_on"),
        )
    )
    return (
        bucketed.withColumn(
            output_col, F.max(value).over(_preceding_window(bucket_keys, "seq"))
        )
        .join(preceding_bucket_max, bucket_keys, "left")
        .select(*df.columns, greatest(output_col, "handed_on").alias(output_col))
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Add `previous`: a struct of `seq` and `columns` from the key's preceding row, null for its first row."""
    return with_preceding_max(
        df, keys, struct("seq", *columns), "previous", max_rows_per_key
    )


def with_row_number_and_next_seq(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `number`, the 1-based row number per key in `seq` order, and `next_seq`, null for the key's last row."""
    bucketed = bucket_skewed_keys(df, keys)
    if bucketed is None:
        return _add_sequence_columns(df, keys)
    bucket_keys = [*keys, "stretch"]
    bucket_offsets = (
        bucketed.filter("is_cut")
        .groupBy(*bucket_keys)
        .agg(count("*").alias("size"), F.min("seq").alias("first_seq"))
        .select(
            *bucket_keys,
            F.sum("size").over(_preceding_window(keys, "stretch")).alias("rows_before"),
            lead("first_seq")
            .over(Window.partitionBy(*keys).orderBy("stretch"))
            .alias("seq_after"),
        )
    )
    per_key_exprs = [
        "number + coalesce(rows_before, 0) as number",
        "coalesce(next_seq, seq_after) as next_seq",
    ]
    return (
        _add_sequence_columns(bucketed, bucket_keys)
        .join(bucket_offsets, bucket_keys, "left")
        .selectExpr(*df.columns, *per_key_exprs)
    )


def bucket_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Add the skew flag `is_cut` and bucket index `stretch` (0 for unskewed keys). Return None if no key is skewed."""
    skewed_keys = skew.find_skewed_keys(df, keys)
    if skewed_keys is None:
        return None
    percentiles = array_literal(
        [i / MAX_SEQ_BUCKETS for i in range(MAX_SEQ_BUCKETS)], "double"
    )
    num_buckets = least("salts", lit(MAX_SEQ_BUCKETS)).alias("stretches")
    boundaries = skew.materialize_for_broadcast(
        df.join(skewed_keys, list(keys))
        .groupBy(*keys, num_buckets)
        .agg(percentile_approx("seq", percentiles).alias("quantiles"))
        .selectExpr(
            *keys,
            f"transform(sequence(1, stretches - 1), n -> quantiles[n * {MAX_SEQ_BUCKETS} div stretches])",
        )
        .toDF(*keys, "cuts")
    )
    is_skewed = col("cuts").isNotNull()
    bucket = when(
        is_skewed, rank_among(col("cuts"), col("seq"), MAX_SEQ_BUCKETS)
    ).otherwise(0)
    return df.join(boundaries, list(keys), "left").select(
        *df.columns, is_skewed.alias("is_cut"), bucket.alias("stretch")
    )


def _add_sequence_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    seq_window = Window.partitionBy(*keys).orderBy("seq")
    return df.withColumns(
        {
            "number": row_number().over(seq_window),
            "next_seq": lead("seq").over(seq_window),
        }
    )


def _preceding_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
