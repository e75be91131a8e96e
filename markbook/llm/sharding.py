"""Split documents into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Each pass counts the exact bytes and rows between candidate splitters, using a narrow table of keys and sizes,
and adds probes to the intervals that still contain an unresolved boundary. The texts are then shuffled once.

Each shard is split into several partitions in the same way, so the sort uses all tasks even with few shards.
The histogram also gives each partition's row offset, so contiguous row indices need no extra pass.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from markbook.functions.arrays import array_literal, rank_among
from markbook.llm.rows import nest_columns, restore_columns
from markbook.operators.skew import get_shuffle_partitions
from markbook.sources.scratch import checkpoint

# Subintervals per unresolved interval in each pass. Also bounds the histogram bins collected per partition.
PROBES_PER_INTERVAL = 32

SIZE_EXPR = "bigint(coalesce(octet_length(text), 0)) + 1"


def shard(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.005,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, where `slot` is a contiguous zero-based index within the shard.

    Size is the text's UTF-8 byte length plus 1, so a null or empty text has size 1. Rows are sorted by the
    integer columns in `order`, nulls first. The default is hashes of text and id, a deterministic pseudorandom
    order that keeps identical texts adjacent. Each boundary is within `tolerance` (a fraction of a shard's
    bytes) of its ideal position, or else at the nearest row boundary. This also holds for duplicate rows and
    tied keys, whose relative order is unspecified. With fewer rows than shards, some shards are empty.
    """
    order = [xxhash64("text"), xxhash64("doc_id")] if order is None else order
    sort_key = array(
        *(coalesce(column.cast("long"), lit(-(2**63))) for column in order)
    )
    keyed_df = nest_columns(docs, key=sort_key, size=expr(SIZE_EXPR))
    partitions_per_shard = math.ceil(get_shuffle_partitions(docs) / num_shards)
    splitters, row_offsets, has_ties = _find_partition_bounds(
        keyed_df, num_shards, partitions_per_shard, tolerance
    )
    if has_ties:
        # The tie-breaker is nondeterministic, so checkpoint it to get the same keys on every read.
        keyed_df = checkpoint(
            keyed_df.withColumn(
                "key", array_append("key", monotonically_increasing_id())
            )
        )
        splitters, row_offsets, _ = _find_partition_bounds(
            keyed_df, num_shards, partitions_per_shard, tolerance
        )
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    row_index = row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    sharded_df = (
        keyed_df.withColumn("part", _rank_among(splitters))
        .repartitionById(num_shards * partitions_per_shard, "part")
        .withColumn(
            "slot", array_literal(slot_offsets, "bigint")[col("part")] + row_index
        )
        .withColumn("shard", expr(f"int(part div {partitions_per_shard})"))
    )
    return restore_columns(sharded_df, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `shard` as one Parquet directory per shard, with file names sorting in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_partition_bounds(
    df: DataFrame, num_shards: int, partitions_per_shard: int, tolerance: float
) -> tuple[list[list[int]], list[int], bool]:
    """Return the splitters, each partition's row offset, and whether tied keys prevent a balanced split.

    The splitters are the lowest keys of all partitions except the first.
    """
    sizes_df = checkpoint(df.select("key", "size"))
    num_partitions = num_shards * partitions_per_shard
    bins = _histogram(sizes_df, [])
    while bins:
        byte_offsets = list(
            accumulate((hist_bin.bytes for hist_bin in bins), initial=0)
        )
        splits, probes, needs_refinement, has_ties = [], set(), False, False
        for partition_id in range(1, num_partitions):
            target = byte_offsets[-1] * partition_id / num_partitions
            # Boundaries within a shard only balance task load, so they can be less precise.
            max_error = byte_offsets[-1] * (
                tolerance / num_shards
                if partition_id % partitions_per_shard == 0
                else 0.25 / num_partitions
            )
            bin_index = bisect_left(byte_offsets, target) - 1
            hist_bin, split = bins[bin_index], min(
                bin_index, bin_index + 1, key=lambda i: abs(byte_offsets[i] - target)
            )
            splits.append(split)
            probes.update(
                tuple(boundary_bin.lowest)
                for boundary_bin in bins[bin_index : bin_index + 2]
            )
            if abs(byte_offsets[split] - target) > max_error and hist_bin.rows > 1:
                needs_refinement = (
                    needs_refinement or hist_bin.lowest != hist_bin.highest
                )
                has_ties = has_ties or hist_bin.lowest == hist_bin.highest
                probes.update(_interpolate_keys(hist_bin.lowest, hist_bin.highest))
        if not needs_refinement:
            row_offsets = list(
                accumulate((hist_bin.rows for hist_bin in bins), initial=0)
            )
            return (
                [bins[split].lowest for split in splits if split < len(bins)],
                [0, *(row_offsets[split] for split in splits)],
                has_ties,
            )
        bins = _histogram(sizes_df, sorted(probes))
    return [], [0] * num_partitions, False


def _histogram(sizes_df: DataFrame, probes: list) -> list[Row]:
    """Collect the `bytes`, `rows`, `lowest` and `highest` key of each non-empty bin between probes, in key order."""
    agg_exprs = [
        "sum(size) as bytes",
        "count(*) as rows",
        "min(key) as lowest",
        "max(key) as highest",
    ]
    return sorted(
        sizes_df.groupBy(_rank_among(probes).alias("cell"))
        .agg(*map(expr, agg_exprs))
        .collect()
    )


def _interpolate_keys(min_key: list[int], max_key: list[int]) -> list[tuple[int, ...]]:
    """Return evenly spaced keys in `(min_key, max_key]`, varying only the first column where the bounds differ."""
    for index, (low, high) in enumerate(zip(min_key, max_key)):
        if low != high:
            steps = range(PROBES_PER_INTERVAL)
            return [
                (*min_key[:index], high - (high - low) * step // PROBES_PER_INTERVAL)
                for step in steps
            ]
    return []


def _rank_among(sorted_keys: list) -> Column:
    """Count the `sorted_keys` that are less than or equal to each row's `key`."""
    return rank_among(
        array_literal(sorted_keys, "array<bigint>"), col("key"), len(sorted_keys)
    )
