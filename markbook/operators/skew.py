"""Join and partitioning helpers for skewed data.

One ticker is re-quoted all day, a few are held by almost every investor, and one investor owns a large share
of all portfolios. These helpers only affect how work is distributed, never the result. They count keys eagerly
and fall back to a plain join if none is skewed. Skew detection is skipped when Spark will broadcast one side,
since a broadcast join needs no shuffle.
"""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

# Target rows per salt value. Kept low because each row may join to hundreds of dates.
ROWS_PER_SALT = 1_000

# Maximum number of skewed keys to broadcast. Any key beyond this limit has under 0.1% of the rows.
MAX_CROWDED_KEYS = 1_000

# Target input file bytes per task: about a million rows, which take twenty times as much space in memory.
FILE_BYTES_PER_TASK = 8_000_000

# Maximum size of the Bloom filter that `with_bloom_filter_match` broadcasts, in 64-bit words (one per row).
SIEVE_WORDS = 2**18

_skewed_keys_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`. Sources of unknown size count as zero."""
    return sum(size or 0 for size in _get_source_sizes(df))


def is_small_file_input(df: DataFrame, max_bytes: int) -> bool:
    """Return whether all sources of `df` are files with a total size of at most `max_bytes`."""
    sizes = _get_source_sizes(df)
    return None not in sizes and sum(sizes) <= max_bytes


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys`, exceeding the session's partition count for large inputs to limit partition size."""
    return df.repartition(
        max(get_shuffle_partitions(df), get_input_bytes(df) // FILE_BYTES_PER_TASK),
        *keys,
    )


def spread(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan with few partitions, such as a single file or single-partition topic, across all cores.

    A streaming DataFrame doesn't expose its partition count, so pass a batch scan of the same source as `like`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    return (
        df.repartition(parallelism, *df.columns)
        if 2 * num_partitions <= parallelism
        else df
    )


def coalesce_if_single_partition(df: DataFrame) -> DataFrame:
    """Tell the planner when a materialized `df` already has one partition, so aggregations can skip the shuffle."""
    return df.coalesce(1) if df.rdd.getNumPartitions() == 1 else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast join threshold."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        int(plan.stats().sizeInBytes())
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def salt_count_expr(count: str, df: DataFrame) -> str:
    """Return SQL for the salt count of a key with `count` rows. More than a few per partition would not help."""
    return f"cast(least(ceil({count} / {ROWS_PER_SALT}), {4 * get_shuffle_partitions(df)}) as int)"


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the most frequent `keys` in `df` with their salt counts as `salts`, or None if no key is skewed.

    The result is cached for the lifetime of `df`, so a stream counts its holdings once rather than per micro-batch.
    """
    cache = _skewed_keys_cache.setdefault(df, {})
    keys = tuple(keys)
    if keys not in cache:
        salts_expr = f"{salt_count_expr('count', df)} as salts"
        counts = df.groupBy(*keys).count().filter(f"count > {ROWS_PER_SALT}")
        cache[keys] = materialize_for_broadcast(
            counts.orderBy(desc("count"))
            .limit(MAX_CROWDED_KEYS)
            .selectExpr(*keys, salts_expr)
        )
    return cache[keys]


def materialize_for_broadcast(df: DataFrame) -> DataFrame | None:
    """Collect a small DataFrame once and rebuild it from a literal with a broadcast hint. Return None if empty."""
    json_rows = [row[0] for row in df.select(to_json(struct("*"))).collect()]
    rows_array = from_json(lit(f"[{','.join(json_rows)}]"), ArrayType(df.schema))
    return (
        broadcast(df.sparkSession.range(0, 1, 1, 1).select(inline(rows_array)))
        if json_rows
        else None
    )


def with_bloom_filter_match(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add `may_match` without shuffling `df`. Where false, the row has no match in `lookup_df` and can skip the join.

    Each key of `lookup_df` sets one bit in a Bloom filter of bounded size, so false positives are possible.
    """
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in on))
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("sieve_word"), "left")
    return joined.select(
        *df.columns,
        (zeroifnull("sieve_bits").bitwiseAND(bit_mask) != 0).alias("may_match"),
    )


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep rows with a match in `lookup_df`, plus any false positives. Unlike a semi join, this never shuffles `df`."""
    return (
        with_bloom_filter_match(df, lookup_df, on).filter("may_match").drop("may_match")
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the keys that are skewed in `skewed_df`, including null keys.

    The rows of a skewed key are distributed across several salts, and the matching rows of `other_df` are
    replicated for each salt. Other keys are not replicated. `like` is a DataFrame with the same skewed keys as
    `skewed_df` that is cheaper to count; it may lack some of the join columns in `on`.
    """
    like = skewed_df if like is None else like
    skewed_keys = (
        None
        if fits_broadcast(other_df)
        else find_skewed_keys(like, [name for name in on if name in like.columns])
    )
    return _join_with_salts(skewed_df, other_df, on, how, skewed_keys)


def salted_shuffle_join(
    skewed_df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a salted inner sort-merge join, broadcasting neither side regardless of Spark's size estimates.

    Spark estimates exploded rows at their size before the explode, even after a checkpoint.
    """
    return _join_with_salts(
        skewed_df, other_df, on, "inner", find_skewed_keys(skewed_df, on), hint="merge"
    )


def fan_out(
    skewed_df: DataFrame, other_df: DataFrame, on: Sequence[str], holdings: DataFrame
) -> DataFrame:
    """Expand rows derived from `holdings` across dates with a salted inner join.

    The first join key in `on` must be the ticker or the investor. Its skew is detected from `holdings`.
    """
    skewed_keys = (
        None if fits_broadcast(holdings) else find_skewed_keys(holdings, on[:1])
    )
    return _join_with_salts(skewed_df, other_df, on, "inner", skewed_keys)


def join_across_groups(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    group_col: str,
    groups_differ: Column,
) -> DataFrame:
    """Join rows from different groups without generating pairs within a group.

    A plain join would generate all pairs for a key before filtering on `groups_differ`, which is quadratic in
    the size of the largest group. Instead, each left row is joined to the key's distinct `group_col` values
    in `right`, filtered on `groups_differ`, and only then joined to the rows of the remaining groups.
    """
    left_with_groups = salted_shuffle_join(
        left, right.select(*on, group_col).distinct(), on
    ).filter(groups_differ)
    return salted_shuffle_join(right, left_with_groups, [*on, group_col])


def _get_source_sizes(df: DataFrame) -> list[int | None]:
    """Return the size in bytes of each source of `df`, with None for sources that are not file-based."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = (
        (
            int(leaf.stats().sizeInBytes())
            if leaf.nodeName() == "LogicalRelation"
            else unknown_size
        )
        for leaf in sources
    )
    return [size if size < unknown_size else None for size in sizes]


def _join_with_salts(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    how: str,
    skewed_keys: DataFrame | None,
    hint: str | None = None,
) -> DataFrame:
    if skewed_keys is None:
        return skewed_df.join(other_df.hint(hint) if hint else other_df, list(on), how)
    # Wrap the key in a struct for a null-safe comparison.
    key = struct(*skewed_keys.columns[:-1])
    skewed_keys = skewed_keys.select(key.alias("crowded_key"), "salts")
    row_salt = coalesce(pmod(F.hash(*skewed_df.columns), col("salts")), lit(0))
    all_salts = expr("explode(sequence(0, coalesce(salts, 1) - 1))")
    skewed_df, other_df = (
        side.join(skewed_keys, key == col("crowded_key"), "left")
        .withColumn("salt", salt)
        .drop(*skewed_keys.columns)
        for side, salt in ((skewed_df, row_salt), (other_df, all_salts))
    )
    return skewed_df.join(
        other_df.hint(hint) if hint else other_df, [*on, "salt"], how
    ).drop("salt")
