"""Helpers for passing input rows through an operator, regardless of column names or duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from markbook.operators.skew import get_shuffle_partitions
from markbook.sources.scratch import checkpoint

# Maximum number of keys to broadcast when filtering a table. Each key is an id and a hash.
MAX_BROADCAST_KEYS = 250_000

# Maximum number of rows that one input row is exploded into without a shuffle.
NUMBERS_PER_ROW = 10_000


def document_key(*extra_cols: Column) -> Column:
    """Build a null-safe join key from a document's id and a hash of its text and `extra_cols`."""
    fields = [col("text"), *extra_cols]
    return struct(
        "doc_id",
        xxhash64(*fields, *(field.isNull() for field in fields)).alias("content"),
    )


def nest_columns(rows: DataFrame, **derived: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add the `derived` columns."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in derived.items()),
    )


def restore_columns(nested_df: DataFrame, *result_cols: str) -> DataFrame:
    """Unnest the original columns and append `result_cols`, which replace any columns with the same names."""
    names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return nested_df.select(
        *(col("row")[name].alias(name) for name in names), *result_cols
    )


def exclude_keys(nested_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join with `rejected_df` on `key`. Texts are shuffled only if there are too many keys to broadcast."""
    keys = checkpoint(rejected_df.select("key").distinct())
    return nested_df.join(
        broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys,
        "key",
        "left_anti",
    )


def replicate_rows(rows: DataFrame, count: str, name: str) -> DataFrame:
    """Repeat each row `count` times, with a zero-based index in column `name`. Large counts are split across tasks."""
    chunk_starts = expr(f"explode(sequence(0L, {count} - 1, {NUMBERS_PER_ROW}))")
    chunks = rows.filter(f"{count} > 0").withColumn(name, chunk_starts)
    indices = expr(
        f"explode(sequence({name}, least({name} + {NUMBERS_PER_ROW}, {count}) - 1))"
    )
    # Set the partition count explicitly, or Spark would size the tasks by the small pre-explode input.
    return chunks.repartition(get_shuffle_partitions(rows), *chunks.columns).withColumn(
        name, indices
    )


def bounded_sample(materialized_df: DataFrame, size: int, key_col: str) -> DataFrame:
    """Return a deterministic sample of at most `size` rows: those with the lowest hashes of `key_col`.

    Rows are pre-filtered by a hash threshold; otherwise every task would emit its own top `size` rows.
    """
    unit_hash = xxhash64(key_col) / 2.0**64 + 0.5
    return (
        materialized_df.filter(
            unit_hash <= (2 * size + 100) / max(materialized_df.count(), 1)
        )
        .orderBy(unit_hash)
        .limit(size)
    )


def checkpoint_and_free(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    checkpointed_df = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df
