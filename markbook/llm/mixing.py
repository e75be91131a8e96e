"""Mix sources to target weights at block granularity, using only built-in Spark functions.

1. Concatenate each source's documents in pseudorandom order and split them into fixed-length blocks.
2. Sample the number of slots per source for each output shard. The multinomial draws are conditioned on
   the source totals: independent draws would miss a small source's target and overshoot a capped one.
3. Map each source's n-th slot to a block with a new pseudorandom permutation per epoch, so blocks are
   sampled without replacement within an epoch.
4. Join slots to blocks by index.

Planning uses only document sizes. Text is shuffled only by `MixPlan.documents` and `MixPlan.blocks`.
Only the sources table, with one row per source, is ever processed in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from markbook.llm.expressions import let, permute_index
from markbook.llm.rows import (
    nest_columns,
    document_key,
    replicate_rows,
    restore_columns,
)
from markbook.operators.skew import salted_join, get_shuffle_partitions
from markbook.sources.scratch import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan. `pieces` maps document spans (`words` words starting at `first_word`) to output slots."""

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, source `target`, words `taken` and `source`."""
        usage_df = self.pieces.groupBy("key", "copy").agg(F.sum("words").alias("taken"))
        return self.layout.join(usage_df, ["key", "copy"], "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) as taken",
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, trimming partially sampled texts to their spans."""
        text = when(col("taken") == col("size"), col("row.text")).otherwise(
            array_join(_extract_excerpts(), "")
        )
        return restore_columns(
            self._by_epoch().withColumn("row", col("row").withField("text", text))
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences: `shard`, `slot`, `source`, `epoch` and `texts` (one excerpt per document)."""
        excerpts_df = (
            self._by_epoch()
            .withColumn("text", _extract_excerpts())
            .selectExpr("*", "explode(arrays_zip(pieces, text))")
        )
        return excerpts_df.groupBy(
            "col.pieces.shard", "col.pieces.slot", "row.source", "epoch"
        ).agg(
            expr(
                "sort_array(collect_list(struct(col.pieces.start, col.text))).text as texts"
            )
        )

    def _by_epoch(self) -> DataFrame:
        epoch_usage_df = self.pieces.groupBy("key", "copy", "epoch", "size").agg(
            F.sum("words").alias("taken"),
            expr(
                "sort_array(collect_list(struct(first_word, words, start, shard, slot))) as pieces"
            ),
        )
        unique_docs_df = nest_columns(
            self.docs, key=document_key(col("source"))
        ).dropDuplicates(["key"])
        return salted_join(epoch_usage_df, unique_docs_df, ["key"], like=self.layout)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the word count of `docs`, allocated across `source` values by `weight`.

    `weight` is evaluated on a table with one row per `source` and its `source_size`, e.g. a map lookup or
    `pow(source_size, 0.7)`. Each target is capped at `max_epochs` times the source size, and the excess is
    redistributed by weight. Each source contributes exactly its target, rounded to a whole word.

    A null source is treated as a regular source. Null or non-positive weights contribute nothing, nor do null texts
    or texts without words. Duplicate rows count separately. The result is independent of input order.
    """
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    sizes_df = docs.select(
        document_key(col("source")).alias("key"),
        struct("source").alias("origin"),
        word_count,
    )
    sizes_df = checkpoint(
        sizes_df.toDF("key", "origin", "size").groupBy("key", "origin", "size").count()
    )
    sources_df = (
        sizes_df.groupBy("origin")
        .agg(expr("sum(size * count) as source_size"))
        .selectExpr("*", "origin.source")
    )
    sources_df = checkpoint(_with_targets(sources_df, weight, budget, max_epochs))
    layout_df = checkpoint(_assign_offsets(sizes_df, sources_df, seed))
    block_expr = f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words})) as block"
    # Force a sort-merge join: slots derive from the small sources table, so Spark would underestimate and broadcast them.
    slots_df = _fill_slots(sources_df, block_words, shard_blocks, seed).hint("merge")
    pieces_df = (
        layout_df.filter("size > 0")
        .selectExpr("key", "copy", "origin", "size", "offset", block_expr)
        .join(slots_df, ["origin", "block"])
        .selectExpr("*", f"greatest(offset, block * {block_words}) as start")
        .selectExpr(
            "*",
            f"least(offset + size, block * {block_words} + length) - start as words",
        )
        .filter("words > 0")
        .selectExpr(
            "key",
            "copy",
            "size",
            "epoch",
            "shard",
            "slot",
            "start",
            "start - offset as first_word",
            "words",
        )
    )
    return MixPlan(docs, layout_df, pieces_df)


def _with_targets(
    sources_df: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each `target` by water-filling: cap the first 0, 1, 2... sources to saturate and use the highest level."""
    global_window = Window.partitionBy()
    saturation_key = struct(try_divide("cap", "weight"), "origin")
    remaining_budget = budget * F.sum("source_size").over(
        global_window
    ) - _exclusive_cumsum("cap", Window.orderBy(saturation_key))
    remaining_weight = F.sum("weight").over(Window.orderBy(saturation_key.desc()))
    return (
        sources_df.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", expr(f"if(weight > 0, {max_epochs} * source_size, 0)"))
        .withColumn("level", try_divide(remaining_budget, remaining_weight))
        .withColumn(
            "target",
            least(F.max("level").over(global_window) * col("weight"), col("cap")),
        )
        .select("origin", "source_size", "target")
    )


def _assign_offsets(sizes_df: DataFrame, sources_df: DataFrame, seed: int) -> DataFrame:
    """Assign each row `copy` a word `offset` within its source. The prefix sum is bucketed to scale to any source size."""
    bucket_bits = get_shuffle_partitions(sizes_df).bit_length() + 1
    hashed_df = sizes_df.selectExpr(
        "*", "size * count as words", f"xxhash64({seed}, key) as turn"
    )
    hashed_df = hashed_df.withColumn("bucket", shiftright("turn", 64 - bucket_bits))
    buckets_df = (
        hashed_df.groupBy("origin", "bucket")
        .agg(F.sum("words").alias("total"))
        .join(sources_df, "origin")
    )
    buckets_df = buckets_df.withColumn(
        "first",
        _exclusive_cumsum("total", Window.partitionBy("origin").orderBy("bucket")),
    )
    offset_in_bucket = _exclusive_cumsum(
        "words", Window.partitionBy("origin", "bucket").orderBy("turn", "key")
    )
    offsets_df = hashed_df.join(buckets_df, ["origin", "bucket"]).withColumn(
        "offset", col("first") + offset_in_bucket
    )
    offsets_df = offsets_df.select(
        "key", "origin", "size", "source_size", "target", "offset", "count"
    )
    return (
        replicate_rows(offsets_df, "count", "copy")
        .withColumn("offset", expr("offset + copy * size"))
        .drop("count")
    )


def _fill_slots(
    sources_df: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign an `origin`, `epoch`, `block` and `length` to each `slot` of each `shard`.

    A source's partial block comes last in each epoch, and its final slot is truncated to match the target.
    """
    quotas_df = checkpoint(
        sources_df.filter("source_size > 0")
        .selectExpr(
            "*",
            "bigint(round(target)) as quota",
            f"source_size div {block_words} as full_blocks",
        )
        .selectExpr("*", f"ceil(source_size / {block_words}) as blocks")
        .selectExpr(
            "*",
            f"quota div source_size * blocks + ceil(quota % source_size / {block_words}) as draws",
        )
        .withColumn("first_draw", _exclusive_cumsum("draws", Window.orderBy("origin")))
    )
    total_draws = lit(quotas_df.agg(F.sum("draws")).first()[0] or 1)
    position = permute_index(expr("first_draw + draw"), total_draws, lit(seed))
    draws_df = replicate_rows(quotas_df, "draws", "draw").withColumn(
        "shard", floor(position / shard_blocks)
    )
    counts_df = (
        draws_df.groupBy("shard", *quotas_df.columns)
        .count()
        .withColumn(
            "first_use",
            _exclusive_cumsum("count", Window.partitionBy("origin").orderBy("shard")),
        )
        .withColumn(
            "first_slot",
            _exclusive_cumsum("count", Window.partitionBy("shard").orderBy("origin")),
        )
    )
    shard_size = least(total_draws - col("shard") * shard_blocks, lit(shard_blocks))
    permuted_block = permute_index(
        col("turn"), col("full_blocks"), xxhash64(lit(seed), "origin", "epoch")
    )
    return (
        replicate_rows(counts_df, "count", "n")
        .selectExpr(
            "*",
            "(first_use + n) div blocks as epoch",
            "(first_use + n) % blocks as turn",
        )
        .select(
            "shard",
            permute_index(
                expr("first_slot + n"), shard_size, xxhash64(lit(seed), "shard")
            ).alias("slot"),
            "origin",
            "epoch",
            when(expr("turn < full_blocks"), permuted_block)
            .otherwise(col("turn"))
            .alias("block"),
            expr(
                f"least({block_words}, quota - epoch * source_size - turn * {block_words}) as length"
            ),
        )
    )


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)


def _extract_excerpts() -> Column:
    """Extract the text of each span in a row's `pieces`, preserving the whitespace after each word."""
    return let(
        regexp_extract_all("row.text", lit(WORD + SPACE), 0),
        lambda words: transform(
            "pieces",
            lambda piece: array_join(
                F.slice(words, piece["first_word"] + 1, piece["words"]), ""
            ),
        ),
    )
