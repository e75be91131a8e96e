"""Detect benchmark contamination in documents using only Spark's built-in functions.

1. Compute a word-level SimHash for each document window that is roughly the length of a benchmark item.
2. Look up the fingerprint's four 16-bit blocks in an index of the items' windows. Fingerprints within Hamming
   distance `radius` differ by at most `radius // 4` bits in at least one block, and the index contains all such
   variants of each block, so none is missed (multi-index hashing; Norouzi et al., 2012).
3. Verify the passage around each candidate with an exact comparison of weighted word shingles.

Item lengths are rounded down into four size buckets per power of two. Document windows are three quarters of the
bucket size, with a stride of one quarter, and items are indexed at every offset. Any verbatim quotation therefore
fully contains at least one window whose fingerprint exactly matches an indexed one.

The corpus is never shuffled: all three steps run in the task that scans it.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, log1p, struct

from markbook.llm.rows import nest_columns, document_key, restore_columns, exclude_keys
from markbook.operators.skew import salted_join
from markbook.sources.scratch import checkpoint

BLOCKS, BLOCK_BITS = 4, 16

# Longer items are covered by multiple windows from this size bucket, but are still verified in full.
MAX_WINDOW_SIZE = 64

# Case-fold to upper case so that sharp s matches "ss" and both lowercase forms of sigma match each other.
WORDS_EXPR = (
    r"array_remove(split(upper(coalesce(text, '')), r'[^\p{L}\p{M}\p{N}]+'), '')"
)
HASHES_EXPR = "transform(words, word -> xxhash64(word)) as hashes"


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and the size limit for the broadcast index.

    `min_similarity` is the fraction of an item's shingle weight that a passage must contain. An index with more
    than `max_index_rows` rows (a few numbers each) is searched in multiple passes over the corpus.
    """

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8
    max_index_rows: int = 2_000_000


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `(key, doc_id, item_id, similarity, first_word)` for the best match per document and benchmark item.

    `benchmark` has `item_id` and `text` columns. Text is tokenized into runs of letters and digits, ignoring case,
    punctuation and spacing. Verbatim quotations are always found; edited ones need at least one window within
    the Hamming radius. Null or empty texts and items shorter than one shingle never match. Duplicate rows in
    either input produce a single output row, and ties go to the earliest passage.
    """
    items = checkpoint(_build_weighted_items(benchmark, config.shingle_words))
    num_windows = items.selectExpr("coalesce(sum(length - size + 1), 0)").first()[0]
    num_passes = max(
        1,
        math.ceil(
            num_windows
            * BLOCKS
            * len(_bit_flip_masks(config.radius))
            / config.max_index_rows
        ),
    )
    matches = [
        checkpoint(
            _match_passages(
                docs, items.filter(f"pmod(item, {num_passes}) = {n}"), config
            )
        )
        for n in range(num_passes)
    ]
    return (
        reduce(DataFrame.union, matches)
        .groupBy("key", "item_id")
        .agg(
            F.max(struct("similarity", (-col("first_word")).alias("earliness"))).alias(
                "best"
            )
        )
        .selectExpr(
            "key",
            "key.doc_id",
            "item_id",
            "best.similarity",
            "-best.earliness as first_word",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `(doc_id, contaminated, n_items, similarity)` per row, with the highest similarity or 0 if unmatched."""
    matches = find_benchmark_matches(docs, benchmark, config).groupBy("key")
    matches = matches.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return (
        salted_join(
            checkpoint(docs.select(document_key().alias("key"))),
            matches,
            ["key"],
            "left",
        )
        .fillna(0, ["n_items", "similarity"])
        .selectExpr(
            "key.doc_id", "n_items > 0 as contaminated", "n_items", "similarity"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents matched by `find_benchmark_matches` and return the remaining rows unchanged."""
    return restore_columns(
        exclude_keys(
            nest_columns(docs, key=document_key()),
            find_benchmark_matches(docs, benchmark, config),
        )
    )


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item with its window `size`, its `stride` and a `weights` map from shingle to weight.

    Weights are IDF scores over the items, which down-weights common phrases such as shared instructions.
    """
    items = checkpoint(
        benchmark.selectExpr("item_id", f"{WORDS_EXPR} as words")
        .filter(f"size(words) >= {shingle_words}")
        .distinct()
        .selectExpr("*", "xxhash64(item_id, words) as item", "size(words) as length")
    )
    shingles = items.selectExpr(
        "item",
        f"explode(array_distinct({_shingles_expr('words', shingle_words)})) as shingle",
    )
    weights = shingles.groupBy("shingle").agg(
        log1p(items.count() / F.count("*")).alias("weight")
    )
    weights = salted_join(shingles, weights, ["shingle"]).groupBy("item")
    weights = weights.agg(
        expr(
            "map_from_entries(sort_array(collect_list(struct(shingle, weight)))) as weights"
        )
    )
    bucket_width = "shiftleft(1, greatest(length(bin(length)) - 3, 0))"
    return (
        items.join(weights, "item")
        .selectExpr(
            "*",
            f"least(length - length % {bucket_width}, {MAX_WINDOW_SIZE}) as rounded",
        )
        .selectExpr("*", "greatest(int(rounded / 4), 1) as stride")
        .selectExpr(
            "item",
            "item_id",
            "words",
            "weights",
            "length",
            "stride",
            "rounded - stride + 1 as size",
        )
    )


def _match_passages(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find and verify the passages that match `items`, which must be small enough to broadcast."""
    window_specs = items.select("size", "stride").distinct().collect()
    max_size = max((spec.size for spec in window_specs), default=1)
    specs_sql = ", ".join(
        f"struct({spec.size}, {spec.stride})" for spec in window_specs
    )
    tokenized = docs.select(
        document_key().alias("key"), expr(WORDS_EXPR).alias("words")
    ).selectExpr("*", HASHES_EXPR)
    tokenized = tokenized.selectExpr(
        "*",
        f"inline(cast(array({specs_sql}) as array<struct<size: int, stride: int>>))",
    )
    index = (
        _explode_fingerprint_blocks(
            items.selectExpr("item", "length", "size", "1 as stride", HASHES_EXPR),
            max_size,
        )
        .withColumn("flip", explode(lit(_bit_flip_masks(config.radius))))
        .selectExpr(
            "block ^ flip as variant",
            "fingerprint as indexed",
            "start as item_start",
            "item",
            "length",
        )
    )
    join_condition = expr(
        f"block = variant and bit_count(fingerprint ^ indexed) <= {config.radius}"
    )
    margin = f"int(ceil({1 - config.min_similarity}D * length))"
    shared_shingles = f"array_intersect(map_keys(weights), {_shingles_expr('passage', config.shingle_words)})"
    similarity = f"""aggregate({shared_shingles}, 0D, (total, shingle) -> total + weights[shingle])
        / aggregate(map_values(weights), 0D, (total, weight) -> total + weight)"""
    # A `where` predicate would be pushed into the join, which would then re-slice the passage for every shingle.
    filtered_similarity = f"explode(filter(array(round({similarity}, 12)), share -> share >= {config.min_similarity}))"
    return (
        _explode_fingerprint_blocks(tokenized, max_size)
        .join(broadcast(index), join_condition)
        .selectExpr("*", "greatest(start - item_start, 0) as first_word")
        .selectExpr(
            "*",
            f"greatest(first_word - {margin}, 0) as first",
            f"first_word + length + {margin} as last",
        )
        .selectExpr(
            "key",
            "item",
            "first_word",
            "slice(words, first + 1, last - first) as passage",
        )
        .join(broadcast(items.select("item", "item_id", "weights")), "item")
        .selectExpr(
            "key", "item_id", "first_word", f"{filtered_similarity} as similarity"
        )
    )


def _explode_fingerprint_blocks(df: DataFrame, max_size: int) -> DataFrame:
    """Fingerprint sliding windows of `size` words, `stride` words apart, and return one row per fingerprint `block`."""
    starts = "explode(if(size(hashes) < size, array(), sequence(0, size(hashes) - size, stride))) as start"
    block_value = f"shiftrightunsigned(fingerprint, place * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}"
    return (
        _with_fingerprint(df.selectExpr("*", starts), max_size)
        .selectExpr("*", f"explode(sequence(0, {BLOCKS - 1})) as place")
        .selectExpr(
            "*",
            f"shiftleft(bigint(size) * {BLOCKS} + place, {BLOCK_BITS}) | ({block_value}) as block",
        )
    )


def _with_fingerprint(df: DataFrame, max_size: int) -> DataFrame:
    """Add `fingerprint`, the bitwise majority of `size` hashes (at most `max_size`) from `start`. Ties give 0.

    A carry-save adder tree counts all 64 bit positions in parallel: each adder reduces three votes of equal weight
    to a sum and a carry of twice the weight. Votes are padded to 2^k - 1 with alternating all-zero and all-one words,
    so the final carry is the majority. Unlike a lambda over the array, this compiles to straight-line code.
    """
    input_columns = df.columns
    num_levels = max_size.bit_length()
    padding = [f"{-(n % 2)}L" for n in range(2**num_levels - 1)]
    # Reading each vote directly from `hashes` would add bounds checks that take a minute to JIT-compile.
    df = df.selectExpr("*", "slice(hashes, start + 1, size) as window")
    votes = [
        [f"coalesce(get(window, {n}), {padding[n]})" for n in range(max_size)]
        + padding[max_size:]
    ]
    votes += [[] for _ in range(num_levels - 1)]
    while not votes[-1]:
        names = [
            [f"vote_{level}_{n}" for n in range(len(level_votes))]
            for level, level_votes in enumerate(votes)
        ]
        df = df.selectExpr(
            *input_columns,
            *(f"{vote} as {name}" for vote, name in zip(chain(*votes), chain(*names))),
        )
        # A generator makes codegen start a new Java method. In one method, the tree would be too large to JIT-compile.
        df = df.selectExpr("*", "explode(array(0))")
        votes = [level_names[len(level_names) // 3 * 3 :] for level_names in names]
        for level, level_names in enumerate(names):
            for a, b, c in zip(level_names[::3], level_names[1::3], level_names[2::3]):
                votes[level].append(f"{a} ^ {b} ^ {c}")
                votes[level + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
    return df.selectExpr(*input_columns, f"{votes[-1][0]} as fingerprint")


def _bit_flip_masks(radius: int) -> list[int]:
    """Return every XOR mask by which the closest block of two fingerprints within `radius` can differ."""
    bit_combinations = (
        bits
        for count in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _shingles_expr(words_column: str, shingle_words: int) -> str:
    starts = f"sequence(1, greatest(size({words_column}) - {shingle_words - 1}, 1))"
    return f"transform({starts}, at -> concat_ws(' ', slice({words_column}, at, {shingle_words})))"
