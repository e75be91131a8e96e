"""Near-duplicate detection using SimHash (Charikar, 2002) and the pigeonring principle (Qin and Xiao, 2018).

A fingerprint's bits form a ring of m segments. If two fingerprints differ in at most d bits, there is a start
segment from which every chain of l consecutive segments differs in at most l * d / m bits. Short chains have
a threshold of 0, so they serve as bucket keys; longer chains prune candidates before the full comparison.

Fingerprints are deduplicated before the search. Oversized buckets are never collected: their members agree
on some bits, so they are split recursively using a ring of the remaining bits until all buckets are small.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, expr, lit, min_by, posexplode

from markbook.llm.components import build_star_edges, with_component_ids
from markbook.llm.rows import nest_columns, document_key, restore_columns, exclude_keys
from markbook.llm.texts import prepare_text_for_arrow
from markbook.sources.scratch import checkpoint

SHINGLE_BATCH_SIZE = 2**15
FINGERPRINT_BATCH_SIZE = 2**14
ALL_BITS = -1


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 512,
) -> DataFrame:
    """Return `(key, doc_id, fingerprint, root, component_id)` for every row, where `key` is its `document_key`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. In each connected
    component, `root` is the lowest fingerprint and `component_id` is the lowest id (null only if all ids are
    null). Null texts and texts without words have fingerprint 0, so they share a component. Duplicate rows
    are preserved. `bucket_limit` only affects how the work is distributed, never the result.
    """
    fingerprint = compute_fingerprint(prepare_text_for_arrow(docs), shingle_words)
    fingerprints = checkpoint(
        docs.select(document_key().alias("key"), "doc_id", fingerprint.alias("node"))
    )
    edges = link_fingerprints(
        fingerprints.select("node").distinct(), max_distance, bucket_limit
    )
    components = with_component_ids(fingerprints, edges, "doc_id")
    return components.selectExpr(
        "key", "doc_id", "node as fingerprint", "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per component, choosing the lowest id and then the lowest text hash."""
    key_counts = (
        near_duplicates(docs, shingle_words, max_distance)
        .groupBy("key", "component_id", "root")
        .count()
    )
    key_counts = checkpoint(key_counts)
    canonical_keys = key_counts.filter("key.doc_id <=> component_id").groupBy(
        "root", "component_id"
    )
    canonical_keys = canonical_keys.agg(
        F.min("key.content").alias("content"),
        min_by("count", "key.content").alias("count"),
    )
    canonical_keys = checkpoint(
        canonical_keys.selectExpr(
            "struct(component_id as doc_id, content) as key", "count"
        )
    )
    keyed_df = nest_columns(docs, key=document_key())
    deduplicated_df = exclude_keys(
        keyed_df,
        key_counts.join(canonical_keys.filter("count = 1"), "key", "left_anti"),
    )
    duplicate_keys = canonical_keys.filter("count > 1")
    if not duplicate_keys.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            keyed_df.join(duplicate_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return restore_columns(deduplicated_df)


def compute_fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a binary `text`: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with too few words is a single shingle.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingle_length = min(shingle_words, len(words))
        num_shingles = len(words) - shingle_length + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
            shingles = map(
                b" ".join,
                zip(
                    *(
                        words[start + n : start + n + SHINGLE_BATCH_SIZE]
                        for n in range(shingle_length)
                    )
                ),
            )
            hashes = np.frombuffer(
                b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8
            )
            bit_counts += (
                np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
        )

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py() or b"") for text in texts], pa.int64()
        )

    return simhash_udf(text)


def link_fingerprints(
    nodes: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return `(high, low)` edges between the distinct fingerprints in the `node` column.

    The edges produce the same connected components as linking every pair within `max_distance` bits.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = np.cumsum(batch["nodes"].value_lengths().to_numpy())
            for chunk_indices in np.split(
                np.arange(len(batch)),
                np.flatnonzero(np.diff(end_offsets // FINGERPRINT_BATCH_SIZE)) + 1,
            ):
                yield _link_buckets(batch.take(chunk_indices), max_distance)

    bucket_key = ["ring", "start", "shared"]
    pending_nodes = nodes.withColumn("ring", lit(ALL_BITS).cast("long"))
    rings = [ALL_BITS]
    edge_dfs = []
    while rings:
        entries = pending_nodes.select(
            "node",
            "ring",
            posexplode(_free_bits(rings, max_distance)).alias("start", "free"),
        )
        entries = entries.withColumn("shared", expr("node & ~free"))
        # Once no more than `max_distance` bits are free, a bucket has at most 2^max_distance members.
        oversized_buckets = entries.groupBy(*bucket_key, "free").count()
        oversized_buckets = checkpoint(
            oversized_buckets.filter(
                f"count > {bucket_limit} and bit_count(free) > {max_distance}"
            )
        )
        rings = [
            row.free for row in oversized_buckets.select("free").distinct().collect()
        ]
        if rings:
            pending_nodes = entries.join(
                oversized_buckets, bucket_key, "left_semi"
            ).selectExpr("node", "free as ring")
            pending_nodes = checkpoint(pending_nodes.distinct())
            entries = checkpoint(
                entries.join(oversized_buckets, bucket_key, "left_anti")
            )
        buckets = (
            entries.groupBy(*bucket_key)
            .agg(collect_list("node").alias("nodes"))
            .filter("size(nodes) > 1")
        )
        edge_dfs.append(buckets.mapInArrow(generate_edges, "high long, low long"))
    return reduce(DataFrame.union, edge_dfs)


def build_chain_masks(ring: int, start: int, max_distance: int) -> list[int]:
    """Return the bitmask of the longest chain from segment `start` for each threshold from 0 to `max_distance`.

    The bits set in `ring` are assigned round-robin to 2 * max_distance + 1 segments. If there are fewer bits
    than that, each bit is its own segment.
    """
    bits = [bit for bit in (1 << np.arange(64)).tolist() if ring & bit]
    num_segments = _segment_count(ring, max_distance)
    masks, chain_mask = [0] * (max_distance + 1), 0
    for length in range(1, num_segments + 1):
        chain_mask |= sum(bits[(start + length - 1) % num_segments :: num_segments])
        masks[length * max_distance // num_segments] = chain_mask
    return masks


def _segment_count(ring: int, max_distance: int) -> int:
    return min(2 * max_distance + 1, (ring % 2**64).bit_count())


def _free_bits(rings: list[int], max_distance: int) -> Column:
    """For each start segment in a row's `ring`, return the bits that may differ if the zero-threshold chain matches."""
    map_entries = []
    for ring in rings:
        starts = range(_segment_count(ring, max_distance))
        map_entries.append(
            f"{ring}L, array({', '.join(f'{ring & ~build_chain_masks(ring, n, max_distance)[0]}L' for n in starts)})"
        )
    return expr(f"map({', '.join(map_entries)})[ring]")


def _link_buckets(buckets: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build edges by comparing all pairs of fingerprints within each bucket, vectorized across buckets."""
    nodes = buckets["nodes"].flatten().to_numpy()
    bucket_sizes = buckets["nodes"].value_lengths().to_numpy()
    ring_starts, mask_indices = np.unique(
        np.stack([buckets["ring"], buckets["start"]], axis=1),
        axis=0,
        return_inverse=True,
    )
    masks = np.array(
        [
            build_chain_masks(ring, start, max_distance)
            for ring, start in ring_starts.tolist()
        ]
    ).view(np.uint64)
    mask_indices = np.repeat(mask_indices, bucket_sizes)
    end_offsets = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    bits = nodes.view(np.uint64)
    node_indices = np.arange(len(nodes))
    left = []
    right = []
    for offset in range(1, bucket_sizes.max()):
        candidates = node_indices = node_indices[
            node_indices + offset < end_offsets[node_indices]
        ]
        diff_bits = bits[candidates] ^ bits[candidates + offset]
        # The last chain covers the whole ring, so it checks the full Hamming distance.
        for threshold in range(1, max_distance + 1):
            within_threshold = (
                np.bitwise_count(diff_bits & masks[mask_indices[candidates], threshold])
                <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        left.append(nodes[candidates])
        right.append(nodes[candidates + offset])
    return build_star_edges(np.concatenate(left), np.concatenate(right))
