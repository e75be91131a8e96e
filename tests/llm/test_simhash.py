import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from markbook.llm import components, queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    find_connected_components,
    sort_nulls_first,
    min_non_null_id,
    generate_text,
)
from tests.support import make_df, collect_sorted


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


@pytest.fixture(scope="module")
def corpus():
    """Return rows that include a chain of cumulative edits, plus each row's fingerprint and duplicate group."""
    rng = random.Random(1)
    words = generate_text(rng, 300).split()
    rows = [*(row[:2] for row in EDGE_CASE_ROWS), (999, generate_text(rng, 70_000))]
    for doc_id in rng.sample(range(200), 200):
        words[rng.randrange(300)] = generate_text(rng, 1)
        rows.append((doc_id, rng.choice([" ", "\r\n"]).join(words).title()))
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    return (
        rows,
        fingerprints,
        find_connected_components(
            len(rows), find_near_duplicate_pairs(fingerprints, 2)
        ),
    )


def test_fingerprints_and_groups_match_brute_force(
    spark, corpus, tmp_path, monkeypatch, everything_crowded
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    rows, fingerprints, groups = corpus
    assert len({min(group) for group in groups}) < len(set(fingerprints)) - 20
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(
        queries.simhash_duplicates(spark, str(tmp_path))
    ) == sort_nulls_first(
        (row[0], f"{fingerprint:016x}", min_non_null_id(rows[n][0] for n in group))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    )


def test_deduplication_keeps_exactly_one_row_per_group(corpus):
    rows, _, groups = corpus
    docs = documents(rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected = [
        (min_non_null_id(rows[n][0] for n in group),)
        for row_index, group in enumerate(groups)
        if row_index == min(group)
    ]
    assert collect_sorted(deduplicated_df, "doc_id") == sort_nulls_first(
        expected
    ) and set(collect_sorted(deduplicated_df)) <= set(collect_sorted(docs))


@pytest.mark.parametrize(
    "distance, bucket_limit", [(0, 1), (1, 1), (2, 12), (2, 512), (3, 100)]
)
def test_skewed_buckets_preserve_connected_components(distance, bucket_limit):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 19)]
    fingerprints = list(
        {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(3, 12)))
            for _ in range(700)
        }
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = simhash.link_fingerprints(
        make_df("node long", zip(signed_fingerprints)), distance, bucket_limit
    )
    actual = find_connected_components(
        len(fingerprints),
        [map(signed_fingerprints.index, edge) for edge in collect_sorted(edges_df)],
    )
    assert actual == find_connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("ring", [-1, 0b1011_0110_1101, 0b10101])
def test_every_two_bit_difference_satisfies_thresholds_of_some_mask_chain(ring):
    mask_chains = [
        simhash.build_chain_masks(ring, start, 2)
        for start in range(min(5, (ring % 2**64).bit_count()))
    ]
    for flipped_bits in combinations(
        [1 << bit for bit in range(64) if ring >> bit & 1], 2
    ):
        assert any(
            all(
                (sum(flipped_bits) & mask).bit_count() <= n
                for n, mask in enumerate(masks)
            )
            for masks in mask_chains
        )


def test_handles_empty_input():
    assert simhash.drop_near_duplicates(documents([])).collect() == []
