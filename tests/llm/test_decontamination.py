import math
import random
import re
from collections import Counter

import pytest
import xxhash

from markbook.llm import decontamination, queries
from markbook.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"


def simhash(words):
    hashes = [xxhash.xxh64_intdigest(word.upper().encode(), 42) for word in words]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def shingles(words):
    return {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}


def brute_force_matches(texts, items, config):
    """Compare every window of every text with every window of every benchmark item."""
    item_frequency = Counter(shingle for item in items for shingle in shingles(item))
    best_scores = {}
    for item_id, item in enumerate(items):
        rounded_length = min(
            len(item) - len(item) % (1 << max(len(item).bit_length() - 3, 0)), 64
        )
        stride = rounded_length // 4
        margin = math.ceil((1 - config.min_similarity) * len(item))
        window_size = rounded_length - stride + 1
        weights = {
            shingle: math.log1p(len(items) / item_frequency[shingle])
            for shingle in shingles(item)
        }
        item_hashes = [
            simhash(item[pos : pos + window_size])
            for pos in range(len(item) - window_size + 1)
        ]
        for doc_id, words in enumerate(texts):
            for start in range(0, len(words) - window_size + 1, stride):
                window_hash = simhash(words[start : start + window_size])
                for pos in (
                    pos
                    for pos, item_hash in enumerate(item_hashes)
                    if (window_hash ^ item_hash).bit_count() <= config.radius
                ):
                    match_start = max(start - pos, 0)
                    passage_shingles = shingles(
                        words[
                            max(match_start - margin, 0) : match_start
                            + len(item)
                            + margin
                        ]
                    )
                    similarity = sum(
                        weights.get(shingle, 0) for shingle in passage_shingles
                    ) / sum(weights.values())
                    best_scores[doc_id, item_id] = max(
                        round(similarity, 9), best_scores.get((doc_id, item_id), 0)
                    )
    return sorted(
        (*pair, similarity)
        for pair, similarity in best_scores.items()
        if similarity >= config.min_similarity
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(radius=3, min_similarity=0.5, max_index_rows=150)],
)
def test_fuzzy_matches_agree_with_brute_force(matching):
    rng = random.Random(3)
    instruction = generate_text(rng, 9).split()
    items = [
        instruction + generate_text(rng, length).split() for length in (6, 21, 38, 70)
    ]
    texts = [
        generate_text(rng, 30).split() + instruction + generate_text(rng, 30).split()
    ]
    for item in items * 8:
        edited = list(item)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        texts.append(
            generate_text(rng, rng.randint(0, 20)).split()
            + edited
            + generate_text(rng, rng.randint(0, 9)).split()
        )
    docs = documents(enumerate(map(" ".join, texts)))
    benchmark = make_df(ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    actual = collect_sorted(
        find_benchmark_matches(docs, benchmark, matching).selectExpr(
            "doc_id", "item_id", "round(similarity, 9)"
        )
    )
    assert actual == brute_force_matches(texts, items, matching)
    assert sum(similarity < 1 for _, _, similarity in actual) >= 4 and actual[0][0] > 0


def test_finds_exact_matches_of_any_length_at_any_offset():
    rng = random.Random(4)
    items = [generate_text(rng, length) for length in [*range(5, 70), 400]]
    rows = [
        (100 * n + offset, f"{generate_text(rng, offset)} {item}")
        for n, item in enumerate(items)
        for offset in range(17)
    ]
    matches_df = find_benchmark_matches(
        documents(rows), make_df(ITEMS_SCHEMA, enumerate(items))
    )
    assert collect_sorted(matches_df, "doc_id", "item_id", "similarity") == [
        (doc_id, doc_id // 100, 1) for doc_id, _ in rows
    ]


def test_handles_edge_case_rows_and_match_at_end_of_long_text():
    rng = random.Random(5)
    item = "Straße, été " + generate_text(rng, 20)
    benchmark = make_df(
        ITEMS_SCHEMA,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "same id")],
    )
    contaminated_rows = [
        (1, generate_text(rng, 100_000) + " " + item),
        *[(None, item.upper().replace(" ", "!\n"))] * 2,
    ]
    docs = documents([*EDGE_CASE_ROWS, *contaminated_rows])
    flagged_df = flag_contaminated(docs, benchmark)
    assert collect_sorted(flagged_df.filter("contaminated")) == [
        (None, True, 2, 1),
        (None, True, 2, 1),
        (1, True, 2, 1),
    ]
    assert collect_sorted(
        flagged_df.filter("not contaminated"), "n_items", "similarity"
    ) == [(0, 0)] * len(EDGE_CASE_ROWS)
    assert collect_sorted(drop_contaminated(docs, benchmark)) == collect_sorted(
        documents(EDGE_CASE_ROWS)
    )


def test_handles_empty_inputs():
    assert drop_contaminated(
        documents(EDGE_CASE_ROWS), make_df(ITEMS_SCHEMA, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        flag_contaminated(
            documents([]), make_df(ITEMS_SCHEMA, [(1, "a b c d e f")])
        ).collect()
        == []
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_tables
):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.upper()))} "

    items = [
        normalize(text)
        for (text,) in collect_sorted(
            queries.read(spark, sample_tables, "benchmark"), "text"
        )
    ]
    texts = {
        n: normalize(text)
        for n, text in collect_sorted(
            queries.read(spark, sample_tables, "documents"), "doc_id", "text"
        )
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted(
            queries.benchmark_contamination(spark, sample_tables),
            "doc_id",
            "contaminated",
        )
        == expected
    )


def test_passage_matching_uses_codegen_without_shuffle(spark, sample_tables, capsys):
    items = decontamination._build_weighted_items(
        make_df(ITEMS_SCHEMA, [(1, generate_text(random.Random(6), 200))]), 5
    ).checkpoint()
    matches_df = decontamination._match_passages(
        queries.read(spark, sample_tables, "documents"), items, MatchConfig()
    )
    matches_df.collect()
    matches_df.explain("codegen")
    plan = capsys.readouterr().out
    assert not re.search("hashpartitioning|EvalPython|InArrow", plan)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000
