import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from markbook.llm import language_model, ngram_trie, parcels, queries
from markbook.llm.elias_fano import EliasFano
from markbook.llm.ngram_trie import Trie
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_nulls_first, generate_text
from tests.support import collect_sorted

NUMBERS = st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**63 - 1)


def quantise_probability(probability):
    return 10 ** -((round(math.sqrt(abs(math.log10(probability))) * 64) / 64) ** 2)


def compute_reference_scores(train_texts, test_rows, order):
    """Yield expected scores from a dictionary-based implementation of interpolated absolute discounting."""

    def extract_ngrams(text):
        tokens = [b""] * (order - 1) + (text or "").encode().lower().split() + [b""]
        return [
            tuple(tokens[pos : pos + order]) for pos in range(len(tokens) - order + 1)
        ]

    counts = Counter(
        ngram[-n:]
        for text in train_texts
        for ngram in extract_ngrams(text)
        for n in range(1, order + 1)
    )
    context_totals = Counter()
    distinct_successors = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (
                context_totals[()] + distinct_successors[()] + 1
            )
        discounted = (
            quantise_probability(
                (counts[ngram] - 0.75) / (context_totals[ngram[:-1]] + 1)
            )
            if counts[ngram]
            else 0
        )
        return discounted + quantise_probability(
            (1 + 0.75 * distinct_successors[ngram[:-1]])
            / (context_totals[ngram[:-1]] + 1)
        ) * probability(ngram[1:])

    for doc_id, text, *_ in test_rows:
        doc_ngrams = extract_ngrams(text)
        log_probs = [
            sum(math.log10(probability(ngram[-n:])) for ngram in doc_ngrams)
            for n in (1, order)
        ]
        yield doc_id, len(doc_ngrams), sum(
            counts[ngram[-1:]] > 0 for ngram in doc_ngrams
        ), *log_probs


def assert_scores(scores_df, expected):
    for actual_row, expected_row in zip(
        collect_sorted(scores_df), sort_nulls_first(expected), strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == (
            pytest.approx(expected_row[3], rel=1e-12),
            pytest.approx(expected_row[4], abs=1e-6 * actual_row[1]),
        )


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS, max_size=300).map(sorted), st.lists(NUMBERS))
def test_elias_fano_round_trip_and_successors(values, extra_targets):
    sequence = EliasFano.encode(np.array(values, np.int64))
    targets = np.array(values + extra_targets, np.int64)
    assert sequence.values().tolist() == values
    indices, is_match = sequence.successors(targets)
    assert (
        indices.tolist()
        == np.searchsorted(np.array(values, np.int64), targets).tolist()
    )
    assert is_match.tolist() == [target in values for target in targets.tolist()]


@settings(deadline=None, database=None)
@given(st.lists(NUMBERS | st.integers(-(2**63), 0) | st.integers(2**24 - 2, 2**24)))
def test_pack_unpack_round_trip(values):
    assert parcels.unpack(parcels.pack([values, sorted(values)])).tolist() == [
        values,
        sorted(values),
    ]


@pytest.mark.parametrize(
    "shards, hops", [(1, 1), (512, 1), (513, 2), (512**2, 2), (20_000_000, 3)]
)
def test_fan_out_per_hop_is_within_limit(shards, hops):
    spans = parcels.Route.to(shards).spans
    assert len(spans) == hops and spans[-1] == 1
    assert all(
        math.ceil(span / next_span) <= parcels.FAN_OUT
        for span, next_span in pairwise([shards, *spans])
    )


def test_records_stay_batched_when_routed_to_many_shards(spark):
    num_senders, num_shards = 50, 2000
    route = parcels.Route.to(num_shards)

    def emit_record_per_shard(batches):
        for sender in (
            sender for batch in batches for sender in batch["id"].to_pylist()
        ):
            yield route.send(
                [np.full(num_shards, sender), np.arange(num_shards)],
                np.arange(num_shards),
                7,
            )

    packets_df = spark.range(num_senders).mapInArrow(
        emit_record_per_shard, parcels.PACKET_SCHEMA
    )
    routed_packets = collect_sorted(route.deliver(packets_df))
    records = [
        (label, shard, *record)
        for label, shard, payload in routed_packets
        for record in parcels.unpack(payload).T.tolist()
    ]
    assert sorted(records) == [
        (7, shard, sender, shard)
        for shard in range(num_shards)
        for sender in range(num_senders)
    ]
    assert packets_df.count() + len(routed_packets) < len(records) / 10


def test_memory_mapped_trie_is_compact_and_probabilities_sum_to_one(tmp_path):
    ngrams = np.random.default_rng(1).zipf(1.3, (3, 200_000)) % 5000
    distinct_ngrams, counts = ngram_trie.counted(ngrams)
    Trie.build(distinct_ngrams, counts, 0.75, 1).save(f"file:{tmp_path}/a trie")
    assert (tmp_path / "a trie").stat().st_size < 5 * len(counts)
    trie = Trie.open(f"file:{tmp_path}/a trie")
    assert not any(array.flags.owndata for array in trie.arrays.values())
    assert trie.look_up(ngrams)[0].all()
    for context in [(1, 1), tuple(ngrams[:2, 7]), (4999, 6000)]:
        discounted, backoff = trie.look_up(
            np.array([(*context, word) for word in range(5000)]).T
        )
        assert (discounted + backoff / 5000).sum() == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize(
    "order, frequent_words, shard_tokens, fan_out",
    [
        (1, 9, 999, 512),
        (3, 2**20, 2**20, 512),
        (3, 40, 300, 512),
        (3, 40, 300, 3),
        (5, 0, 4000, 512),
    ],
)
def test_scores_match_reference_regardless_of_sharding(
    spark, tmp_path, monkeypatch, order, frequent_words, shard_tokens, fan_out
):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(parcels, "COLUMNS_AT_ONCE", 500)
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rng = random.Random(2)
    rows = [
        (
            n,
            generate_text(rng, rng.randint(1, 60), "a B é").replace(
                " ", rng.choice([" ", " the "])
            ),
        )
        for n in range(150)
    ]
    train_rows = [*rows[:120], *EDGE_CASE_ROWS]
    test_rows = [*rows, *EDGE_CASE_ROWS, (999, generate_text(rng, 20_000, "a b new"))]
    language_model.train(
        documents(train_rows),
        str(tmp_path),
        order,
        0.75,
        1,
        frequent_words,
        shard_tokens,
    )
    scores_df = language_model.score(
        documents(test_rows), language_model.load(spark, str(tmp_path))
    )
    assert_scores(
        scores_df,
        compute_reference_scores([row[1] for row in train_rows], test_rows, order),
    )


def test_handles_empty_inputs(tmp_path):
    model = language_model.train(documents([]), str(tmp_path))
    assert_scores(
        language_model.score(documents(EDGE_CASE_ROWS), model),
        compute_reference_scores([], EDGE_CASE_ROWS, 3),
    )
    assert language_model.score(documents([]), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_tables):
    scores_df = queries.language_model_scores(spark, sample_tables)
    totals_df = scores_df.groupBy("held_out", "train_tokens").sum(
        "n_tokens", "base_score", "score"
    )
    (_, train_tokens, token_count, _, _), (_, _, _, base_score, score) = collect_sorted(
        totals_df
    )
    assert train_tokens == token_count and base_score < score < 0
