import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from markbook.llm import language, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted

SYLLABLES = {"aa": "ka lo mi tu ren", "bb": "zé qui ço ür gg"}


def generate_labelled_docs(rng, docs_per_language):
    return [
        (n, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa", "bb"] * docs_per_language)
    ]


def build_count_matrix(texts, max_ngram_length, hash_bits):
    matrix = np.zeros((len(texts), 1 << hash_bits), int)
    for rows, buckets, counts in language.count_ngrams(
        pa.array(texts, pa.string()).cast(pa.binary()), max_ngram_length, hash_bits
    ):
        matrix[rows, buckets] += counts
    return matrix


def test_held_out_accuracy(spark, sample_tables):
    predictions_df = queries.document_languages(spark, sample_tables)
    held_out_df = predictions_df.filter("held_out").join(
        queries.read(spark, sample_tables, "documents"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97


@pytest.mark.parametrize("at_once", [5, 1000])
def test_counts_each_ngram_once_regardless_of_chunk_size(monkeypatch, at_once):
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", at_once)
    texts = ["Abcabcab", None, "", "é\U0001d400é", "x" * 23]
    for text, row in zip(texts, build_count_matrix(texts, 3, 20)):
        padded = f" {(text or '').lower()} "
        expected = Counter(
            padded[pos : pos + n]
            for n in (1, 2, 3)
            for pos in range(len(padded) - n + 1)
        )
        assert sorted(row[row > 0]) == sorted(expected.values())


def test_scores_match_naive_bayes_posteriors():
    train_rows = generate_labelled_docs(random.Random(1), 3)[:5]
    test_texts = ["r", "i u", "kaç"]
    counts = build_count_matrix([row[1] for row in train_rows], 2, 8)
    smoothed = np.array([counts[0::2].sum(axis=0), counts[1::2].sum(axis=0)]) + 0.1
    joint_probs = np.exp(
        build_count_matrix(test_texts, 2, 8)
        @ np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
    ) * [3, 2]
    predictions_df = language.identify_language(
        documents(enumerate(test_texts)), language.train(documents(train_rows), 2, 8)
    )
    _, predicted, scores = zip(
        *collect_sorted(predictions_df, "doc_id", "lang_pred", "score")
    )
    assert list(predicted) == [
        ["aa", "bb"][class_index] for class_index in joint_probs.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        joint_probs.max(axis=1) / joint_probs.sum(axis=1), rel=1e-4
    )


def test_handles_edge_case_rows_and_scores_long_text_without_truncation():
    rng = random.Random(2)
    long_text = generate_text(rng, 30_000, SYLLABLES["aa"]) + generate_text(
        rng, 60_000, SYLLABLES["bb"]
    )
    docs = documents(
        [
            *generate_labelled_docs(rng, 20),
            *EDGE_CASE_ROWS,
            (950, long_text),
            (951, "12 ... 3"),
        ]
    )
    predictions_df = language.identify_language(
        docs, language.train(docs.filter("not lang <=> 'en'"))
    )
    assert (
        predictions_df.count() == docs.count()
        and predictions_df.filter("not score between 0 and 1").isEmpty()
    )
    assert collect_sorted(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    ) == [(n, 0) for n in (None, 900, 901, 902, 951)]
    assert collect_sorted(
        predictions_df.filter("doc_id = 950"), "lang_pred", "key"
    ) == [("bb", "own key")]


def test_handles_ties_and_empty_inputs_and_rejects_oversized_model():
    tied_df = documents([(1, "same", "zz"), (2, "same", "aa")])
    empty_df = documents([])
    assert (
        collect_sorted(
            language.identify_language(tied_df, language.train(tied_df)),
            "lang_pred",
            "score",
        )
        == [("aa", 0.5)] * 2
    )
    assert (
        collect_sorted(
            language.identify_language(tied_df, language.train(empty_df)),
            "lang_pred",
            "score",
        )
        == [("und", 0)] * 2
    )
    assert language.identify_language(empty_df, language.train(tied_df)).collect() == []
    with pytest.raises(ValueError, match="fewer bits"):
        language.train(tied_df, hash_bits=25)
