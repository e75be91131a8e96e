import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from markbook.llm import quality, queries, rows
from markbook.llm.queries import site_levels
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, collect_sorted

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy(spark, sample_tables):
    docs, labels = (
        queries.read(spark, sample_tables, name) for name in ("documents", "labels")
    )
    predictions_df = quality.score_quality(
        docs, labels.filter("doc_id % 3 != 0"), *site_levels(), max_examples=250
    )
    held_out_df = predictions_df.select("doc_id", "keep").join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    keep_rates = dict(
        collect_sorted(held_out_df.groupBy("quality").agg(expr("avg(int(keep))")))
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15


def test_recovers_prior_strength_from_simulated_groups():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 3000)
    for rates, expected in [
        (rng.beta(7, 3, 3000), pytest.approx(10, rel=0.15)),
        (rng.integers(0, 2, 3000), 1),
    ]:
        groups = make_df(
            "n long, rate double", zip(sizes, rng.binomial(sizes, rates) / sizes)
        )
        assert quality._estimate_prior_strength(groups) == expected
    assert (
        quality._estimate_prior_strength(
            make_df("n long, rate double", zip(sizes, rng.binomial(sizes, 0.7) / sizes))
        )
        > 500
    )


def test_sparse_site_posteriors_shrink_towards_parent_mean():
    rng, score_rows = np.random.default_rng(2), []
    for host, rate in enumerate([0.9, 0.2] * 10):
        for path in range(8):
            score_rows += [
                (str(host), str(path), float(is_good))
                for is_good in rng.random(40) < rng.beta(9 * rate, 9 - 9 * rate)
            ]
    score_rows += [
        ("0", "new", 0.0),
        ("1", "new", 1.0),
        ("new", "new", 0.0),
        *[("0", "spam", 0.0)] * 500,
    ]
    posteriors = quality.compute_path_posteriors(
        make_df("host string, path string, text_score double", score_rows)
    )
    means = {
        (host, path): alpha / total
        for host, path, alpha, total in collect_sorted(posteriors)
    }
    assert (
        means["0", "spam"] < 0.05 < means["1", "new"] < 0.45 < 0.6 < means["0", "new"]
    )
    new_host_prior = (
        posteriors.filter("host = 'new'").selectExpr("good / (total - 1)").first()[0]
    )
    assert new_host_prior == pytest.approx((0.9 + 0.2) / 2, abs=0.05)


def test_site_prior_decides_only_ambiguous_texts():
    rng, train_examples = random.Random(3), []

    def generate_ambiguous_text():
        return generate_text(rng, 8) + " !!"

    for host in [0, 1, 2, 3] * 30:
        train_examples += [
            (generate_text(rng, 60), f"good{host}", 1),
            ("BUY $$$ " * rng.randint(9, 99), f"bad{host}", 0),
        ]
    train_examples += [(generate_ambiguous_text(), "mixed", n % 2) for n in range(200)]
    test_examples = [
        (train_examples[-1][0], "good1"),
        (train_examples[-1][0], "bad0"),
        (generate_text(rng, 60), "bad0"),
        ("BUY $$$ " * 50, "good1"),
    ]
    docs = documents(
        (n, text, "en", source)
        for n, (text, source, *_) in enumerate(test_examples + train_examples)
    )
    labels = make_df(
        LABELS_SCHEMA,
        [
            (n, label)
            for n, (_, _, label) in enumerate(train_examples, len(test_examples))
        ],
    )
    predictions_df = quality.score_quality(docs, labels, *site_levels()).filter(
        f"doc_id < {len(test_examples)}"
    )
    assert collect_sorted(predictions_df, "doc_id", "keep") == [
        (0, True),
        (1, False),
        (2, True),
        (3, False),
    ]


@pytest.mark.parametrize(
    "labels",
    [[], [(905, 1), (905, 1), (903, 1), (903, None), (None, 0), (900, 0), (77, 0)]],
)
def test_keeps_edge_case_rows_with_non_blank_text(
    monkeypatch, everything_crowded, labels
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", len(labels))
    docs = documents([*EDGE_CASE_ROWS, (1, generate_text(random.Random(4), 100_000))])
    filtered_df = quality.drop_low_quality(
        docs, make_df(LABELS_SCHEMA, labels), *site_levels()
    )
    assert collect_sorted(filtered_df) == collect_sorted(
        docs.filter(r"text rlike '\\S'")
    )


def test_handles_empty_input_and_parses_url_levels():
    assert (
        quality.score_quality(
            documents([]), make_df(LABELS_SCHEMA, [(1, 1)]), *site_levels()
        ).collect()
        == []
    )
    urls = make_df(
        "url string",
        zip(
            [
                "https://WWW.Example.org/news/1?a=b",
                "http://a.example/page",
                "no url",
                None,
            ]
        ),
    )
    assert collect_sorted(
        urls.select(*quality.parse_url_levels(col("url"))).toDF("host", "path")
    ) == [
        (None, None),
        (None, None),
        ("a.example", ""),
        ("example.org", "news"),
    ]
