"""All credentials in these tests are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, lit

from markbook.llm import queries, secret_scan
from markbook.llm.secret_scan import ENCODINGS, scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_nulls_first, generate_text
from tests.support import make_df, collect_sorted

RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def expected_row(doc_id, text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(rank == rule_index for _, rank, _ in spans) for rule_index in range(3)
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for _, _, span in spans).encode()).hexdigest(),
    )


def collect_spans(docs, **options):
    return collect_sorted(
        scan_secrets(docs, **options).selectExpr("doc_id", "inline(spans)")
    )


def test_detected_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "ApiKey",
        "api_key",
        "SECRET",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\U0001d400",
        "é",
        "AKIA",
    ]
    parts += [
        "0123456789ab",
        "cdef",
        "ZZZZ9999ZZ",
        "AKIA0123456789ABC",
        "x.y-z",
        "passwd=",
        "password' : '",
    ]
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(1, 60)))) for n in range(300)]
    rows += [
        (800, "0123456789abcdef0123 \U0001d400" * 100_000),
        (801, "f" * 300_000),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted(queries.document_secrets(spark, str(tmp_path)))
    assert [row[:-1] for row in actual] == sort_nulls_first(
        expected_row(*row) for row in rows
    )
    assert all(sum(row[column] for row in actual) > 10 for column in (1, 2, 3))
    for *_, digest, spans in actual:
        pattern_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("random_")
        )
        assert hashlib.sha256(pattern_spans.encode()).hexdigest() == digest


def test_detects_random_tokens_across_encodings_and_ignores_non_random_tokens():
    rng = random.Random(2)
    encodings = [encoding for encoding in ENCODINGS if encoding != "hex"] * 40
    random_tokens = [
        "".join(rng.choices(ENCODINGS[encoding], k=rng.choice([24, 40, 200])))
        for encoding in encodings
    ]
    non_random_tokens = [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        "A1" * 20,
        "x" * 40,
        "-" * 30,
        "path/to/the/test/settings",
    ]
    non_random_tokens += [
        generate_text(rng, 9).replace(" ", "").capitalize() for _ in range(200)
    ]
    spans = collect_spans(
        documents(
            (n, f"é {token}.")
            for n, token in enumerate(random_tokens + non_random_tokens)
        )
    )
    assert len(spans) >= 0.95 * len(random_tokens)
    assert all(
        n < len(random_tokens) and (start, end) == (2, 2 + len(random_tokens[n]))
        for n, _, start, end in spans
    )
    assert all(
        kind == f"random_{encodings[n]}"
        for n, kind, _, end in spans
        if end > 200 and "64" not in encodings[n]
    )


def test_token_inside_pattern_match_is_not_reported_twice():
    token = "".join(random.Random(4).choices(ENCODINGS["base62"], k=30))
    assert collect_spans(documents([(1, f"token={token}.{token} {token}")])) == [
        (1, "assign", 0, 67),
        (1, "random_base62", 68, 98),
    ]


def test_p_values_of_random_tokens_are_roughly_uniform():
    rng = random.Random(3)
    alphabet = ENCODINGS["base62"]
    tokens = make_df(
        "token string", [("".join(rng.choices(alphabet, k=40)),) for _ in range(2000)]
    )
    p_values = [
        p
        for (p,) in collect_sorted(
            tokens.select(
                secret_scan.randomness_p_value(col("token"), lit(alphabet)).alias("p")
            )
        )
    ]
    for alpha, tolerance in [(0.01, 0.012), (0.1, 0.03), (0.5, 0.06)]:
        assert abs(sum(p < alpha for p in p_values) / len(p_values) - alpha) < tolerance


def test_band_with_many_false_positives_gets_stricter_fdr_cutoff():
    uniform_p_values = [(n + 0.5) / 200 for n in range(200)]
    rows = [
        (band, n, p)
        for band in ("clean", "noisy", "copied")
        for n, p in enumerate(uniform_p_values)
    ]
    rows += [("noisy", 1000 + n, 0.004) for n in range(100)] + [
        ("copied", 1000, 0.004)
    ] * 100
    tokens = make_df("band string, digest long, p double", rows)
    reported_df = tokens.filter(
        secret_scan._p_value_level(col("p"))
        <= secret_scan._compute_fdr_cutoffs(tokens, 0.05)[col("band")]
    )
    min_p_by_band = dict(collect_sorted(reported_df.groupBy("band").min("p")))
    assert (
        min_p_by_band["clean"] == min_p_by_band["copied"] == uniform_p_values[0]
        and 0.004 < min_p_by_band["noisy"] < 0.01
    )


def test_handles_empty_input_and_plan_has_no_shuffle_or_python_udf(capsys):
    assert scan_secrets(documents([])).collect() == []
    scan_secrets(documents(EDGE_CASE_ROWS)).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
