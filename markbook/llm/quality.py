"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently, producing a log likelihood ratio (its evidence). This is combined
with a site prior: the rate of good documents under the same path, shrunk towards the host rate, which in turn
is shrunk towards the corpus rate. Shrinkage at each level is estimated from the variance between paths and
between hosts, so ambiguous texts fall back on their site's rate, and small sites on the corpus rate.

Texts are scanned once, and sites are processed only through aggregations.
"""

import math
import operator
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    when,
    xxhash64,
)

from markbook.llm.rows import (
    bounded_sample,
    nest_columns,
    document_key,
    restore_columns,
    exclude_keys,
)
from markbook.llm.texts import prepare_text_for_arrow
from markbook.operators.skew import salted_join
from markbook.sources.scratch import checkpoint

# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*@^~",
    "|<>{}[]=_\\/",
    "\n",
    " \t",
)
NUM_FEATURES = len(BYTE_CLASSES) + 6

# Each feature's effect is piecewise linear, with knots at these quantiles of each class.
KNOT_QUANTILES = np.linspace(0, 1, 9)
RIDGE, NEWTON_STEPS = 1.0, 25

# Minimum and maximum prior strength at each level, as a pseudo-count of documents.
PRIOR_STRENGTH_BOUNDS = (1.0, 1e6)

# Site priors are clipped to this distance from 0 and 1, so strong text evidence can override them.
PRIOR_LIMIT = 0.01


@dataclass(frozen=True)
class QualityClassifier:
    """An additive logistic model over text features, with the log odds of a good document in its training set."""

    knots: list[np.ndarray]
    weights: np.ndarray
    base_log_odds: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return _linear_spline_basis(features, self.knots) @ self.weights


def parse_url_levels(url: Column) -> tuple[Column, Column]:
    """Return the host and first path segment of a URL. Both are null if the URL is malformed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return `(key, doc_id, text_score, site_prior, quality, keep)` per row; `keep` is `quality >= threshold`.

    `text_score` is the probability that a document is good given only its text; `site_prior` is the probability
    given the other texts of its `path` and `host`. The classifier is trained on at most `max_examples` documents
    whose `doc_id` has a `quality` of 0 or 1 in `labels`; duplicate labels are averaged and nulls are ignored.
    All other steps use every document. Without labels, the text contributes no evidence.

    Null or blank texts get quality 0. A null host or path is treated as a regular site. Texts are deduplicated
    within a path so that copies can't reinforce each other's prior, and duplicate rows get the same result.
    """
    site_keys = [struct(level.cast("string").alias("name")) for level in (host, path)]
    features_df = docs.select(
        document_key(host, path),
        *site_keys,
        xxhash64("text"),
        _extract_features(prepare_text_for_arrow(docs)),
    )
    features_df = checkpoint(
        features_df.toDF("key", "host", "path", "content", "measures")
    )
    classifier = fit(features_df, labels, max_examples)

    @arrow_udf("double")
    def compute_evidence(features: pa.Array) -> pa.Array:
        values = np.zeros(len(features))
        is_valid = features.is_valid().to_numpy(zero_copy_only=False)
        values[is_valid] = classifier.evidence(
            features.flatten().to_numpy().reshape(-1, NUM_FEATURES)
        )
        return pa.array(values, mask=~is_valid)

    scored = features_df.withColumn("evidence", compute_evidence("measures")).drop(
        "measures"
    )
    scored = checkpoint(
        scored.withColumn(
            "text_score", _sigmoid(col("evidence") + classifier.base_log_odds)
        )
    )
    texts = scored.filter("text_score is not null").groupBy("host", "path", "content")
    texts = texts.agg(F.max("text_score").alias("text_score"))
    # Leave the document's own score out of its path's counts to avoid double-counting its evidence.
    prior = expr(
        f"least(greatest((good - text_score) / (total - 1), {PRIOR_LIMIT}D), {1 - PRIOR_LIMIT}D)"
    )
    quality = _sigmoid(expr("evidence + ln(site_prior / (1 - site_prior))"))
    return (
        salted_join(scored, compute_path_posteriors(texts), ["host", "path"], "left")
        .withColumn("site_prior", when(col("text_score").isNotNull(), prior))
        .withColumn("quality", coalesce(quality, lit(0.0)))
        .selectExpr(
            "key",
            "key.doc_id",
            "text_score",
            "site_prior",
            "quality",
            f"quality >= {threshold} as keep",
        )
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, **options
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `keep`, unchanged."""
    rejected = score_quality(docs, labels, host, path, **options).filter("not keep")
    return restore_columns(
        exclude_keys(nest_columns(docs, key=document_key(host, path)), rejected)
    )


def compute_path_posteriors(texts: DataFrame) -> DataFrame:
    """Compute a Beta posterior per `host` and `path` of scored `texts`: `good` out of `total`, including the prior."""
    paths = checkpoint(
        texts.groupBy("host", "path").agg(
            count("*").alias("n"), avg("text_score").alias("rate")
        )
    )
    path_strength = _estimate_prior_strength(paths, "host")
    # A path is a single draw from its host, so its effective sample size (`worth`) is at most `path_strength + 1`.
    paths = paths.withColumn(
        "worth", expr(f"n * ({path_strength}D + 1) / (n + {path_strength}D)")
    )
    hosts = paths.groupBy("host").agg(
        expr("sum(worth) as n"), expr("sum(worth * rate) / sum(worth) as rate")
    )
    hosts = checkpoint(hosts)
    host_strength = _estimate_prior_strength(hosts)
    host_weight = col("n") / (col("n") + host_strength)
    corpus_rate = hosts.agg(
        coalesce(F.sum(host_weight * col("rate")) / F.sum(host_weight), lit(0.5))
    ).first()[0]
    leave_one_out_n = f"({host_strength}D + host_n - worth)"
    host_rate = f"({host_strength * corpus_rate}D + host_n * host_rate - worth * rate) / {leave_one_out_n}"
    # A path's prior is its host's posterior given the other paths, so it can't be stronger than that posterior.
    strength = f"({path_strength}D * {leave_one_out_n} / ({path_strength}D + {leave_one_out_n} + 1))"
    return salted_join(
        paths, hosts.toDF("host", "host_n", "host_rate"), ["host"]
    ).selectExpr(
        "host",
        "path",
        f"{strength} * {host_rate} + n * rate as good",
        f"{strength} + n as total",
    )


def _estimate_prior_strength(groups: DataFrame, *parent_cols: str) -> float:
    """Estimate the Beta prior's concentration from each group's `rate` and size `n` by weighted method of moments.

    Variance around the parent's rate beyond sampling noise is attributed to real differences between groups
    (Kleinman, 1973). Weights saturate so that one very large site can't dominate the estimate.
    """
    aggs = [
        "sum(w * rate) / sum(w) as mean",
        "sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w) as scatter",
    ]
    aggs += [
        "sum(w / n) - sum(w * w / n) / sum(w) as by_chance",
        "sum(w) - sum(w * w) / sum(w) as at_most",
    ]
    parents = (
        groups.withColumn("w", expr("n / (n + 10)"))
        .groupBy(*parent_cols)
        .agg(*map(expr, aggs))
    )
    excess = "sum(scatter - mean * (1 - mean) * by_chance)"
    maximum = "sum(mean * (1 - mean) * (at_most - by_chance))"
    correlation = parents.selectExpr(
        f"if({maximum} > 1e-6, {excess} / {maximum}, 0)"
    ).first()[0]
    return (
        min(
            max(1 / correlation - 1, PRIOR_STRENGTH_BOUNDS[0]), PRIOR_STRENGTH_BOUNDS[1]
        )
        if correlation > 0
        else PRIOR_STRENGTH_BOUNDS[1]
    )


def fit(
    features_df: DataFrame, labels: DataFrame, max_examples: int
) -> QualityClassifier:
    """Fit a ridge logistic regression on the features of at most `max_examples` labelled rows."""
    mean_labels = (
        labels.selectExpr("doc_id", "double(quality)")
        .dropna()
        .groupBy("doc_id")
        .avg("quality")
    )
    examples = (
        features_df.filter("measures is not null")
        .select("key", "key.doc_id", "measures")
        .distinct()
    )
    sample = bounded_sample(
        checkpoint(examples.join(mean_labels, "doc_id")), max_examples, "key"
    ).toArrow()
    features = (
        sample["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    y = sample["avg(quality)"].to_numpy()
    classes = [
        rows for rows in (features[y >= 0.5], features[y < 0.5]) if len(rows)
    ] or [np.zeros((1, NUM_FEATURES))]
    knots = [
        np.unique(column)
        for column in np.vstack(
            [np.quantile(rows, KNOT_QUANTILES, 0) for rows in classes]
        ).T
    ]
    basis = _linear_spline_basis(features, knots)
    base_log_odds = math.log((y.sum() + 1) / ((1 - y).sum() + 1))

    def loss(weights: np.ndarray) -> float:
        log_odds = basis @ weights + base_log_odds
        return (
            np.logaddexp(0, log_odds) - y * log_odds
        ).sum() + RIDGE * weights @ weights / 2

    weights = np.zeros(basis.shape[1])
    for _ in range(NEWTON_STEPS):
        y_pred = np.exp(-np.logaddexp(0, -(basis @ weights + base_log_odds)))
        hessian = (basis.T * (y_pred * (1 - y_pred))) @ basis + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, basis.T @ (y - y_pred) - RIDGE * weights)
        weights = min((weights + step / 2**halvings for halvings in range(6)), key=loss)
        if np.abs(step).max() < 1e-6:
            break
    return QualityClassifier(knots, weights, base_log_odds)


def _linear_spline_basis(features: np.ndarray, knots: list[np.ndarray]) -> np.ndarray:
    """Build a hat-function basis with one column per knot: 1 at the knot, falling to 0 at the adjacent knots."""
    basis = [
        np.interp(column, grid, one_hot)
        for column, grid in zip(features.T, knots)
        for one_hot in np.eye(len(grid))
    ]
    return np.stack(basis, axis=1)


def _extract_features(text: Column) -> Column:
    """Compute language-independent length, repetition and symbol statistics over the full `text`."""
    class_bytes = [list(characters.encode()) for characters in BYTE_CLASSES]

    def featurize(text: bytes) -> list[float] | None:
        words = text.split()
        lines = [line for line in text.splitlines() if line.strip()]
        if not words:
            return None
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        return [
            math.log(len(words)),
            math.log(len(text) / len(words)),
            math.log1p(len(set(words))) / math.log1p(len(words)),
            sum(map(operator.eq, words, words[1:])) / len(words),
            1 - sum(map(len, set(lines))) / sum(map(len, lines)),
            len(zlib.compress(text, 1)) / len(text),
            *(counts[byte_values].sum() / len(text) for byte_values in class_bytes),
        ]

    @arrow_udf("array<float>")
    def featurize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [featurize(text.as_py() or b"") for text in texts], pa.list_(pa.float32())
        )

    return featurize_batch(text)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
