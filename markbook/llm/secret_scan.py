"""Detect credentials in text using only Spark's built-in functions.

Three regexes match well-known formats. Every other long token is tested for randomness: its encoding is
inferred, and its characters must pass a chi-squared uniformity test, a runs test and a serial correlation
test. The tests have less power on short tokens, so each band (encoding and length bucket) gets its own
cutoff, chosen over the whole corpus to bound the estimated false discovery rate.

Texts are scanned once and never shuffled.
"""

import math
import operator
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    cbrt,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    floor,
    get,
    greatest,
    inline,
    instr,
    length,
    lit,
    log10,
    log1p,
    log2,
    map_from_arrays,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from markbook.llm.expressions import let
from markbook.sources.scratch import checkpoint

# Maps each kind to (regex, capture group, minimum group length). Spans with the same start sort in this order.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

# Alphabets from smallest to largest. A token's encoding is the first that contains all of its characters.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "hex_upper": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "base36_upper": string.digits + string.ascii_uppercase,
    "base62": BASE62,
    "base64": "+/" + BASE62,
    "base64url": "-_" + BASE62,
}

# Tokens at or above this p-value are assumed random, and are used to estimate the number of random tokens below it.
RANDOM_P_THRESHOLD = 0.1
CUTOFFS_PER_DECADE = 10


def scan_secrets(
    docs: DataFrame,
    min_length: int = 20,
    significance: float = 0.001,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return `(doc_id, spans)` for every row. A span is `(kind, start, end)` in code points, with `end` exclusive.

    Spans are ordered by start, then by kind. Matches of `PATTERNS` are leftmost, don't overlap within a kind
    and are always reported. A token of at least `min_length` characters not contained in any match is reported
    as `random_<encoding>` if its p-value reaches its band's cutoff, which is never below `significance`.
    Null and empty texts have no spans. Duplicate rows and tokens count once towards the cutoffs.
    """
    token_pattern = f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}"
    matches_df = docs.select(
        "doc_id",
        concat(*(_pattern_spans(kind) for kind in PATTERNS)).alias("known"),
        _find_matches(token_pattern, 0).alias("tokens"),
    )
    candidates = F.filter(
        transform(_outside_known_spans(), _score_match),
        lambda token: token["p"] >= significance,
    )
    matches_df = checkpoint(
        matches_df.select("doc_id", "known", candidates.alias("tokens"))
    )
    cutoffs = _compute_fdr_cutoffs(
        matches_df.select(inline("tokens")), false_discovery_rate
    )
    random_spans = transform(
        F.filter(
            "tokens", lambda token: _p_value_level(token["p"]) <= cutoffs[token["band"]]
        ),
        lambda token: _build_span(
            token, len(PATTERNS), concat(lit("random_"), token["encoding"])
        ),
    )
    ordered = sort_array(concat("known", random_spans))
    spans = transform(
        ordered,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return matches_df.select("doc_id", spans.alias("spans"))


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Return the three tests' combined p-value for the hypothesis that `token` is i.i.d. uniform over `alphabet`."""
    n = length(token).cast("double")
    alphabet_size = length(alphabet).cast("double")
    occurrences = transform(
        split(alphabet, ""), lambda symbol: n - length(replace(token, symbol))
    )
    chi_squared = (
        _array_sum(transform(occurrences, lambda count: count * count))
        * alphabet_size
        / n
        - n
    )

    def combine_tests(ranks: Column) -> Column:
        lag_products = transform(
            F.slice(ranks, 2, size(ranks)),
            lambda rank, prev_idx: rank * ranks[prev_idx],
        )
        sign_changes = size(F.filter(lag_products, lambda product: product < 0))
        runs_z = (sign_changes - (n - 1) / 2) / sqrt((n - 1) / 4)
        correlation_z = (
            _array_sum(lag_products)
            / ((alphabet_size * alphabet_size - 1) / 12)
            / sqrt(n - 1)
        )
        two_sided_log_p = (
            _log_normal_tail(F.abs(runs_z))
            + _log_normal_tail(F.abs(correlation_z))
            + 2 * math.log(2)
        )
        fisher_statistic = -2 * (
            _log_chi_squared_tail(chi_squared, alphabet_size - 1) + two_sided_log_p
        )
        # Apply Brown's correction to Fisher's method: the runs and serial correlation statistics have correlation 3/4.
        return exp(_log_chi_squared_tail(fisher_statistic / 1.37, lit(4.4)))

    centred_ranks = transform(
        split(token, ""),
        lambda symbol: instr(alphabet, symbol) - (alphabet_size + 1) / 2,
    )
    return let(centred_ranks, combine_tests)


def _pattern_spans(kind: str) -> Column:
    pattern, group, min_length = PATTERNS[kind]
    valid_matches = F.filter(
        _find_matches(pattern, group), lambda match: length(match["text"]) >= min_length
    )
    return transform(
        valid_matches,
        lambda match: _build_span(match, list(PATTERNS).index(kind), lit(kind)),
    )


def _build_span(match: Column, rank: int, kind: Column) -> Column:
    fields = {
        "start": match["start"],
        "rank": lit(rank),
        "end": match["end"],
        "kind": kind,
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def _find_matches(pattern: str, group: int) -> Column:
    """Return `(start, end, text)` for every match, where `text` is the content of capture group `group`."""
    matches, groups = (
        regexp_extract_all("text", lit(pattern), group_idx) for group_idx in (0, group)
    )

    def compute_spans(parts: Column) -> Column:
        ends = _prefix_scan(
            operator.add,
            transform(parts, lambda part: length(part["gap"]) + length(part["match"])),
        )
        spans = zip_with(
            parts,
            ends,
            lambda part, end: struct(
                (end - length(part["match"])).alias("start"),
                end.alias("end"),
                part["text"].alias("text"),
            ),
        )
        return F.slice(spans, 1, size(parts) - 1)

    parts = arrays_zip(split("text", pattern), matches, groups)
    parts = parts.cast("array<struct<gap: string, match: string, text: string>>")
    return when(col("text").rlike(pattern), let(parts, compute_spans)).otherwise(
        array()
    )


def _outside_known_spans() -> Column:
    """Return the `tokens` that are not fully contained in any `known` span."""

    def drop_contained(spans: Column) -> Column:
        max_ends = _prefix_scan(
            greatest,
            transform(spans, lambda s: when(s["text"].isNull(), s["end"]).otherwise(0)),
        )
        return array_compact(
            zip_with(
                spans, max_ends, lambda span, max_end: when(span["end"] > max_end, span)
            )
        )

    known = "transform(known, k -> struct(k.start as start, string(null) as text, k.end as end))"
    tokens = (
        "transform(tokens, t -> struct(t.start as start, t.text as text, t.end as end))"
    )
    return let(expr(f"sort_array(concat({known}, {tokens}))"), drop_contained)


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute running sums or maxima in log(n) passes. Appending to an array would be quadratic in the match count."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step
        ),
    )


def _score_match(match: Column) -> Column:
    """Annotate a match with its `encoding`, `band` (encoding and length) and p-value (null if no encoding fits)."""
    token = match["text"]
    # Infer a single-case alphabet only for tokens with both digits and letters. Words and numbers are tested as base62.
    is_mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    encoding = coalesce(
        *(
            when(
                (is_mixed | (len(alphabet) >= len(BASE62)))
                & token.rlike(f"^[{alphabet}]+$"),
                name,
            )
            for name, alphabet in ENCODINGS.items()
        )
    )
    alphabets = map_from_arrays(lit(list(ENCODINGS)), lit(list(ENCODINGS.values())))
    return let(
        encoding,
        lambda name: struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            name.alias("encoding"),
            concat_ws("/", name, floor(2 * log2(length(token)))).alias("band"),
            xxhash64(token).alias("digest"),
            randomness_p_value(token, alphabets[name]).alias("p"),
        ),
    )


def _compute_fdr_cutoffs(tokens: DataFrame, false_discovery_rate: float) -> Column:
    """Return a map from each band to the highest `_p_value_level` to report.

    Random tokens have uniform p-values, while identifiers and words cluster near 0. The count above
    `RANDOM_P_THRESHOLD` thus predicts the number of random tokens above any cutoff (Storey, 2002); any excess
    beyond sampling noise counts as false discoveries. At most encodings x bands x levels counts are collected.
    """
    histogram = tokens.select(
        "band", "digest", _p_value_level(col("p")).alias("level")
    ).distinct()
    histogram = histogram.groupBy("band", "level").count().collect()
    cutoffs = {}
    discoveries = {}
    random_counts = {row.band: row["count"] for row in histogram if row.level == 0}
    for band, level, count in sorted(histogram):
        discoveries[band] = discoveries.get(band, 0) + count
        interval_width = RANDOM_P_THRESHOLD * (1 - 10 ** (-level / CUTOFFS_PER_DECADE))
        expected = (
            (random_counts.get(band, 0) + 1) * interval_width / (1 - RANDOM_P_THRESHOLD)
        )
        false_discoveries = (
            discoveries[band]
            - random_counts.get(band, 0)
            - math.ceil(expected + math.sqrt(expected))
        )
        if false_discoveries <= false_discovery_rate * discoveries[band]:
            cutoffs[band] = level
    return map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values()))).cast(
        "map<string, long>"
    )


def _p_value_level(p: Column) -> Column:
    """Bucket a p-value on a log scale: 0 at or above `RANDOM_P_THRESHOLD`, plus 1 for each cutoff it falls below."""
    return greatest(ceil(log10(RANDOM_P_THRESHOLD / p) * CUTOFFS_PER_DECADE), lit(0))


def _log_chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the log upper-tail probability of the chi-squared distribution (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dof)
    return _log_normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _log_normal_tail(z_score: Column) -> Column:
    """Approximate the log upper-tail probability of the standard normal distribution (Lin, 1989)."""

    def compute_log_tail(z: Column) -> Column:
        log_p = math.log(0.5) - 0.717 * F.abs(z) - 0.416 * z * z
        return when(z >= 0, log_p).otherwise(log1p(-exp(log_p)))

    return let(z_score, compute_log_tail)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
