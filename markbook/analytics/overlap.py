"""Exact set-similarity join that finds portfolios of different investors with largely the same tickers.

A self-join on ticker would pair up all holders of a popular ticker. Instead, identical portfolios are
deduplicated into baskets, which are joined on signatures built from their rarest tickers. Prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006) guarantees that two similar baskets share a signature. A signature also
encodes both baskets' sizes, which prunes pairs whose shared tickers sort too late to reach the threshold.

A basket has dozens of signatures, so signature rows reference it by ID and are never broadcast.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from markbook.operators.skew import join_across_groups, salted_join, salted_shuffle_join
from markbook.schemas import PORTFOLIO_KEY
from markbook.sources.scratch import checkpoint

# Baskets up to this size use two-ticker signatures, which are far more selective than single tickers.
# The number of such signatures is quadratic in basket size, so larger baskets use single-ticker signatures.
MAX_SIZE_FOR_DOUBLES = 24

# Signatures encode sizes exactly up to this value. Larger sizes are binned into this many classes per doubling.
MAX_EXACT_SIZE = 8


def find_overlapping_portfolios(
    holdings: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return portfolio pairs of different investors whose ticker sets have Jaccard similarity >= `threshold`."""
    portfolios = checkpoint(_build_portfolio_baskets(holdings))
    baskets = portfolios.groupBy("basket").agg(
        expr(
            "if(min(investor_id) = max(investor_id), array(min(investor_id)), array()) as sole_owner"
        )
    )
    matches = checkpoint(
        salted_shuffle_join(
            _suffix_columns(portfolios, "a"),
            _find_similar_baskets(baskets, threshold),
            ["basket_a"],
        )
    )
    is_ordered_pair = expr("investor_id_a < investor_id_b")
    return join_across_groups(
        matches,
        _suffix_columns(portfolios, "b"),
        ["basket_b"],
        "investor_id_b",
        is_ordered_pair,
    ).selectExpr(
        "investor_id_a as investor_a",
        "portfolio_id_a as portfolio_a",
        "investor_id_b as investor_b",
        "portfolio_id_b as portfolio_b",
        "shared_count",
        "combined_count",
        "shared_count / combined_count as similarity",
    )


def _build_portfolio_baskets(holdings: DataFrame) -> DataFrame:
    """Collect each portfolio's tickers into a `basket` array, sorted by ascending holder count."""
    holder_counts = holdings.groupBy("ticker").agg(count("*").alias("holders"))
    sorted_basket = expr(
        "sort_array(collect_list(struct(holders, ticker))).ticker as basket"
    )
    return (
        salted_join(holdings, holder_counts, ["ticker"])
        .groupBy(*PORTFOLIO_KEY)
        .agg(sorted_basket)
    )


def _find_similar_baskets(baskets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return similar basket pairs in both orders, excluding pairs with the same sole owner."""
    return (
        generate_candidate_pairs(baskets, threshold)
        .selectExpr(
            "basket_a",
            "basket_b",
            "cast(size(array_intersect(basket_a, basket_b)) as long) as shared_count",
            "size(basket_a) + size(basket_b) - shared_count as combined_count",
        )
        .filter(
            f"shared_count * {threshold.denominator} >= combined_count * {threshold.numerator}"
        )
    )


def generate_candidate_pairs(baskets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate basket pairs to compare, once in each order."""
    baskets_with_id = checkpoint(
        baskets.withColumn("number", monotonically_increasing_id())
    )
    signatures = checkpoint(_with_signatures(baskets_with_id, threshold))
    left, right = (
        _suffix_columns(
            signatures.select(
                "number",
                "sole_owner",
                xxhash64("tickers", *size_cols).alias("signature"),
            ),
            side,
        )
        for side, size_cols in (
            ("a", ["own_class", "partner_class"]),
            ("b", ["partner_class", "own_class"]),
        )
    )
    owners_may_differ = expr("sole_owner_a != sole_owner_b or size(sole_owner_a) = 0")
    pairs = join_across_groups(
        left, right, ["signature"], "sole_owner_b", owners_may_differ
    )
    pairs = pairs.select("number_a", "number_b").distinct()
    for side in "ab":
        pairs = salted_shuffle_join(
            checkpoint(pairs),
            _suffix_columns(baskets_with_id.select("number", "basket"), side),
            [f"number_{side}"],
        )
    return pairs


def _with_signatures(baskets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each basket into one row per prefix hash (`tickers`) and feasible size class of a match.

    A match shares at least `threshold` of a basket, so at most `spare` tickers are not shared. The
    rarest shared ticker is thus among the first `spare + 1`, and the two rarest among the first
    `spare + 2`. Single-ticker signatures are needed when one shared ticker is enough or the match may be large.
    Any other shared ticker must sort later, which caps the overlap at `most` and bounds the match's size.
    """
    numerator, denominator = threshold.as_integer_ratio()
    single_signatures = f"""if(size * {numerator} <= {denominator} or size * {denominator} > {MAX_SIZE_FOR_DOUBLES * numerator},
                     transform(slice(basket, 1, spare + 1), (ticker, i) ->
                         struct(xxhash64(ticker) as tickers, size - i as most)), array())"""
    pair_signatures = f"""if(size <= {MAX_SIZE_FOR_DOUBLES},
                     flatten(transform(slice(basket, 1, spare + 2), (second, i) ->
                         transform(slice(basket, 1, i), first ->
                             struct(xxhash64(first, second) as tickers, size - i + 1 as most)))), array())"""
    return (
        baskets.withColumn("size", F.size("basket"))
        .withColumn(
            "spare",
            expr(f"cast(size * {denominator - numerator} div {denominator} as int)"),
        )
        .selectExpr("*", f"inline(concat({single_signatures}, {pair_signatures}))")
        .selectExpr(
            "*",
            "size - spare as smallest",
            f"most * {denominator + numerator} div {numerator} - size as largest",
        )
        .filter("smallest <= largest")
        .select(
            "number",
            "sole_owner",
            "tickers",
            _size_class("size").alias("own_class"),
            explode(sequence(_size_class("smallest"), _size_class("largest"))).alias(
                "partner_class"
            ),
        )
    )


def _size_class(size: str) -> Column:
    return expr(
        f"if({size} <= {MAX_EXACT_SIZE}, {size}, ceil({MAX_EXACT_SIZE} * (1 + log2({size} / {MAX_EXACT_SIZE}))))"
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name != "signature"}
    )
