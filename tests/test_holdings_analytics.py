"""Check overlap, ownership groups and the stress test against brute force on cases the sample tables do not cover."""

import itertools
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from markbook.analytics import overlap, series
from markbook.analytics.correlations import compute_coheld_correlations
from markbook.analytics.exposure import stress_test
from markbook.analytics.networks import ownership_groups
from markbook.schemas import HOLDINGS_SCHEMA, INVESTOR_PORTFOLIOS_SCHEMA
from markbook.sources.catalog import read_table
from tests.support import make_df, measured, collect_sorted, write_table


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(1, 3), Fraction(4, 5)])
def test_overlap_matches_brute_force(monkeypatch, everything_crowded, threshold):
    monkeypatch.setattr(overlap, "MAX_SIZE_FOR_DOUBLES", 10)
    rng = random.Random(6)
    sizes = [1, 2, 3, 4, 5, 6, 10, 11, 14]
    portfolios = {
        (rng.choice(["big", "big", "a", "b", f"i{n}"]), f"p{n}"): set(
            rng.sample(range(16), rng.choice(sizes))
        )
        for n in range(250)
    }
    expected = [
        (*key_a, *key_b, len(tickers_a & tickers_b), len(tickers_a | tickers_b))
        for (key_a, tickers_a), (key_b, tickers_b) in itertools.permutations(
            portfolios.items(), 2
        )
        if key_a[0] < key_b[0]
        and len(tickers_a & tickers_b) >= threshold * len(tickers_a | tickers_b)
    ]
    holdings_df = make_df(
        HOLDINGS_SCHEMA,
        [
            (*key, str(ticker), 1)
            for key, tickers in portfolios.items()
            for ticker in tickers
        ],
    )
    assert collect_sorted(
        overlap.find_overlapping_portfolios(holdings_df, threshold).drop("similarity")
    ) == sorted(expected)


def test_candidate_pairs_exclude_baskets_sharing_only_frequent_tickers():
    baskets = [([f"a{n}", f"b{n}", "POPULAR", "TOO"], [f"i{n}"]) for n in range(2000)]
    baskets.append((["c", "b0", "POPULAR", "TOO"], ["twin"]))
    baskets_df = make_df("basket array<string>, sole_owner array<string>", baskets)
    assert overlap.generate_candidate_pairs(baskets_df, Fraction(1, 2)).count() == 2


def test_signatures_are_not_collected_for_broadcast(spark, tmp_path):
    rng = random.Random(7)
    baskets = [rng.sample(range(3000), 24) for _ in range(400)]
    rows = [
        (f"i{n}", "p", f"T{ticker}", 1)
        for n, basket in enumerate([*baskets, baskets[0]])
        for ticker in basket
    ]
    write_table(tmp_path, "holdings", rows)
    with measured() as metrics:
        actual = collect_sorted(
            overlap.find_overlapping_portfolios(
                read_table(spark, str(tmp_path), "holdings")
            )
        )
    assert actual == [("i0", "p", "i400", "p", 24, 24, 1.0)]
    assert metrics.collected_bytes < 1_000_000


def test_correlations_shuffle_returns_per_position_not_per_pair(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_BUCKET", 200)
    date_expr = "date_add(date'2020-01-01', int(id div 400)) as trade_date"
    returns_df = spark.range(400 * 500).selectExpr(
        "string(id % 400) as ticker", date_expr, "hash(id) / 3e9 as log_return"
    )
    holdings_df = make_df(
        HOLDINGS_SCHEMA, [("I", f"P{max(n // 20, 3)}", str(n), 1) for n in range(400)]
    )
    with measured() as metrics:
        actual = collect_sorted(
            compute_coheld_correlations(returns_df, holdings_df),
            "portfolio_count",
            "common_days",
        )
    assert actual == [(1, 500)] * (80 * 79 // 2 + 16 * 20 * 19 // 2)
    assert metrics.shuffled_bytes < 6 * 400 * 500 * 8


def test_ownership_groups_handle_long_chain_and_star_graphs():
    chain_investors = [f"c{n:03d}" for n in range(300)]
    star_investors = [f"h{n:03d}" for n in range(200)]
    random.Random(8).shuffle(chain_investors)
    ownership = [
        (owner, f"link{n}") for n in range(299) for owner in chain_investors[n : n + 2]
    ]
    ownership += [(owner, "c000") for owner in star_investors] + [
        ("stranger", "c000"),
        ("stranger", "link0"),
    ]
    investors_df = make_df(
        "investor_id string",
        [
            (investor_id,)
            for investor_id in [*chain_investors, *star_investors, "alone"]
        ],
    )
    groups_df = ownership_groups(
        investors_df, make_df(INVESTOR_PORTFOLIOS_SCHEMA, ownership)
    )
    sizes_df = groups_df.groupBy(
        "group_id", "investor_count", "portfolio_count"
    ).count()
    assert collect_sorted(sizes_df) == [
        ("alone", 1, 0, 1),
        ("c000", 300, 299, 300),
        ("h000", 200, 1, 200),
    ]


def test_stress_test_is_exact_for_large_positions_and_includes_days_without_price_changes():
    prices = [
        ("X", "2024-01-01", 3),
        ("X", "2024-01-02", 2),
        ("UP", "2024-01-01", 1),
        ("UP", "2024-01-03", 2),
    ]
    holdings = [
        ("I", "huge", "X", 10**18),
        ("I", "rising", "UP", 1),
        ("I", "unquoted", "NEVER", 1),
    ]
    result_df = stress_test(
        make_df("ticker string, trade_date date, price decimal(12,2)", prices),
        make_df(HOLDINGS_SCHEMA, holdings),
    )
    assert collect_sorted(result_df.drop("investor_id")) == [
        ("huge", "2024-01-02", f"{Decimal(-2 * 10**18) / 3:.2f}", 1),
        ("rising", "2024-01-02", "0.00", 0),
        ("unquoted", "2024-01-02", "0.00", 0),
    ]
