"""Tests for queries on small tables with hand-computed expected rows."""

from datetime import date, timedelta

import pytest

from markbook.plans.index import discover_queries
from tests.support import collect_sorted, make_tick_message, write_table

# Monday of this week is a market holiday.
FRI, SAT, MON, TUE, WED, THU = (f"2024-03-{day}" for day in (22, 23, 25, 26, 27, 28))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables):
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        return collect_sorted(discover_queries()[name](spark, str(tmp_path)))

    return run_query


def make_ticks(*quotes):
    """Build tick rows from `(ticker, price, date)` tuples given in arrival order."""
    return [(seq, *quote, "EXA") for seq, quote in enumerate(quotes)]


def day(offset: int) -> str:
    return str(date(2023, 1, 1) + timedelta(offset))


def test_quote_grid_date_range_includes_invalid_quotes_and_skips_non_trading_days(run):
    ticks = make_ticks(("X", 1, FRI), (None, None, TUE), ("X", 1, None))
    result = run(
        "quote_grid", ticks=ticks, instruments=[("X", "EXA", 1), ("NEVER", "EXB", 1)]
    )
    assert result == [
        ("NEVER", FRI, "EXB"),
        ("NEVER", TUE, "EXB"),
        ("X", FRI, "EXA"),
        ("X", TUE, "EXA"),
    ]


def test_stale_prices_use_daily_closes_not_intraday_quotes(run):
    ticks = [
        ("X", price, trade_date)
        for price, trade_date in [(5, FRI), (9, TUE), (5, TUE), (5, WED), (6, THU)]
    ]
    ticks += [
        ("Y", price, trade_date)
        for price, trade_date in [(7, FRI), (7, FRI), (7, TUE), (8, WED), (7, THU)]
    ]
    assert run("frozen_prices", ticks=make_ticks(*ticks)) == [
        ("X", FRI, WED, 3, "5.00")
    ]


def test_unlisted_tickers_get_a_suggestion_only_for_a_unique_match(run):
    result = run(
        "unlisted_tickers",
        ticks=make_ticks(*((ticker, 1, FRI) for ticker in ["x", "x", "X", None, "ab"])),
        holdings=[("I", "P", " X", 1), ("I", "P", "x", 0), ("I", "P", "Q", 1)],
        instruments=[(ticker, "EXA", 1) for ticker in ["X", "AB", "Ab"]],
    )
    assert result == [
        (" X", 0, 1, "X"),
        ("Q", 0, 1, None),
        ("ab", 1, 0, None),
        ("x", 2, 1, "X"),
    ]


def test_portfolio_lag_is_relative_to_latest_trading_day(run):
    history = [
        ("I", name, as_of, 1, 0, 0)
        for name, as_of in [("current", FRI), ("weekend", SAT), ("old", "2024-03-19")]
    ]
    portfolios = [("I", name) for name in ("current", "weekend", "old", "none")]
    result = run(
        "lagging_portfolios",
        nav_history=history,
        investor_portfolios=portfolios,
        holdings=[("I", "old", "X", 0)],
    )
    assert result == [("I", "none", None, None, 0), ("I", "old", "2024-03-19", 3, 1)]


def test_period_statistics_use_inclusive_bounds_and_keep_unmatched_requests(run):
    nav_by_date = {
        "2019-12-31": 100,
        "2020-01-01": 1,
        FRI: 2,
        "2024-12-31": 3,
        "2025-01-01": 100,
    }
    requests = [
        *[(1, "I", "P", None, None)] * 2,
        (2, "I", "P", FRI, FRI),
        (3, "I", "P", THU, FRI),
    ]
    result = run(
        "period_mean_stddev",
        nav_history=[
            ("I", "P", as_of, nav, None, None) for as_of, nav in nav_by_date.items()
        ],
        report_requests=[*requests, (4, None, "P", FRI, FRI), (5, "i", "P", FRI, FRI)],
    )
    assert result == [
        (1, "I", "P", "2020-01-01", "2024-12-31", 3, 2.0, 1.0),
        (2, "I", "P", FRI, FRI, 1, 2.0, None),
        (3, "I", "P", THU, FRI, 0, None, None),
        (4, None, "P", FRI, FRI, 0, None, None),
        (5, "i", "P", FRI, FRI, 0, None, None),
    ]


def test_blocking_tickers_count_only_partly_priced_trading_days(run):
    ticks = make_ticks(
        ("X", 1, FRI), ("Y", None, FRI), ("X", 1, MON), ("X", 1, TUE), ("Y", 1, TUE)
    )
    holdings = [
        ("I", "P", "X", 1),
        ("I", "P", "Y", 1),
        ("I", "Q", "Z", 0),
        ("J", "P", "X", 1),
        ("J", "P", "Y", 1),
    ]
    result = run(
        "blocking_tickers", ticks=ticks, holdings=[*holdings, ("K", "P", "Z", 1)]
    )
    assert result == [("Y", 2, 1, 2, FRI, FRI), ("Z", 2, 1, 1, FRI, TUE)]


def test_close_is_forward_filled_for_exactly_seven_days(run):
    ticks = make_ticks(
        ("X", 10, "2024-03-20"), ("Y", 1, SAT), ("Y", 2, WED), ("Y", 3, THU)
    )
    result = run(
        "carried_forward_valuation",
        ticks=ticks,
        holdings=[("I", "P", "X", 2), ("I", "P", "Y", -1)],
    )
    assert result == [("I", "P", TUE, "19.00", 2, 6), ("I", "P", WED, "18.00", 1, 7)]


def test_restatement_updates_next_daily_change_and_ignores_newer_dates(run):
    messages = [
        make_tick_message(seq, "X", *tick)
        for seq, tick in enumerate([(9, TUE), (12, TUE), (10, FRI), (50, THU)])
    ]
    ticks = make_ticks(("X", 10, FRI), ("X", 15, WED))
    result = run(
        "valuation_restatement",
        ticks=ticks,
        tick_messages=messages,
        holdings=[("I", "P", "X", 2)],
    )
    assert result == [
        ("I", "P", TUE, None, "24.00", None, "4.00"),
        ("I", "P", WED, "30.00", "30.00", "10.00", "6.00"),
    ]


def test_rolling_windows_span_20_rows_and_364_days(run):
    nav_by_day = {0: 21, **dict.fromkeys([*range(1, 20), 363, 364], 1)}
    result = run(
        "rolling_nav_statistics",
        nav_history=[("I", "P", day(n), nav, 0, 0) for n, nav in nav_by_day.items()],
    )
    assert [row[3:] for row in result[-4:]] == [
        (None, None, "21.00", "1.00"),
        (2.0, pytest.approx(20**0.5), "21.00", "1.00"),
        (1.0, 0.0, "21.00", "1.00"),
        (1.0, 0.0, "1.00", "1.00"),
    ]


def test_pagerank_of_one_ticker_with_two_holders(run):
    holdings = [
        ("I", "P", "X", 1),
        ("I", "Q", "X", -1),
        ("J", "P", "X", 5),
        ("J", "P", "UNHELD", 0),
    ]
    # Each iteration updates the ticker's score x to 0.05 + 0.85 * (1 - x), starting from 1/3.
    ticker_score = 0.9 / 1.85 + 0.85**20 * (1 / 3 - 0.9 / 1.85)
    assert run("holding_network_rank", holdings=holdings) == [
        *(
            ("investor", name, 1, pytest.approx((1 - ticker_score) / 2))
            for name in "IJ"
        ),
        ("ticker", "X", 2, pytest.approx(ticker_score)),
    ]


def test_anomaly_detection_requires_60_days_of_history(run):
    # Peer changes average 0 and are 0 on the outlier's day, so the outlier of 6 raises the intercept by 6 / 60.
    peer_changes = [0, 0, *[1, -1] * 29]
    changes_by_portfolio = {
        "a": peer_changes,
        "b": peer_changes,
        "c": peer_changes,
        "odd": [6, *peer_changes[1:]],
        "short": [6, None, *peer_changes[2:]],
    }
    history = [
        ("I", name, day(n), 1, 0, change)
        for name, changes in changes_by_portfolio.items()
        for n, change in enumerate(changes)
    ]
    expected = (
        "I",
        "odd",
        day(0),
        "6.00",
        pytest.approx(5.9),
        pytest.approx(5.9 / 0.6**0.5),
    )
    assert run("nav_anomalies", nav_history=history) == [expected]
