"""Shuffle volume tests for live valuation with many investors, tickers and days."""

import json
from datetime import date, timedelta
from random import Random

import pytest
from markbook.plans import live
from markbook.streaming import buffers
from markbook.streaming.nav import NavLoader
from tests.support import (
    assert_matches_sql,
    measured,
    send,
    make_tick_message,
    write_table,
)

INVESTORS, TICKERS, DAYS = 60, 60, 60
POSITION_DAYS = INVESTORS * TICKERS * DAYS


@pytest.fixture
def market(tmp_path, monkeypatch) -> str:
    """Write tables where every investor holds every ticker and a correction to the first quote replaces the last."""
    monkeypatch.setattr(buffers, "SINGLE_TASK_BYTES", 0)
    days = [str(date(2024, 10, 1) + timedelta(n)) for n in range(DAYS)]
    quotes = [
        (f"T{ticker}", 10 + ticker + n, day)
        for n, day in enumerate(days)
        for ticker in range(TICKERS)
    ]
    quotes[-1] = ("T0", 99, days[0])
    write_table(
        tmp_path,
        "tick_messages",
        [make_tick_message(seq, *quote) for seq, quote in enumerate(quotes)],
    )
    positions = [
        (f"I{n}", "P", f"T{ticker}", n + ticker)
        for n in range(INVESTORS)
        for ticker in range(TICKERS)
    ]
    write_table(tmp_path, "holdings", positions)
    return str(tmp_path)


def test_positions_are_not_shuffled_once_per_date(spark, market):
    with measured(autoBroadcastJoinThreshold="-1") as metrics:
        assert_matches_sql(
            live.stream_portfolio_valuation(spark, market),
            "stream_portfolio_valuation",
            market,
        )
    assert metrics.shuffled_rows < POSITION_DAYS / 2


def test_handover_shuffles_fewer_rows_than_position_days(spark, market, tmp_path):
    archived_ticks = [(n, f"T{n}", 5 + n, "2024-09-30", "EXA") for n in range(TICKERS)]
    write_table(tmp_path, "ticks", archived_ticks)
    write_table(tmp_path, "portfolio_shares", [("I0", "P", 0), ("I1", "P", 10)])
    with measured(autoBroadcastJoinThreshold="-1") as metrics:
        assert_matches_sql(
            live.archive_to_live_handover(spark, market),
            "archive_to_live_handover",
            market,
        )
    assert metrics.shuffled_rows < POSITION_DAYS


def test_reconciliation_shuffles_fewer_rows_than_position_days(spark, market):
    with measured(autoBroadcastJoinThreshold="-1") as metrics:
        assert_matches_sql(
            live.stream_batch_reconciliation(spark, market),
            "stream_batch_reconciliation",
            market,
        )
    assert metrics.shuffled_rows < POSITION_DAYS


def test_end_to_end_pipeline_shuffles_fewer_rows_than_position_days(
    spark, market, tmp_path
):
    write_table(tmp_path, "portfolio_shares", [("I0", "P", 10)])
    write_table(tmp_path, "investor_portfolios", [("I0", "P"), ("I1", "P")])
    with measured(autoBroadcastJoinThreshold="-1") as metrics:
        assert_matches_sql(
            live.feed_to_reports_end_to_end(spark, market),
            "feed_to_reports_end_to_end",
            market,
        )
    assert metrics.shuffled_rows < POSITION_DAYS


def test_open_dates_query_avoids_shuffling_a_row_per_position_day(spark, market):
    with measured(autoBroadcastJoinThreshold="-1") as metrics:
        assert_matches_sql(
            live.stream_open_dates(spark, market), "stream_open_dates", market
        )
    assert metrics.shuffled_rows < POSITION_DAYS / 2


def test_sparse_quote_corrections_do_not_reshuffle_entire_feed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buffers, "SINGLE_TASK_BYTES", 0)
    quotes = [
        (f"T{ticker}", 10 + day, f"2024-10-{day:02d}")
        for day in range(1, 31)
        for ticker in range(300)
    ]
    quotes += [
        (ticker, price, "2024-10-01")
        for ticker, price in [("T0", 97), ("T1", 98), ("T0", 99)]
    ]
    write_table(
        tmp_path,
        "tick_messages",
        [make_tick_message(seq, *quote) for seq, quote in enumerate(quotes, -4_000)],
    )
    write_table(tmp_path, "holdings", [("I", "P", "T0", 1), ("I", "Q", "T1", 2)])
    write_table(tmp_path, "portfolio_shares", [("I", "P", 10)])
    write_table(tmp_path, "investor_portfolios", [("I", "P"), ("I", "Q")])
    with measured(autoBroadcastJoinThreshold="-1") as metrics:
        summary_df = live.feed_to_reports_end_to_end(spark, str(tmp_path))
        assert_matches_sql(summary_df, "feed_to_reports_end_to_end", tmp_path)
    # The single input file is repartitioned, aggregated by day, and packed once for completions and once for values.
    assert metrics.shuffled_rows < 5 * len(quotes)
