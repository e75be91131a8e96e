"""Tests for streaming jobs on small inputs with hand-computed results."""

import json

import pytest
from markbook.schemas import HOLDINGS_SCHEMA, PORTFOLIO_SHARES_SCHEMA
from markbook.sources.database import NavDatabase, open_embedded_database
from markbook.sources.feeds import FolderFeed, MergedFeeds
from markbook.streaming.monitors import FeedSessions
from markbook.streaming.nav import DrawdownAlerts, NavLoader
from markbook.streaming.ticks import CrossExchangeSpreads, TickDedup, TickIngest
from markbook.streaming.valuation import LiveValuation, MultiFeedValuation
from tests.support import (
    make_df,
    collect_sorted,
    send,
    make_tick_message,
    make_valuation_message,
)

D1 = "2024-10-01"
D2 = "2024-10-02"
D3 = "2024-10-03"


@pytest.fixture
def feed(spark, tmp_path):
    return FolderFeed(spark, tmp_path / "feed").create()


@pytest.fixture
def one_of_each():
    return make_df(HOLDINGS_SCHEMA, [("I", "P", "X", 1), ("I", "P", "Y", 1)])


def test_valuations_are_emitted_in_date_completion_order(
    spark, feed, one_of_each, tmp_path
):
    arrivals = [
        ("X", 10, D1),
        ("X", 11, D1),
        ("Y", 9, D1),
        ("X", 15, D1),
        ("X", 12, D2),
        ("X", 20, D3),
    ]
    arrivals += [("Y", 10, D3), ("Y", 12, D2), ("Y", 10, D1)]
    send(
        tmp_path / "feed",
        [make_tick_message(seq, *tick) for seq, tick in enumerate(arrivals, 1)],
    )
    job = LiveValuation(
        feed, one_of_each, FolderFeed(spark, tmp_path / "out"), str(tmp_path / "job")
    ).run()

    assert collect_sorted(
        job.result(), "seq", "as_of", "total_value", "daily_change", "daily_change_pct"
    ) == [
        (3, D1, "20.00", "0.00", "0.00"),
        (7, D3, "30.00", "10.00", "50.00"),
        (8, D2, "24.00", "-6.00", "-20.00"),
        (9, D1, "25.00", "1.00", "4.17"),
    ]
    ((key, payload),) = collect_sorted(
        spark.read.parquet(str(tmp_path / "out")).filter("seq = 9"), "key", "payload"
    )
    assert key == "I_P"
    assert json.loads(payload) == json.loads(
        make_valuation_message(9, "I", "P", D1, 25, 1, 4.17)[1]
    )


def test_order_sensitive_job_quarantines_replayed_messages(feed, tmp_path):
    job = TickDedup(feed, str(tmp_path / "job"))
    send(
        tmp_path / "feed",
        [make_tick_message(seq, "X", price, D1) for seq, price in enumerate([1, 1, 2])],
    )
    job.run()
    send(
        tmp_path / "feed",
        [
            make_tick_message(0, "X", 1, D1),
            make_tick_message(3, "X", 2, D1),
            make_tick_message(4, "X", 1, D1),
        ],
    )
    job.run()
    assert collect_sorted(job.result(), "seq") == [(0,), (2,), (4,)]
    assert collect_sorted(job.quarantine.read(), "seq", "reason") == [(0, "replay")]


def test_new_out_of_order_messages_are_processed_in_arrival_order(feed, tmp_path):
    job = TickDedup(feed, str(tmp_path / "job"))
    for batch in (
        [(10, 1), (900, "broken")],
        [(5, 2), (10, 3), (2000, 4)],
        [(5, 2), (7, 4), (7, 4), (8, 5)],
    ):
        send(
            tmp_path / "feed",
            [make_tick_message(seq, "X", price, D1) for seq, price in batch],
        )
        job.run()
    assert collect_sorted(job.result().selectExpr("seq", "int(price)")) == [
        (10, 1),
        (901, 2),
        (902, 3),
        (2000, 4),
        (2002, 5),
    ]
    assert collect_sorted(job.quarantine.read(), "seq", "reason") == [
        (5, "replay"),
        (900, "bad_number"),
    ]


def test_small_batch_runs_few_spark_jobs_and_updates_only_affected_portfolios(
    spark, feed, tmp_path
):
    rows = [
        ("I", "P", "X", 1),
        ("I", "P", "Y", 1),
        *((f"other{n}", "P", "Z", 1) for n in range(3000)),
    ]
    make_df(HOLDINGS_SCHEMA, rows).write.parquet(str(tmp_path / "holdings"))
    holdings_df = spark.read.parquet(str(tmp_path / "holdings"))
    job = LiveValuation(
        feed, holdings_df, FolderFeed(spark, tmp_path / "out"), str(tmp_path / "job")
    )
    send(
        tmp_path / "feed",
        [make_tick_message(seq, ticker, 1, D1) for seq, ticker in enumerate("XYZ")],
    )
    job.run()
    send(
        tmp_path / "feed",
        [make_tick_message(seq, ticker, 2, D2) for seq, ticker in enumerate("XY", 10)],
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    job.run()
    assert scheduler.numTotalJobs() - initial_job_count <= 25
    assert (
        spark.read.parquet(str(max((tmp_path / "job/last_values").iterdir()))).count()
        == 1
    )


def test_spreads_fetch_only_joinable_stored_quotes(feed, tmp_path, monkeypatch):
    job = CrossExchangeSpreads(feed, str(tmp_path / "job"))
    fetched = []
    original_fetch = CrossExchangeSpreads.stored_partners

    def fetch_spy(*args):
        fetched.append(collect_sorted(original_fetch(*args), "seq"))
        return original_fetch(*args)

    monkeypatch.setattr(CrossExchangeSpreads, "stored_partners", fetch_spy)
    for batch in (
        [(1, "X", "EXA", 0), (2, "X", "EXA", 95), (3, "Y", "EXA", 99)],
        [(4, "X", "EXB", 101)],
    ):
        send(
            tmp_path / "feed",
            [
                make_tick_message(seq, ticker, seq, D1, *metadata)
                for seq, ticker, *metadata in batch
            ],
        )
        job.run()
    assert fetched == [[], [(2,)]] and collect_sorted(
        job.result(), "seq_a", "seq_b", "spread"
    ) == [(2, 4, "2.00")]


def test_nav_loader_writes_to_database(spark, feed, tmp_path):
    store = NavDatabase(
        spark, open_embedded_database(spark, str(tmp_path / "derby")), connections=2
    )
    job = NavLoader(
        feed,
        make_df(PORTFOLIO_SHARES_SCHEMA, [("I", "P", 2)]),
        store,
        str(tmp_path / "job"),
    )
    for seq, value in enumerate([10, 12]):
        send(tmp_path / "feed", [make_valuation_message(seq, "I", "P", D1, value)])
        assert collect_sorted(job.run().result(), "as_of", "nav_per_share") == [
            (D1, f"{value / 2:.2f}")
        ]


def test_one_alert_per_peak(feed, tmp_path):
    job = DrawdownAlerts(feed, str(tmp_path / "job"))
    values = [
        (D2, 100),
        (D1, 10),
        (D2, 95.01),
        (D2, 95),
        (D2, 100),
        (D2, 90),
        (D3, 101),
        (D3, 90),
    ]
    messages = [
        make_valuation_message(seq, "I", "P", *value)
        for seq, value in enumerate(values)
    ]
    for batch in (messages[:4], messages[4:]):
        send(tmp_path / "feed", batch)
        job.run()
    assert collect_sorted(job.result(), "seq", "peak_value") == [
        (3, "100.00"),
        (7, "101.00"),
    ]


def test_late_message_merges_two_sessions(feed, tmp_path):
    job = FeedSessions(feed, str(tmp_path / "job"))
    send(
        tmp_path / "feed",
        [
            make_tick_message(1, "X", 1, D1, minute=0),
            make_tick_message(2, "X", 1, D1, minute=60),
        ],
    )
    assert collect_sorted(job.run().result(), "message_count") == [(1,), (1,)]
    send(tmp_path / "feed", [make_tick_message(3, "X", 1, D1, minute=30)])
    assert collect_sorted(job.run().result(), "message_count") == [(3,)]


def test_running_job_processes_new_messages(feed, tmp_path):
    job = TickIngest(feed, str(tmp_path / "job"))
    query = job.start(every="100 milliseconds")
    try:
        for seq in (1, 2):
            feed.publish(
                make_df(
                    "seq bigint, payload string, key string",
                    [(*make_tick_message(seq, "X", 1, D1)[:2], "X")],
                )
            )
            query.processAllAvailable()
            assert job.result().count() == seq
    finally:
        query.stop()


@pytest.mark.parametrize("order", [("east", "west"), ("west", "east")])
def test_multi_feed_valuation_is_independent_of_feed_order(
    spark, one_of_each, tmp_path, order
):
    messages = {
        "east": [
            make_tick_message(1, "X", 10, D1, minute=9),
            make_tick_message(2, "X", 11, D1, minute=1),
            make_tick_message(3, "Y", 50, D2, minute=8),
            make_tick_message(4, "X", 10, D2, minute=2),
        ],
        "west": [
            make_tick_message(1, "Y", 9, D1, minute=0),
            make_tick_message(900, "Y", 20, D2, minute=7),
        ],
    }
    feeds = MergedFeeds(
        spark, {name: FolderFeed(spark, tmp_path / name).create() for name in order}
    )
    job = MultiFeedValuation(feeds, one_of_each, str(tmp_path / "job"))
    for name in order:
        send(tmp_path / name, messages[name])
        job.run()
    values = collect_sorted(job.result(), "as_of", "total_value", "daily_change")
    assert values == [(D1, "20.00", "0.00"), (D2, "60.00", "40.00")]
