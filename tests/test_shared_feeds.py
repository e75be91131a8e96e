"""Tests that a feed shared by independent producers delivers messages exactly once, in arrival order."""

from functools import partial

import pytest

from markbook.jobs.concurrency import run_concurrently
from markbook.jobs.feeds import publish_ticks
from markbook.plans.live import multi_producer_feed
from markbook.schemas import EXCHANGE_FEEDS, MESSAGES_SCHEMA
from markbook.sources.catalog import read_table
from markbook.sources.feeds import SharedFeed
from markbook.sources.folders import Folder
from markbook.streaming.nav import NavLoader
from markbook.streaming.producers import FeedRecorder
from markbook.streaming.valuation import LiveValuation
from tests.support import BASE_TIMESTAMP, make_df, collect_sorted

D1, D2 = "2024-10-01", "2024-10-02"


def deliver(spark, path, producer, *numbers):
    SharedFeed(spark, path, producer).publish(
        make_df(MESSAGES_SCHEMA, [(seq, None, BASE_TIMESTAMP) for seq in numbers])
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_messages_are_delivered_exactly_once_in_producer_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = multi_producer_feed(spark, data_dir)
    received = collect_sorted(
        result_df, "arrival_seq", "producer", "producer_seq", "payload", "sent_at"
    )
    assert len({row[0] for row in received} - {None}) == len(received)
    for name in EXCHANGE_FEEDS:
        assert [row[2:] for row in received if row[1] == name] == collect_sorted(
            read_table(spark, data_dir, name)
        )
    assert sum(a[1] != b[1] for a, b in zip(received, received[1:])) > len(
        {row[1] for row in received}
    )


def test_retries_are_idempotent_and_consumers_see_the_same_order(spark, tmp_path):
    feed = SharedFeed(spark, tmp_path / "feed")
    early_consumer, late_consumer = (
        FeedRecorder(feed, str(tmp_path / name)) for name in ("early", "late")
    )
    for delivery in [
        ("a_1", 7, 5),
        ("b/..", 5),
        ("a_1", 5, 7),
        ("a_1", 7, 8, 8),
        ("c", -3),
    ]:
        deliver(spark, tmp_path / "feed", *delivery)
        early_consumer.run()
    received = [
        row[1:]
        for row in collect_sorted(
            early_consumer.result(), "arrival_seq", "producer", "producer_seq"
        )
    ]
    assert received == [("a_1", 5), ("a_1", 7), ("b/..", 5), ("a_1", 8), ("c", -3)]
    assert collect_sorted(late_consumer.run().result()) == collect_sorted(
        early_consumer.result()
    )


def test_conflicting_producers_get_unique_sequence_numbers(
    spark, tmp_path, monkeypatch
):
    original_names = Folder.names
    original_has = Folder.has
    # Simulate a stale listing: each producer sees an empty feed and only detects the conflict on rename.
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder,
            "names",
            lambda folder, inside="": original_names(folder, inside) if inside else [],
        )
        patch.setattr(
            Folder,
            "has",
            lambda folder, name: not name.isdigit() and original_has(folder, name),
        )
        run_concurrently(
            spark, *(partial(deliver, spark, tmp_path, name, 1, 2) for name in "abcd")
        )
    feed = SharedFeed(spark, tmp_path)
    assert collect_sorted(feed.read(), "producer", "producer_seq") == [
        (name, seq) for name in "abcd" for seq in (1, 2)
    ]
    assert (
        len(feed.folder.names()) == 4
        and len(set(collect_sorted(feed.read(), "seq"))) == 8
    )
