"""Tests for batch job outputs and idempotency."""

import json
from datetime import date

from markbook.jobs import feeds
from markbook.jobs.registry import Registry
from markbook.operators import messages, prices
from markbook.plans import sql
from markbook.plans.quotes import exchange_feed_publish
from markbook.schemas import REGISTRY_UPDATES_SCHEMA, TICKS_SCHEMA
from markbook.sources.catalog import read_table, read_tables
from markbook.sources.feeds import FolderFeed
from markbook.streaming.nav import DrawdownAlerts
from tests.support import assert_same_rows, connect_duckdb, make_df, collect_sorted


def test_publishes_distinct_trading_day_quotes(spark, awkward_tables):
    published_df = exchange_feed_publish(spark, awkward_tables)
    reference_sql = sql.prepend_shared_ctes(
        "-- uses: calendar, published_quotes\nfrom published_quotes"
    )
    assert_same_rows(
        published_df.drop("payload").toArrow(),
        connect_duckdb(awkward_tables).sql(reference_sql).to_arrow_table(),
    )
    for _, payload, ticker, price, day, exchange in collect_sorted(published_df):
        assert json.loads(payload) == {
            "TICK": ticker,
            "PRICE": float(price),
            "DATE": day,
            "EXCHANGE": exchange,
        }


def test_publish_ticks_is_idempotent_on_shared_feed(spark, tmp_path):
    feed = FolderFeed(spark, tmp_path)
    for seq, exchange in [(1, "EXA"), (2, "EXB"), (1, "EXA")]:
        feeds.publish_ticks(
            make_df(TICKS_SCHEMA, [(seq, "X", 1, "2024-01-02", exchange)]), feed
        )
    assert collect_sorted(feed.read(), "seq") == [(1,), (2,)]


def test_published_valuations_match_returned_rows(spark, awkward_tables, tmp_path):
    ticks_df, holdings_df = read_tables(spark, awkward_tables, "ticks", "holdings")
    returned_df = feeds.publish_valuations(
        ticks_df, holdings_df, FolderFeed(spark, tmp_path)
    )
    published_df = messages.filter_accepted(
        messages.decode_valuations(spark.read.parquet(str(tmp_path)))
    )
    assert collect_sorted(published_df, *returned_df.columns) == collect_sorted(
        returned_df
    )
    assert published_df.filter("key != investor_id || '_' || portfolio_id").isEmpty()


def test_published_valuations_are_sequenced_by_date(spark, sample_tables, tmp_path):
    ticks_df, holdings_df = read_tables(spark, sample_tables, "ticks", "holdings")
    feed = FolderFeed(spark, tmp_path / "feed")
    for _ in range(2):
        row_count = feeds.publish_valuations(ticks_df, holdings_df, feed).count()
    seqs, days = zip(
        *collect_sorted(
            messages.decode_trusted(feed.read(), messages.VALUATION_FIELDS),
            "seq",
            "as_of",
        )
    )
    assert len(set(seqs)) == len(seqs) == row_count and list(days) == sorted(days)
    assert DrawdownAlerts(feed, str(tmp_path / "alerts")).run().result().count() == 395
    next_batch_df = feeds.publish_valuations(
        ticks_df, holdings_df.filter("quantity % 2 = 0"), feed
    )
    assert feed.read().filter(f"seq > {max(seqs)}").count() == next_batch_df.count()


def test_registry_load_validates_updates_and_is_idempotent(spark, tmp_path):
    updates = [
        (1, "ownership", "I", "P", None, None, None),
        (2, "investor", "I", None, "Old name", "Oslo", None),
        (3, "investor", "I", "ignored", "New name", "", None),
        (4, "investor", "I", None, "No city", None, None),
        (5, "portfolio", None, "P", "Fund", None, False),
        (6, "portfolio", None, "x" * 11, "Fund", None, True),
        (7, "ownership", "I", "Q", None, None, None),
        (8, "Investor", "J", None, "Name", "Oslo", None),
    ]
    registry = Registry(spark, tmp_path)
    for _ in range(2):
        registry.load(make_df(REGISTRY_UPDATES_SCHEMA, updates))
        assert collect_sorted(registry.records()) == [
            ("investor", "I", None, "New name", "", None),
            ("ownership", "I", "P", None, None, None),
            ("portfolio", None, "P", "Fund", None, False),
        ]
        reasons = collect_sorted(registry.quarantine.read(), "seq", "reason")
        assert reasons == [
            (4, "null_value"),
            (6, "too_long"),
            (7, "unknown_portfolio"),
            (8, "unknown_entity"),
        ]
