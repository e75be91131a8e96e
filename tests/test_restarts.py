"""Tests that streaming results are unaffected by batch boundaries, restarts and failures between writes."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from markbook.schemas import HOLDINGS_SCHEMA
from markbook.sources import tables
from markbook.sources.catalog import read_table, read_tables
from markbook.sources.feeds import FolderFeed, MergedFeeds
from markbook.sources.folders import Folder
from markbook.streaming import monitors, nav, ticks, valuation
from markbook.streaming.job import StreamJob
from markbook.streaming.network import run_pipeline
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted,
    send,
    make_tick_message,
)

# Query name -> (job class, message table, side inputs, table whose write is interrupted).
JOBS = {
    "tick_ingest": (ticks.TickIngest, "tick_messages", [], "quotes"),
    "stream_tick_dedup": (ticks.TickDedup, "tick_messages", [], "prices"),
    "stream_late_ticks": (ticks.LateTicks, "tick_messages", [], "newest"),
    "stream_price_board": (ticks.PriceBoard, "tick_messages", [], "board"),
    "stream_cross_exchange_spreads": (
        ticks.CrossExchangeSpreads,
        "tick_messages",
        [],
        "quotes",
    ),
    "stream_investor_fan_out": (
        ticks.InvestorFanOut,
        "tick_messages",
        ["holdings"],
        None,
    ),
    "stream_feed_rate_windows": (monitors.FeedRates, "tick_messages", [], None),
    "stream_feed_sessions": (monitors.FeedSessions, "tick_messages", [], "slots"),
    "stream_live_statistics": (
        nav.LiveStatistics,
        "valuation_messages",
        ["portfolio_shares"],
        "months",
    ),
    "stream_drawdown_alerts": (nav.DrawdownAlerts, "valuation_messages", [], "peaks"),
}


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)


@contextmanager
def failing(table: str | None):
    """Inject a failure between writing and publishing `table`, or after a batch's last write if `table` is None."""
    publish = Folder.publish
    write_batch = StreamJob._write_named

    def fail_after(func):
        def wrapper(*args):
            func(*args)
            raise RuntimeError("made-up failure")

        return wrapper

    def publish_or_fail(folder, name, write):
        publish(
            folder,
            name,
            fail_after(write) if folder.path.endswith(f"/{table}") else write,
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        if table:
            patch.setattr(Folder, "publish", publish_or_fail)
        else:
            patch.setattr(StreamJob, "_write_named", fail_after(write_batch))
        yield


def run_with_restarts(run, messages_path, feed_path, failing_table):
    """Send the messages in three files, restarting the job for each and injecting a failure during the second."""
    messages = pq.read_table(messages_path).sort_by("seq")
    boundaries = [0, 25, messages.num_rows - 40, messages.num_rows]
    for start, end in zip(boundaries, boundaries[1:]):
        send(feed_path, messages[start:end].sort_by("sent_at"))
        if start == boundaries[1]:
            with failing(failing_table):
                run()
        result = run()
    return result


@pytest.mark.parametrize("name", JOBS)
def test_job_resumes(spark, awkward_tables, everything_crowded, tmp_path, name):
    job_class, message_table, side_inputs, failing_table = JOBS[name]
    feed = FolderFeed(spark, tmp_path / "feed")
    side_input_dfs = read_tables(spark, awkward_tables, *side_inputs)

    def run():
        return job_class(feed, *side_input_dfs, str(tmp_path / "job")).run()

    job = run_with_restarts(
        run,
        f"{awkward_tables}/{message_table}.parquet",
        tmp_path / "feed",
        failing_table,
    )
    assert_matches_sql(job.result(), name, awkward_tables)


def test_multi_feed_valuation_resumes(spark, tmp_path):
    holdings_df = make_df(HOLDINGS_SCHEMA, [("I", "P", "X", 1), ("I", "P", "Y", 2)])
    feeds = MergedFeeds(
        spark,
        {
            name: FolderFeed(spark, tmp_path / name).create()
            for name in ("east", "west")
        },
    )
    job = valuation.MultiFeedValuation(feeds, holdings_df, str(tmp_path / "job"))
    send(tmp_path / "east", [make_tick_message(1, "X", 10, "2024-10-01")])
    for price, failing_table in enumerate(["values", "offers"], 1):
        send(tmp_path / "west", [make_tick_message(price, "Y", price, "2024-10-01")])
        with failing(failing_table):
            job.run()
        assert collect_sorted(job.run().result(), "total_value") == [
            (f"{10 + 2 * price}.00",)
        ]


def test_full_pipeline_resumes(spark, awkward_tables, tmp_path):
    side_input_dfs = read_tables(
        spark, awkward_tables, "holdings", "portfolio_shares", "investor_portfolios"
    )

    def run():
        return run_pipeline(
            FolderFeed(spark, tmp_path / "feed"),
            *side_input_dfs,
            str(tmp_path / "network"),
        )

    summary_df = run_with_restarts(
        run,
        f"{awkward_tables}/tick_messages.parquet",
        tmp_path / "feed",
        "valuation_feed",
    )
    assert_matches_sql(summary_df, "feed_to_reports_end_to_end", awkward_tables)
    assert (
        len(list((tmp_path / "network/reports").rglob("*stats.txt")))
        == summary_df.count()
    )


def make_interleaved_feed(spark, messages_path, feed_path, files=2) -> FolderFeed:
    """Distribute the messages round-robin across files and return a feed limited to one file per trigger."""
    messages = pq.read_table(messages_path).sort_by("seq")
    for offset in range(files):
        send(feed_path, messages[offset::files])
    return FolderFeed(spark, feed_path, {"maxFilesPerTrigger": "1"})


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, (job_class, *_) in JOBS.items()
        if getattr(job_class, "needs_order", False)
    ],
)
def test_files_with_overlapping_seq_ranges_are_processed_in_order_across_a_failure(
    spark, awkward_tables, tmp_path, name
):
    job_class, message_table, *_ = JOBS[name]
    feed = make_interleaved_feed(
        spark, f"{awkward_tables}/{message_table}.parquet", tmp_path / "feed", files=4
    )
    batch_sizes = []

    class FailingOnce(job_class):
        def process(self, batch):
            super().process(batch)
            batch_sizes.append(batch.size)
            if len(batch_sizes) == 2:
                raise RuntimeError("made-up failure")

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        FailingOnce(feed, str(tmp_path / "job")).run()
    job = FailingOnce(FolderFeed(spark, tmp_path / "feed"), str(tmp_path / "job")).run()
    assert [size / batch_sizes[0] for size in batch_sizes] == [1, 1, 1, 2]
    assert_matches_sql(job.result(), name, awkward_tables)


def test_valuation_from_files_with_overlapping_seq_ranges(
    spark, sample_tables, tmp_path
):
    feed = make_interleaved_feed(
        spark, f"{sample_tables}/tick_messages.parquet", tmp_path / "feed"
    )
    holdings_df, *side_input_dfs = read_tables(
        spark, sample_tables, "holdings", "portfolio_shares", "investor_portfolios"
    )
    assert_matches_sql(
        run_pipeline(feed, holdings_df, *side_input_dfs, str(tmp_path)),
        "feed_to_reports_end_to_end",
        sample_tables,
    )
    output_feed = FolderFeed(spark, tmp_path / "valuation_feed")
    job = valuation.LiveValuation(
        feed, holdings_df, output_feed, str(tmp_path / "valuation")
    )
    assert len(output_feed.table.folder.names()) == 2
    assert_matches_sql(job.result(), "stream_portfolio_valuation", sample_tables)
    assert_matches_sql(job.open_dates(), "stream_open_dates", sample_tables)
    assert_matches_sql(
        job.differences_from_batch(), "stream_batch_reconciliation", sample_tables
    )
