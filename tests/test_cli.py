"""End-to-end CLI tests, from a quotes table to a report file."""

import pytest

from markbook.cli import main, open_feed, open_nav_table
from tests.support import collect_sorted, write_table


@pytest.fixture
def run(tmp_path):
    def run_command(command: str) -> None:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])

    days = ["2024-01-02", "2024-01-03", "2024-01-04"]
    write_table(
        tmp_path,
        "ticks",
        [(seq, "X", 10 + seq, day, "EXA") for seq, day in enumerate(days)],
    )
    write_table(tmp_path, "holdings", [("I", "P", "X", 4)])
    write_table(tmp_path, "portfolio_shares", [("I", "P", 2)])
    write_table(tmp_path, "investor_portfolios", [("I", "P")])
    return run_command


def test_pipeline_generates_report_from_quotes(run, tmp_path):
    run("publish-ticks --ticks @ticks.parquet --destination @ticks --holidays 01-03")
    run(
        "value --source @ticks?maxFilesPerTrigger=100 --holdings @holdings.parquet --destination @values --state @a"
    )
    run(
        "load-nav --source @values --portfolio-shares @portfolio_shares.parquet --nav-table @nav --state @b"
    )
    portfolios_option = "--investor-portfolios @investor_portfolios.parquet"
    run(
        f"report --nav-table @nav {portfolios_option} --reports @out --period 2024-01-04..2024-12-31"
    )
    report = (tmp_path / "out/I_P_stats.txt").read_text()
    assert "Max Daily Change %: 20.00%" in report
    assert "(2024-2024) Statistics:\n   Average NAV per Share: 24.00" in report


def test_batch_commands_write_queryable_tables(spark, run, tmp_path):
    updates = [
        (1, "investor", "I", None, "Name", "Oslo", None),
        (2, "portfolio", None, "P", "Fund", None, True),
    ]
    write_table(
        tmp_path,
        "registry_updates",
        [*updates, (3, "ownership", "I", "P", None, None, None)],
    )
    write_table(
        tmp_path,
        "nav_history",
        [("I", "P", "2023-12-29", 14, 0, 0), ("I", "P", "2024-01-02", 1, 0, 0)],
    )
    nav_option = "--nav-table @db/nav_history.parquet"
    run("load-registry --registry-updates @registry_updates.parquet --registry @db")
    run(f"import-nav --nav-history @nav_history.parquet {nav_option}")
    run(
        "publish-valuations --ticks @ticks.parquet --holdings @holdings.parquet --destination @values"
    )
    run(
        f"load-backlog --source @values --portfolio-shares @portfolio_shares.parquet {nav_option} --quarantine @bad"
    )
    run(
        f"report {nav_option} --investor-portfolios @db/investor_portfolios --reports @out"
    )
    run("query --name nav_mean_stddev --tables @db --output @levels")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "levels")), "nav_days", "mean_nav"
    ) == [(4, 20.0)]
    assert (
        "Average NAV per Share: 20.00" in (tmp_path / "out/I_P_stats.txt").read_text()
    )


def test_watch_runs_job_and_validates_required_options(spark, run, tmp_path):
    run("publish-ticks --ticks @ticks.parquet --destination @ticks")
    run("watch --job price-board --source @ticks --state @board --output @result")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "result")), "price", "change_pct"
    ) == [("12.00", "9.09")]
    with pytest.raises(SystemExit, match="--holdings"):
        run("watch --job fan-out --source @ticks --state @other")


def test_go_live_with_multi_producer_feed(spark, run, tmp_path):
    (tmp_path / "live").mkdir()
    for exchange, seq, price in [("EXA", 7, 20), ("EXB", 1, 30)]:
        write_table(
            tmp_path / "live", "ticks", [(seq, "X", price, "2024-01-05", exchange)]
        )
        run(
            f"publish-ticks --ticks @live/ticks.parquet --destination @feed?producer={exchange} --batch friday"
        )
    table_options = "--ticks @ticks.parquet --holdings @holdings.parquet --portfolio-shares @portfolio_shares.parquet"
    run(f"go-live {table_options} --source @feed --nav-table @nav --state @job")
    history_df = open_nav_table(spark, str(tmp_path / "nav")).history()
    assert collect_sorted(history_df, "nav_per_share", "daily_change")[2:] == [
        ("24.00", "4.00"),
        ("60.00", "40.00"),
    ]


def test_lists_and_runs_queries(run, capsys):
    run("list")
    assert "closing_prices: The last price" in capsys.readouterr().out
    run("query --name share_count_audit --tables @")
    assert "differs" in capsys.readouterr().out


def test_open_feed_parses_kafka_url(spark):
    feed = open_feed(
        spark,
        "kafka://a.invalid:9092,b.invalid:9092/ticks?maxOffsetsPerTrigger=5&seq=offset",
    )
    assert feed.topic == "ticks" and feed.by_offset
    assert feed.options == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "maxOffsetsPerTrigger": "5",
    }
