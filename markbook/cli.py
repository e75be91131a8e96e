"""Portfolio valuation, NAV bookkeeping and reports on Spark.

Input tables are Parquet files or folders. A FEED is a folder or kafka://servers/topic; independent
producers share a folder by publishing to FOLDER?producer=NAME. A NAV table is a folder that these commands
maintain, or jdbc:TABLE in the database configured by spark.markbook.jdbc.url.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from markbook.functions.calendar import HOLIDAYS, REPORT_PERIOD, Holidays, Period
from markbook.jobs import feeds as feed_jobs
from markbook.jobs import nav as nav_jobs
from markbook.jobs.nav import NavStore
from markbook.jobs.registry import Registry
from markbook.jobs.reports import write_reports
from markbook.plans.index import discover_queries
from markbook.schemas import INPUT_TABLE_SCHEMAS
from markbook.session import build_session
from markbook.sources.catalog import read_input
from markbook.sources.database import NavDatabase, get_jdbc_options
from markbook.sources.feeds import (
    Feed,
    FolderFeed,
    KafkaFeed,
    MergedFeeds,
    SharedFeed,
    is_shared_feed,
)
from markbook.streaming import monitors, nav, ticks, valuation
from markbook.streaming.handover import BackfillToLivePipeline
from markbook.streaming.network import run_pipeline

# Streaming jobs that store their result in their own state folder, with the side inputs each requires.
STREAMING_JOBS = {
    "ingest": (ticks.TickIngest, []),
    "dedup": (ticks.TickDedup, []),
    "late-ticks": (ticks.LateTicks, []),
    "price-board": (ticks.PriceBoard, []),
    "spreads": (ticks.CrossExchangeSpreads, []),
    "fan-out": (ticks.InvestorFanOut, ["holdings"]),
    "open-dates": (valuation.OpenDates, ["holdings"]),
    "rates": (monitors.FeedRates, []),
    "sessions": (monitors.FeedSessions, []),
    "statistics": (nav.LiveStatistics, ["portfolio_shares"]),
    "drawdowns": (nav.DrawdownAlerts, []),
}


class Commands:
    """CLI commands, one per method. Method parameters become the command's options, as defined in `OPTIONS`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def publish_ticks(
        self,
        ticks: DataFrame,
        destination: Feed,
        holidays: Holidays = HOLIDAYS,
        batch: str | None = None,
    ):
        """Publish a table's trading-day quotes to the tick feed."""
        feed_jobs.publish_ticks(ticks, destination, holidays, batch)

    def publish_valuations(
        self,
        ticks: DataFrame,
        holdings: DataFrame,
        destination: Feed,
        batch: str | None = None,
    ):
        """Value all portfolios from a table of quotes and publish the valuations."""
        feed_jobs.publish_valuations(ticks, holdings, destination, batch)

    def value(
        self,
        source: Feed,
        holdings: DataFrame,
        destination: Feed,
        state: str,
        every: str | None = None,
    ):
        """Consume the tick feed and publish valuations as dates become fully priced."""
        valuation.LiveValuation(source, holdings, destination, state).run(every)

    def value_feeds(
        self,
        feeds: list[str],
        holdings: DataFrame,
        state: str,
        destination: Feed | None = None,
        every: str | None = None,
    ):
        """Consume multiple tick feeds, maintain a table of valuations, and optionally publish them."""
        source = MergedFeeds(
            self.spark, {address: open_feed(self.spark, address) for address in feeds}
        )
        return (
            valuation.MultiFeedValuation(source, holdings, state, destination)
            .run(every)
            .result()
        )

    def go_live(
        self,
        ticks: DataFrame,
        source: Feed,
        holdings: DataFrame,
        portfolio_shares: DataFrame,
        nav_table: NavStore,
        state: str,
        holidays: Holidays = HOLIDAYS,
        every: str | None = None,
    ):
        """Backfill the NAV table from a table of quotes once, then update it from the tick feed."""
        BackfillToLivePipeline(
            ticks, source, holdings, portfolio_shares, nav_table, state, holidays
        ).run(every)

    def load_nav(
        self,
        source: Feed,
        portfolio_shares: DataFrame,
        nav_table: NavStore,
        state: str,
        every: str | None = None,
    ):
        """Consume the valuation feed and upsert into the NAV table."""
        nav.NavLoader(source, portfolio_shares, nav_table, state).run(every)

    def load_backlog(
        self,
        source: Feed,
        portfolio_shares: DataFrame,
        nav_table: NavStore,
        quarantine: str,
    ):
        """Merge all messages of a valuation feed into the NAV table in one batch."""
        return nav_jobs.load_backlog(
            source.read(), portfolio_shares, nav_table, quarantine, source.name
        )

    def import_nav(self, nav_history: DataFrame, nav_table: NavStore):
        """Initialize the NAV table from an existing history."""
        nav_table.start_from(nav_history)

    def backfill(
        self,
        ticks: DataFrame,
        holdings: DataFrame,
        portfolio_shares: DataFrame,
        nav_table: NavStore,
        quarantine: str,
        holidays: Holidays = HOLIDAYS,
    ):
        """Rebuild the NAV table from a table of quotes."""
        nav_jobs.backfill(
            ticks, holdings, portfolio_shares, nav_table, quarantine, holidays
        )

    def load_registry(self, registry_updates: DataFrame, registry: str):
        """Upsert investors, portfolios and ownership."""
        tables = Registry(self.spark, registry)
        tables.load(registry_updates)
        return tables.records()

    def report(
        self,
        nav_table: NavStore,
        investor_portfolios: DataFrame,
        reports: str,
        period: Period = REPORT_PERIOD,
    ):
        """Write a text report for each listed portfolio."""
        return write_reports(
            nav_table.history(), investor_portfolios, reports, period
        ).drop("report")

    def network(
        self,
        source: Feed,
        holdings: DataFrame,
        portfolio_shares: DataFrame,
        investor_portfolios: DataFrame,
        state: str,
        period: Period = REPORT_PERIOD,
    ):
        """Catch up with the tick feed, load the valuations and write the reports."""
        return run_pipeline(
            source, holdings, portfolio_shares, investor_portfolios, state, period
        )

    def watch(
        self,
        job: str,
        source: Feed,
        state: str,
        holdings: DataFrame | None = None,
        portfolio_shares: DataFrame | None = None,
        every: str | None = None,
    ):
        """Run one of the streaming jobs that clean or monitor a feed."""
        job_class, required_inputs = STREAMING_JOBS[job]
        side_inputs = {"holdings": holdings, "portfolio_shares": portfolio_shares}
        if missing := [
            _flag(name) for name in required_inputs if side_inputs[name] is None
        ]:
            raise SystemExit(f"{job} needs {', '.join(missing)}")
        return (
            job_class(source, *(side_inputs[name] for name in required_inputs), state)
            .run(every)
            .result()
        )

    def query(self, name: str, tables: str):
        """Run a predefined query on a folder of input tables."""
        return discover_queries()[name](self.spark, tables)


def open_feed(spark: SparkSession, address: str) -> Feed:
    """Open a folder or `kafka://servers/topic` feed, with any source options appended as `?name=value&...`."""
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    if location.startswith("kafka://"):
        use_offset_as_seq = options.pop("seq", None) == "offset"
        return KafkaFeed(
            spark,
            *location.removeprefix("kafka://").split("/", 1),
            options,
            use_offset_as_seq,
        )
    if "producer" in options or is_shared_feed(spark, location):
        return SharedFeed(spark, location, options.pop("producer", None), options)
    return FolderFeed(spark, location, options)


def open_nav_table(spark: SparkSession, address: str) -> NavStore:
    if address.startswith("jdbc:"):
        return NavDatabase(
            spark, get_jdbc_options(spark), address.removeprefix("jdbc:")
        )
    return nav_jobs.NavTable(spark, address)


def parse_holidays(text: str) -> Holidays:
    days = (date.fromisoformat(f"2000-{day}") for day in text.split(",") if day)
    return [(day.month, day.day) for day in days]


def parse_period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("..")))


OPTIONS = {
    **{
        name: {"metavar": "TABLE", "help": schema}
        for name, schema in INPUT_TABLE_SCHEMAS.items()
    },
    "source": {"metavar": "FEED", "help": "the feed to read"},
    "destination": {"metavar": "FEED", "help": "the feed to publish to"},
    "feeds": {"metavar": "FEED", "nargs": "+", "help": "the feeds to read"},
    "nav_table": {"metavar": "NAV", "help": "the NAV table"},
    "state": {
        "metavar": "FOLDER",
        "help": "where the job keeps its tables, and from where it resumes",
    },
    "batch": {
        "metavar": "NAME",
        "help": "names what is sent, so that it is sent once; by default its content does",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": 'keep running, for example every "10 seconds"',
    },
    "quarantine": {"metavar": "FOLDER", "help": "the table for rejected rows"},
    "registry": {
        "metavar": "FOLDER",
        "help": "where the three registry tables are kept",
    },
    "reports": {"metavar": "FOLDER", "help": "where the report files go"},
    "holidays": {
        "metavar": "MM-DD,...",
        "type": parse_holidays,
        "help": "the yearly closing days",
    },
    "period": {
        "metavar": "FIRST..LAST",
        "type": parse_period,
        "help": "the dates of the reports' fourth section",
    },
    "job": {"choices": STREAMING_JOBS},
    "name": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "see the command `list`",
    },
    "tables": {"metavar": "FOLDER", "help": "holds each input table as <name>.parquet"},
}
OPENERS: dict[str, Callable] = {
    "source": open_feed,
    "destination": open_feed,
    "nav_table": open_nav_table,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="markbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the ready-made queries.")
    for name, method in inspect.getmembers(Commands, inspect.isfunction):
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        for param in list(inspect.signature(method).parameters.values())[1:]:
            required = param.default is param.empty
            subparser.add_argument(
                _flag(param.name), required=required, **OPTIONS[param.name]
            )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result here, instead of showing it",
        )
        subparser.add_argument(
            "--conf",
            metavar="NAME=VALUE",
            action="append",
            default=[],
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    spark = build_session(
        dict(setting.split("=", 1) for setting in options.pop("conf"))
    )
    output = options.pop("output")
    kwargs = {
        name: _resolve_option(spark, name, value)
        for name, value in options.items()
        if value is not None
    }
    result = getattr(Commands(spark), command.replace("-", "_"))(**kwargs)
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show()


def _resolve_option(spark: SparkSession, option: str, value):
    if option in INPUT_TABLE_SCHEMAS:
        return read_input(spark, value, option)
    return OPENERS[option](spark, value) if option in OPENERS else value


def _flag(option: str) -> str:
    return "--" + option.replace("_", "-")
