"""End-to-end pipeline: tick feed, valuation feed, NAV table, reports."""

from pyspark.sql import DataFrame

from markbook.functions.calendar import REPORT_PERIOD, Period
from markbook.jobs.nav import NavTable
from markbook.jobs.reports import write_reports
from markbook.operators.statistics import of_portfolios, summarise
from markbook.sources.feeds import FolderFeed, Source
from markbook.streaming.nav import NavLoader
from markbook.streaming.valuation import LiveValuation


def run_pipeline(
    ticks: Source,
    holdings: DataFrame,
    shares: DataFrame,
    portfolios: DataFrame,
    folder: str,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Process all available ticks, refresh the reports for `portfolios`, and return their statistics.

    All state and output is stored in `folder`. Later runs, including restarts after a failure, process only new data.
    """
    valuation_feed = FolderFeed(ticks.spark, f"{folder}/valuation_feed").create()
    nav = NavTable(ticks.spark, f"{folder}/nav")
    LiveValuation(ticks, holdings, valuation_feed, f"{folder}/valuation").run()
    NavLoader(valuation_feed, shares, nav, f"{folder}/loader").run()
    history = nav.history()
    write_reports(history, portfolios, f"{folder}/reports", period)
    return of_portfolios(summarise(history, period), portfolios)
