"""Write each portfolio's statistics report to a text file."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    octet_length,
    regexp_replace,
    when,
)

from markbook.functions.calendar import REPORT_PERIOD, Period
from markbook.functions.labels import portfolio_digest
from markbook.operators.reports import render_reports
from markbook.operators.statistics import analyse
from markbook.schemas import INVESTOR_PORTFOLIOS_SCHEMA, PORTFOLIO_KEY
from markbook.sources.scratch import checkpoint_with_flags
from markbook.sources.tables import KeyedTable
from markbook.sources.text_files import write_text_files


def write_reports(
    nav: DataFrame,
    portfolios: DataFrame,
    report_dir: str,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Write a report for each portfolio with NAV history and return the reports with their `path`.

    Each report is written to `report_dir` as `file_name` and overwritten by later runs. A report whose
    file name is duplicated or invalid goes into a per-portfolio subdirectory instead.
    In that case, `open_report_index` maps each file name to its path.
    """
    # Portfolios that share a file name have ids that are substrings of it, so its length bounds the partition size.
    is_unique = count("*").over(Window.partitionBy("file_name")) == 1
    sanitized_name = regexp_replace("file_name", r"[/\\\p{Cntrl}]", "-")
    safe_name = when(octet_length("file_name") <= 255, sanitized_name).otherwise(
        "stats.txt"
    )
    path = when(is_unique & (safe_name == col("file_name")), safe_name).otherwise(
        concat_ws("/", portfolio_digest(), safe_name)
    )
    reports = render_reports(analyse(nav, portfolios, period), period).withColumn(
        "path", path
    )
    written = write_text_files(reports, report_dir, path="path", text="report")
    written, flags = checkpoint_with_flags(written, displaced="path != file_name")
    index = open_report_index(nav.sparkSession, report_dir)
    if flags["displaced"] or index.exists():
        index.upsert(written)
    return written


def open_report_index(spark: SparkSession, report_dir: str) -> KeyedTable:
    """Return the index table of each report's `file_name` and its `path` relative to `report_dir`."""
    return KeyedTable(
        spark,
        f"{report_dir}/_index",
        f"{INVESTOR_PORTFOLIOS_SCHEMA}, file_name string, path string",
        PORTFOLIO_KEY,
    )
