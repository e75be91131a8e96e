"""Render portfolio text reports on the executors using column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat, format_string, lit, transform

from markbook.functions.calendar import REPORT_PERIOD, Period
from markbook.functions.labels import report_file_name
from markbook.functions.money import format_money
from markbook.schemas import PORTFOLIO_KEY

# The report's wording and layout. Each %s is a placeholder for a block of indented lines.
REPORT_TEMPLATE = """\
OVERALL PORTFOLIO STATISTICS
========================================

1. Full History Daily Changes:
%s
2. Yearly Daily Changes:
%s3. Evaluation Statistics:
%s
4. Period ({first_year}-{last_year}) Statistics:
%s
5. Monthly NAV per Share Averages (Most Recent First):
%s"""
YEAR_LAYOUT = "   Year %s:\n%s\n"
MONTH_LAYOUT = "   %s: %s\n"
CHANGE_EXTREMA_LABELS = {
    "max_change": "Max Daily Change",
    "min_change": "Min Daily Change",
    "max_change_pct": "Max Daily Change %",
    "min_change_pct": "Min Daily Change %",
}
NAV_STAT_LABELS = {
    "mean_nav": "Average NAV per Share",
    "stddev_nav": "Standard Deviation",
}


def render_reports(
    portfolio_stats: DataFrame, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Render a `file_name` and `report` for each row of `statistics.analyse`. Missing metrics appear as `n/a`."""
    report = format_string(
        REPORT_TEMPLATE.format(first_year=period.start.year, last_year=period.end.year),
        _format_metrics(CHANGE_EXTREMA_LABELS, col),
        array_join(transform("yearly", _format_year_block), ""),
        _format_metrics(NAV_STAT_LABELS, col),
        _format_metrics(NAV_STAT_LABELS, lambda name: col(f"period_{name}")),
        array_join(transform("monthly", _format_month_line), ""),
    )
    return portfolio_stats.select(
        *PORTFOLIO_KEY, report_file_name().alias("file_name"), report.alias("report")
    )


def _format_year_block(year: Column) -> Column:
    return format_string(
        YEAR_LAYOUT,
        year["nav_year"],
        _format_metrics(CHANGE_EXTREMA_LABELS, year.getField, indent=5),
    )


def _format_month_line(month: Column) -> Column:
    return format_string(
        MONTH_LAYOUT,
        month["month_start"].cast("string"),
        format_money(month["mean_nav"]),
    )


def _format_metrics(
    labels: dict[str, str], get_metric: Callable[[str], Column], indent: int = 3
) -> Column:
    parts = []
    for name, label in labels.items():
        unit = "%" if name.endswith("_pct") else ""
        parts += [
            lit(f"{' ' * indent}{label}: "),
            format_money(get_metric(name), unit),
            lit("\n"),
        ]
    return concat(*parts)
