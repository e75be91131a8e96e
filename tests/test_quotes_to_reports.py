"""Hand-computed example from quotes to report files for one investor, plus edge cases of the report job."""

from datetime import date
from decimal import Decimal

import pytest

from markbook.functions.calendar import Period
from markbook.jobs.reports import open_report_index, write_reports
from markbook.plans import sql
from markbook.plans.statistics import portfolio_report_files
from markbook.schemas import (
    INVESTOR_PORTFOLIOS_SCHEMA,
    NAV_HISTORY_SCHEMA,
    TICKS_SCHEMA,
)
from tests.support import connect_duckdb, make_df, collect_sorted

PRICES = {
    "2019-12-30": (100, 50, 5),
    "2019-12-31": (110, 55, 5),
    "2020-01-01": (1, 1, 1),
    "2020-01-02": (104.5, 52.25, 4.75),
    "2020-01-03": (120, 60, None),
    "2020-01-07": (115.5, 57.75, 5.25),
}
EXPECTED_REPORT = """\
OVERALL PORTFOLIO STATISTICS
========================================

1. Full History Daily Changes:
   Max Daily Change: 220.00
   Min Daily Change: -110.00
   Max Daily Change %: 10.53%
   Min Daily Change %: -5.00%

2. Yearly Daily Changes:
   Year 2019:
     Max Daily Change: 200.00
     Min Daily Change: 0.00
     Max Daily Change %: 10.00%
     Min Daily Change %: 0.00%

   Year 2020:
     Max Daily Change: 220.00
     Min Daily Change: -110.00
     Max Daily Change %: 10.53%
     Min Daily Change %: -5.00%

3. Evaluation Statistics:
   Average NAV per Share: 71.67
   Standard Deviation: 4.48

4. Period (2020-2024) Statistics:
   Average NAV per Share: 73.34
   Standard Deviation: 5.18

5. Monthly NAV per Share Averages (Most Recent First):
   2020-01-01: 73.34
   2019-12-01: 70.00
"""


def quotes(prices):
    rows = [
        (ticker, price, day, "EXA")
        for day, closes in prices.items()
        for ticker, price in zip("XYZ", closes)
    ]
    return make_df(TICKS_SCHEMA, [(seq, *row) for seq, row in enumerate(rows)])


def test_colliding_and_unsafe_ids_get_unique_files_inside_output_dir(tmp_path):
    pairs = [
        ("a_b", "c"),
        ("a", "b_c"),
        ("../up", "p"),
        ("long" * 80, "p"),
        ("é ", "p"),
    ]
    nav_df = make_df(
        NAV_HISTORY_SCHEMA,
        [(*pair, "2024-01-02", i, None, None) for i, pair in enumerate(pairs)],
    )
    reports_df = write_reports(
        nav_df, make_df(INVESTOR_PORTFOLIOS_SCHEMA, pairs), str(tmp_path / "out")
    )
    files = {
        str(file.relative_to(tmp_path / "out")): file.read_text()
        for file in tmp_path.rglob("*.txt")
    }
    assert files == dict(collect_sorted(reports_df, "path", "report"))
    assert len(set(files.values())) == len(pairs)
    index_df = open_report_index(reports_df.sparkSession, str(tmp_path / "out")).read()
    assert collect_sorted(index_df) == collect_sorted(reports_df, *index_df.columns)


def test_report_metrics_match_portfolio_analysis(spark, awkward_tables):
    change_columns = ["max_change", "min_change", "max_change_pct", "min_change_pct"]
    nav_columns = ["mean_nav", "stddev_nav", "period_mean_nav", "period_stddev_nav"]
    reports = {
        row[:2]: row[3]
        for row in collect_sorted(portfolio_report_files(spark, awkward_tables))
    }
    analysis = (
        connect_duckdb(awkward_tables)
        .sql(sql.load_statement("portfolio_analysis"))
        .to_arrow_table()
        .to_pylist()
    )
    assert len(reports) == len(analysis)
    for row in analysis:
        metrics = [
            section[name]
            for section in (row, *row["yearly"])
            for name in change_columns
        ]
        metrics += [row[name] for name in nav_columns] + [
            month["mean_nav"] for month in row["monthly"]
        ]
        lines = reports[row["investor_id"], row["portfolio_id"]].splitlines()
        reported_values = [
            line.split(": ")[1].rstrip("%") for line in lines if ": " in line
        ]
        assert reported_values == [
            "n/a" if metric is None else f"{Decimal(str(metric)):.2f}"
            for metric in metrics
        ]
