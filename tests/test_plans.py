"""Tests for the queries' physical plans and their handling of empty input."""

import re

import pytest

from markbook.plans.index import discover_queries
from markbook.schemas import INPUT_TABLE_SCHEMAS
from tests.support import write_table

QUERIES = discover_queries()

# Queries that join a table to a calendar, an aggregate or itself, where a naive implementation would cross join.
TEMPTED = [
    "missing_quotes",
    "quote_grid",
    "blocking_tickers",
    "carried_forward_valuation",
    "historical_stress_test",
    "nav_history_gaps",
    "nav_statements",
    "yearly_extremes_from_ticks",
    "yearly_performance_ranking",
]

# Queries whose later steps depend on an eager action: a count, a collected sample or a write to a directory.
ITERATIVE_QUERIES = [
    "approx_correlated_tickers",
    "return_factors",
    "minimum_variance_weights",
    "portfolio_risk_clusters",
    "volatility_forecast",
    "holding_network_rank",
    "ownership_groups",
    "exchange_feed_publish",
    "batch_portfolio_valuation",
    "feed_to_reports_end_to_end",
    "archive_to_live_handover",
    "multi_producer_feed",
]


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", TEMPTED)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", plan_of(name)
    )


def test_valuation_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("yearly_extremes_from_ticks")
    assert re.search(r"PushedFilters: .*IsNotNull\(price\)", plan)
    assert "exchange_id" not in plan


def test_valuation_scans_quotes_once(spark, sample_tables, capsys):
    result_df = QUERIES["yearly_extremes_from_ticks"](spark, sample_tables)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*trade_date", final_plan)) == 1


def test_analysis_scans_nav_history_once(plan_of):
    assert plan_of("portfolio_analysis").count("nav_history.parquet") == 1


def test_top_movers_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_daily_movers"))


@pytest.mark.parametrize("name", ITERATIVE_QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    for table in INPUT_TABLE_SCHEMAS:
        write_table(tmp_path, table, [])
    assert QUERIES[name](spark, str(tmp_path)).count() == 0
