"""Check that every query with a reference SQL statement returns the same rows as that statement in DuckDB."""

import pytest

from markbook.plans import live, sql
from markbook.plans.index import discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()

# Streaming jobs run against the edge-case tables in test_restarts, which also covers failure and recovery.
BATCH_NAMES = [
    name for name in sql.names() if QUERIES[name].__module__ != live.__name__
]


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_sample_tables(spark, sample_tables, name):
    assert_matches_sql(QUERIES[name](spark, sample_tables), name, sample_tables)


@pytest.mark.parametrize("name", BATCH_NAMES)
def test_matches_sql_on_edge_case_tables(
    spark, awkward_tables, everything_crowded, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_tables), name, awkward_tables)
