"""Tests for storing NAV history in an embedded database."""

import time

import pytest
from markbook.schemas import NAV_HISTORY_SCHEMA
from markbook.sources.database import NavDatabase, open_embedded_database
from tests.support import make_df, collect_sorted

DAY = "2024-03-31"
UPDATES_SCHEMA = f"{NAV_HISTORY_SCHEMA}, seq bigint, origin string"


@pytest.fixture(scope="module")
def options(spark, tmp_path_factory):
    return open_embedded_database(spark, str(tmp_path_factory.mktemp("derby")))


def test_initial_load_is_idempotent(spark, options):
    rows = [
        ("I", "P", DAY, "1.10", None, 0),
        ("i'; --", "\U0001d400", "2000-01-01", 0, -1, None),
    ]
    history_df = make_df(NAV_HISTORY_SCHEMA, rows)
    store = (
        NavDatabase(spark, options, "reloaded", connections=2)
        .start_from(history_df)
        .start_from(history_df)
    )
    assert collect_sorted(store.history()) == collect_sorted(history_df)


def test_large_upsert_is_not_quadratic(spark, options):
    store = NavDatabase(spark, options, "large", connections=2)
    start_time = time.monotonic()
    for start_id in (0, 15_000):
        updates_df = spark.range(start_id, start_id + 30_000).selectExpr(
            "'I'", "id", f"'{DAY}'", "1", "1", "1", f"{start_id}L"
        )
        store.upsert(
            updates_df.selectExpr("*", "'feed'").toDF(
                *make_df(UPDATES_SCHEMA, []).columns
            )
        )
    assert store.history().count() == 45_000
    assert time.monotonic() - start_time < 120


def test_task_retry_leaves_no_duplicate_rows(spark, options, monkeypatch):
    original_write = NavDatabase._write
    retry_flags = iter([True])

    def write_with_retry(store, table, df, mode):
        original_write(store, table, df, mode)
        if next(retry_flags, False):
            original_write(store, table, df, "append")

    monkeypatch.setattr(NavDatabase, "_write", write_with_retry)
    history_df = make_df(NAV_HISTORY_SCHEMA, [("I", "P", DAY, 1, 1, 1)])
    assert (
        NavDatabase(spark, options, "repeated").start_from(history_df).history().count()
        == 1
    )


def test_reads_per_portfolio_tables(spark, options):
    schema = "AsOf date, NAVperShare decimal(10,2), DailyNAVChange decimal(10,2), DailyNAVChangePercent decimal(10,2)"
    for n in (1, 2):
        make_df(schema, [(DAY, n, None, 0)]).write.format("jdbc").options(
            **options
        ).save(dbtable=f"Inv_P{n}")
    store = NavDatabase(spark, options)
    assert collect_sorted(
        store.read_portfolio_tables([("Inv", "P1"), ("Inv", "P2")])
    ) == [
        ("Inv", "P1", DAY, "1.00", None, "0.00"),
        ("Inv", "P2", DAY, "2.00", None, "0.00"),
    ]
    with pytest.raises(ValueError, match="plain table name"):
        store.read_portfolio_tables([("Inv", "P1; drop table x")])
