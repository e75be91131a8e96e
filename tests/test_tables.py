"""Tests for file-backed tables: idempotent writes, interrupted writes and compaction."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from markbook.sources import tables
from markbook.sources.scratch import get_scratch_root, new_scratch_path
from markbook.sources.tables import AppendTable, KeyedTable
from tests.support import make_df, collect_sorted

SCHEMA = "id int, text string"


def test_keyed_table_behaves_like_a_dict(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 3)
    rng = random.Random(2)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"])
    expected = {}
    for step in range(8):
        previous_rows = sorted(expected.items())
        changes = {rng.randrange(8): rng.choice([None, str(step)]) for _ in range(3)}
        table.upsert(make_df(SCHEMA, changes.items()), f"b{step}")
        expected |= changes
        assert collect_sorted(table.read()) == sorted(expected.items())
        assert collect_sorted(table.read(without=f"b{step}")) == previous_rows
        assert collect_sorted(table.read_batch(f"b{step}")) == sorted(changes.items())
    assert len(table.superseded()) == 7


def test_small_upserts_are_compacted_without_rewriting_a_large_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"])
    expected = {}
    table.replace(spark.range(100_000).selectExpr("int(id)", "md5(string(id)) as text"))
    table.upsert(
        spark.range(3_000).selectExpr("int(id)", "'new' || md5(string(id)) as text")
    )
    for step in range(14):
        table.upsert(make_df(SCHEMA, [(step % 5, str(step))]), f"b{step}")
        expected[step % 5] = str(step)
        assert len(table.folder.names()) - len(table.superseded()) <= 5
    assert sum("snapshot" in name for name in table.folder.names()) == 1
    assert collect_sorted(table.read().filter("id < 5")) == sorted(expected.items())
    assert (
        table.read().filter("text like 'new%'").count() == 2_995
        and table.read().count() == 100_000
    )


def test_key_filter_is_pushed_down_to_every_scan(spark, tmp_path, capsys):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"])
    for write in (table.replace, table.upsert, table.upsert):
        write(make_df(SCHEMA, [(1, "a")]))
    table.read().filter("id in (null, 1, 2)").explain("formatted")
    pushed_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert len(pushed_filters) == 3 and all("In(id" in line for line in pushed_filters)


def test_named_batch_writes_are_idempotent(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path / "k", SCHEMA, ["id"])
    append_table = AppendTable(spark, tmp_path / "a", SCHEMA)
    for text in ("first", "second"):
        keyed_table.upsert(make_df(SCHEMA, [(1, text)]), "batch")
        append_table.append(make_df(SCHEMA, [(1, text)]), "batch")
    assert (
        collect_sorted(keyed_table.read())
        == collect_sorted(append_table.read())
        == [(1, "first")]
    )


def test_unnamed_batches_are_deduplicated_by_content(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    for rows in ([(1, "a"), (2, None)], [(2, None), (1, "a")], [(1, "a")]):
        table.append(make_df(SCHEMA, rows))
    assert collect_sorted(spark.read.parquet(str(tmp_path)), "id") == [(1,), (1,), (2,)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"])
    table.replace(make_df(SCHEMA, [(1, "kept")]))
    failing_df = spark.range(4).select(
        col("id").cast("int"), expr("if(id < 3, 'x', raise_error('boom')) as text")
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df)
    assert collect_sorted(table.read()) == [(1, "kept")]


def test_directory_with_unrelated_files_is_rejected(spark, tmp_path):
    make_df(SCHEMA, [(1, "a")]).write.parquet(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="other files"):
        KeyedTable(spark, tmp_path / "other", SCHEMA, ["id"]).replace(
            make_df(SCHEMA, [])
        )


def test_scratch_paths_are_unique_and_under_shared_root(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", get_scratch_root(spark))
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
