import random
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from markbook.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_nulls_first, generate_text
from tests.support import collect_sorted


def assert_balanced(sharded_df, num_shards, tolerance):
    """Assert that slots are contiguous and each shard boundary is near its ideal offset.

    A boundary may deviate by the tolerance or by half the largest row, whichever is greater.
    """
    rows = collect_sorted(sharded_df, "shard", "slot", "size")
    total_size = sum(size for _, _, size in rows)
    max_row_size = max(size for _, _, size in rows)
    rows_by_shard = [
        [row for row in rows if row[0] == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        [slot for _, slot, _ in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    for boundary, cumulative_size in enumerate(
        accumulate(
            sum(size for _, _, size in shard_rows) for shard_rows in rows_by_shard
        ),
        1,
    ):
        assert abs(cumulative_size - total_size * boundary / num_shards) <= max(
            tolerance * total_size / num_shards, max_row_size / 2
        )


@pytest.mark.parametrize("copies", ["none", "equal texts", "equal rows"])
def test_shards_are_balanced_regardless_of_duplicates(copies):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, rng.randint(1, 9))) for n in range(4000)]
    if copies != "none":
        rows += [
            (5000 + n * (copies == "equal texts"), "a text that is everywhere")
            for n in range(3000)
        ]
    sharded_df = sharding.shard(documents(rows), 3, tolerance=0.001)
    assert collect_sorted(sharded_df, "doc_id", "text") == sort_nulls_first(rows)
    assert_balanced(sharded_df, 3, 0.001)
    assert (
        max(
            count
            for _, count in collect_sorted(
                sharded_df.groupBy(spark_partition_id()).count()
            )
        )
        < len(rows) / 4
    )


def test_written_shards_preserve_sort_order(tmp_path, capsys):
    ids = [None, *range(-300, 300), *(10**power for power in range(5, 19))]
    docs = documents(
        (n, "text") for n in random.Random(2).sample(ids, len(ids))
    ).checkpoint()
    sharded_df = sharding.shard(docs, 2, order=[col("doc_id")])
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").rglob("*.parquet"))
    assert [
        n for file in files for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == ids


def test_handles_edge_case_rows_and_text_larger_than_shard(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 200_000)]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.document_shards(spark, str(tmp_path))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_rows
    ]
    assert collect_sorted(result_df.drop("shard", "slot")) == sort_nulls_first(expected)
    assert_balanced(result_df, 8, 0.005)
    sharded_df = sharding.shard(documents(rows), 20)
    assert set(collect_sorted(sharded_df, "row", "key", "part")) == {
        ("own row", "own key", "own part")
    }
    assert_balanced(sharded_df, 20, 0.005)


def test_shard_assignment_is_independent_of_input_order(spark, sample_tables):
    result_df = queries.document_shards(spark, sample_tables)
    assert_balanced(result_df, 8, 0.005)
    repartitioned_result_df = sharding.shard(
        queries.read(spark, sample_tables, "documents").repartition(5), 8
    )
    assert collect_sorted(result_df, "doc_id", "shard", "slot") == collect_sorted(
        repartitioned_result_df, "doc_id", "shard", "slot"
    )


def test_handles_empty_input():
    assert sharding.shard(documents([]), 8).collect() == []
