"""Tests that the skew-handling helpers match the standard operators and distribute work across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, spark_partition_id

from markbook.operators import sequences, skew
from markbook.operators.quality import frozen_prices
from tests.support import make_df, collect_sorted


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which about half of the rows have key 0."""
    columns = [
        "id * 3 - 500 as seq",
        "if(id % 2 = 0, 0, id % 17) as key",
        "nullif(hash(id) % 50, 7) as value",
    ]
    return spark.range(600).selectExpr(*columns)


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic query plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_partition_sizes(df):
    return [
        size for _, size in collect_sorted(df.groupBy(spark_partition_id()).count())
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join(spark, lopsided, everything_crowded, how):
    small_df = spark.range(30).selectExpr("id % 10 as key", "id as other")
    assert collect_sorted(
        skew.salted_join(lopsided, small_df, ["key"], how)
    ) == collect_sorted(lopsided.join(small_df, "key", how))


@pytest.mark.parametrize("words, most", [(2, 400), (skew.SIEVE_WORDS, 60)])
def test_bloom_filter_has_no_false_negatives(spark, lopsided, monkeypatch, words, most):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    small_df = spark.range(60).selectExpr("int(id * 30 - 500) as seq")
    candidates = collect_sorted(skew.apply_bloom_filter(lopsided, small_df, ["seq"]))
    matches = collect_sorted(lopsided.join(small_df, "seq", "left_semi"))
    assert (
        len(matches) == 60
        and set(matches) <= set(candidates)
        and len(set(candidates)) == len(candidates) <= most
    )


def test_fan_out_distributes_hot_key_across_partitions(shuffled_joins):
    holdings_df = make_df(
        "investor_id int, ticker string",
        [(investor_id, "X") for investor_id in range(40_000)],
    )
    days_df = make_df("ticker string, day int", [("X", day) for day in range(3)])
    joined_df = skew.fan_out(holdings_df, days_df, ["ticker"], holdings_df)
    sizes = get_partition_sizes(joined_df)
    assert sum(sizes) == 120_000 and max(sizes) < 40_000


def test_buckets_are_balanced_when_seq_is_sparse(spark):
    df = spark.range(20_000).selectExpr(
        "if(id = 0, -9000000000000000000, id * id * id * id) as seq", "0 as key"
    )
    sizes = [
        size
        for _, size in collect_sorted(
            sequences.bucket_skewed_keys(df, ["key"]).groupBy("stretch").count()
        )
    ]
    assert len(sizes) == 20 and max(sizes) < 1_100


def test_ranks_are_consecutive_across_partitions(lopsided, shuffled_joins):
    ranked_df, count = sequences.with_rank(lopsided, "key", "seq")
    assert [
        rank for *_, rank in collect_sorted(ranked_df, "key", "seq", "rank")
    ] == list(range(1, count + 1))
    assert count == 600 and max(get_partition_sizes(ranked_df)) < 150


def test_join_across_groups(lopsided, everything_crowded):
    left_df, right_df = (
        lopsided.selectExpr("key", f"seq as seq_{side}", f"seq % 4 as party_{side}")
        for side in "ab"
    )
    condition = expr("party_a < party_b")
    joined_df = skew.join_across_groups(
        left_df, right_df, ["key"], "party_b", condition
    )
    assert collect_sorted(joined_df, "seq_a", "seq_b") == collect_sorted(
        left_df.join(right_df, "key").filter(condition), "seq_a", "seq_b"
    )


def test_sequence_helpers_match_window_functions_across_buckets(
    lopsided, everything_crowded
):
    window = Window.partitionBy("key").orderBy("seq")
    preceding_max = F.max("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = sequences.with_preceding_max(lopsided, ["key"], col("value"), "found")
    assert collect_sorted(result_df, "seq", "found") == collect_sorted(
        lopsided.select("seq", preceding_max)
    )
    result_df = sequences.with_previous(lopsided, ["key"], ["value"])
    assert collect_sorted(result_df, "seq", "previous.value") == collect_sorted(
        lopsided.select("seq", lag("value").over(window))
    )
    result_df = sequences.with_row_number_and_next_seq(lopsided, ["key"])
    expected_df = lopsided.select(
        "seq", row_number().over(window), lead("seq").over(window)
    )
    assert collect_sorted(result_df, "seq", "number", "next_seq") == collect_sorted(
        expected_df
    )


def test_stale_prices_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "FILE_BYTES_PER_TASK", 2_000)
    date_expr = "date_add(date'2024-01-01', int(id % 50))"
    price_expr = "cast(id - if(id % 50 < 4, id % 50, 0) as decimal(12,2))"
    partition_counts = []
    for num_tickers in (100, 400):
        columns = [
            "string(id div 50) as ticker",
            f"{date_expr} as trade_date",
            f"{price_expr} as price",
        ]
        spark.range(50 * num_tickers).selectExpr(*columns).write.parquet(
            path := str(tmp_path / str(num_tickers))
        )
        stale_df = frozen_prices(spark.read.parquet(path))
        assert (
            collect_sorted(stale_df, "first_date", "last_date", "close_count")
            == [("2024-01-01", "2024-01-04", 4)] * num_tickers
        )
        partition_counts.append(stale_df.rdd.getNumPartitions())
    assert partition_counts[1] >= 3 * partition_counts[0]
