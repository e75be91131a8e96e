"""Tests for NAV history models and sketches, checked against exact results and held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from markbook.analytics import estimates
from markbook.analytics.clusters import FEATURES, cluster_points
from markbook.analytics.forecast import forecast_volatility
from markbook.analytics.risk import compute_ewma_volatility
from markbook.operators import skew
from markbook.plans import performance, quotes
from markbook.schemas import NAV_HISTORY_SCHEMA, PORTFOLIO_KEY
from markbook.sources.catalog import read_table
from tests.support import make_df, collect_sorted


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def read_history(data_dir: str) -> pd.DataFrame:
    history = pd.read_parquet(f"{data_dir}/nav_history.parquet")
    return history.assign(
        change=history["daily_change_pct"].astype(float),
        month=[day.replace(day=1) for day in history["as_of"]],
        year=[day.replace(month=1, day=1) for day in history["as_of"]],
    )


def best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(200):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_risk_clusters_are_converged_ordered_and_near_optimal(spark, tables):
    history = read_history(tables)
    actual = (
        performance.portfolio_risk_clusters(spark, tables)
        .toPandas()
        .set_index(PORTFOLIO_KEY)
        .sort_index()
    )
    expected = history.groupby(PORTFOLIO_KEY)["change"].agg(
        ["count", "std", lambda changes: changes.abs().mean()]
    )
    points = actual[FEATURES].to_numpy()
    np.testing.assert_allclose(
        points, np.log1p(expected[expected["count"] >= 30].iloc[:, 1:]), atol=1e-12
    )

    centroids = actual.groupby("cluster_id")[FEATURES].mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids["volatility"].is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == actual["cluster_id"]).all()
    assert distances.min(axis=1).sum() <= 1.05 * best_kmeans_cost(points)


@pytest.mark.parametrize(
    ("values", "ids"),
    [
        ([1.0] * 3, [0] * 3),
        ([0.0, 0.0, 2.0], [0, 0, 1]),
        ([0.0, 1e-4, 2e-4, 9.0], [0, 1, 2, 3]),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(values, ids):
    points_df = make_df(
        "volatility double, typical_move double", [(value, 1.0) for value in values]
    )
    assert [row[2] for row in collect_sorted(cluster_points(points_df))] == ids


def test_forecast_beats_previous_month_baseline(spark, sample_tables):
    history = read_history(sample_tables)
    forecasts = performance.volatility_forecast(spark, sample_tables).toPandas()
    monthly_stats = history.groupby([*PORTFOLIO_KEY, "month"])["change"].agg(
        ["count", "std"]
    )
    monthly_stats = monthly_stats.query("count >= 10")["std"].to_dict()
    prev_keys = {
        key: (*key[:2], (key[2] - timedelta(1)).replace(day=1))
        for key in monthly_stats
        if key[2].year >= 2024
    }
    expected = {
        key: (monthly_stats[prev_key], monthly_stats[key])
        for key, prev_key in prev_keys.items()
        if prev_key in monthly_stats
    }
    forecasts = forecasts.set_index([*PORTFOLIO_KEY, "month_start"])
    assert len(forecasts) == len(expected) >= 500
    np.testing.assert_allclose(
        forecasts.loc[list(expected)].iloc[:, :2], list(expected.values()), atol=1e-12
    )

    mean_abs_errors = forecasts.sub(forecasts["actual_volatility"], axis=0).abs().mean()
    assert forecasts["predicted_volatility"].between(0, 1e3).all()
    assert (
        mean_abs_errors["predicted_volatility"]
        < 0.9 * mean_abs_errors["previous_volatility"]
    )


def test_forecast_has_no_target_leakage(spark, sample_tables):
    nav_df = read_table(spark, sample_tables, "nav_history")
    tripled_change = expr(
        "if(as_of >= '2024-01-01', daily_change_pct * 3, daily_change_pct)"
    )
    original, perturbed = (
        collect_sorted(
            forecast_volatility(df).where("month_start = '2024-01-01'"),
            "predicted_volatility",
        )
        for df in (nav_df, nav_df.withColumn("daily_change_pct", tripled_change))
    )
    assert original and np.allclose(original, perturbed)
    assert forecast_volatility(nav_df.where("as_of >= '2023-12-01'")).isEmpty()


@pytest.mark.parametrize("decay", [0.94, 0.5])
def test_ewma_scaling_does_not_overflow_on_long_history(decay):
    changes = np.random.default_rng(2).integers(-300, 300, 20_000) / 100
    days = [date(1950, 1, 1) + timedelta(n) for n in range(len(changes))]
    nav_df = make_df(
        NAV_HISTORY_SCHEMA,
        [("I", "P", day, 1, 0, change) for day, change in zip(days, changes)],
    )
    expected = np.sqrt(pd.Series(changes**2).ewm(alpha=1 - decay, adjust=False).mean())
    np.testing.assert_allclose(
        [row[3] for row in collect_sorted(compute_ewma_volatility(nav_df, decay))],
        expected,
        rtol=1e-10,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    history = read_history(tables)
    changes_by_year = {
        year.year: np.sort(changes)
        for year, changes in history.dropna(subset="change").groupby("year")["change"]
    }
    actual = collect_sorted(performance.approx_change_quantiles(spark, tables))
    assert [row[:2] for row in actual] == [
        (year, len(values)) for year, values in changes_by_year.items()
    ]
    for year, count, *values in actual:
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            ranks = np.flatnonzero(changes_by_year[year] == float(value)) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_approx_active_portfolios_are_close_to_exact_counts(spark, tables):
    history = read_history(tables)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(performance.approx_active_portfolios(spark, tables))
    }
    for grain in ("month", "year"):
        for period_start, group in history.groupby(grain):
            row_count, *estimated = actual.pop((grain, str(period_start)))
            exact = [
                group["investor_id"].nunique(),
                group.groupby(PORTFOLIO_KEY).ngroups,
            ]
            assert row_count == len(group) and estimated == pytest.approx(
                exact, rel=0.05
            )
    assert not actual


def test_approx_busiest_tickers_are_close_to_exact_counts(spark, tables):
    ticks = pd.read_parquet(f"{tables}/ticks.parquet").dropna(
        subset=["ticker", "trade_date"]
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(quotes.approx_busiest_tickers(spark, tables))
    }
    for month, tickers in ticks.groupby(
        [str(day.replace(day=1)) for day in ticks["trade_date"]]
    )["ticker"]:
        for ticker, count in tickers.value_counts().items():
            if (reported := actual.pop((month, ticker), None)) is None:
                assert count < 0.01 * len(tickers)
            else:
                assert count >= 0.005 * len(tickers)
                assert reported == (
                    len(tickers),
                    pytest.approx(count, abs=0.001 * len(tickers)),
                )
    assert not actual


def test_high_cardinality_estimates_are_within_five_percent(spark):
    key_exprs = [
        "string(id % 9000) as investor_id",
        "string(id % 27000) as portfolio_id",
    ]
    nav_df = spark.range(81_000).selectExpr(
        *key_exprs, "make_date(2024, 1 + id div 27000, 1) as as_of"
    )
    actual = collect_sorted(estimates.estimate_active_portfolios(nav_df))
    assert [row[:3:2] for row in actual] == [("month", 27_000)] * 3 + [("year", 81_000)]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [(9_000, 27_000)] * 4, rtol=0.05
    )


def test_finds_frequent_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    ticker_expr = (
        "case when id % 3 = 0 then 'flood' when id % 300 in (1, 2, 4) then 'busy'"
    )
    ticker_expr += " when id % 300 = 5 then 'quiet' else string(id) end as ticker"
    actual = collect_sorted(
        estimates.find_frequent_tickers(
            spark.range(300_000).selectExpr(
                ticker_expr, "date'2024-05-09' as trade_date"
            )
        )
    )
    assert [row[:3] for row in actual] == [
        ("2024-05-01", "busy", 300_000),
        ("2024-05-01", "flood", 300_000),
    ]
    np.testing.assert_allclose([row[3] for row in actual], [3_000, 100_000], atol=300)


def test_ewma_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "FILE_BYTES_PER_TASK", 2_000)
    key_exprs = [
        "'I' as investor_id",
        "id div 50 as portfolio_id",
        "date_add(date'2024-01-01', int(id % 50)) as as_of",
    ]
    partition_counts = []
    for row_count in (5_000, 25_000):
        nav_df = spark.range(row_count).selectExpr(
            *key_exprs, "cast(id / 100 as decimal(10,2)) as daily_change_pct"
        )
        nav_df.write.parquet(path := str(tmp_path / str(row_count)))
        volatility_df = compute_ewma_volatility(spark.read.parquet(path))
        assert volatility_df.count() == row_count
        partition_counts.append(volatility_df.rdd.getNumPartitions())
    assert partition_counts[1] >= 3 * partition_counts[0]
