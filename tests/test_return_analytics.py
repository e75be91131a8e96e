"""Tests for ticker return analytics, validated against dense linear algebra on the full matrix."""

import itertools

import numpy as np
import pandas as pd
import pytest

from markbook.analytics import neighbours, series
from markbook.analytics.allocation import RIDGE, solve_min_variance
from markbook.analytics.factors import return_factors
from markbook.plans import holdings, quotes, sql
from tests.support import assert_matches_sql, connect_duckdb, measured

PARAMETRIZE_TABLES = pytest.mark.parametrize(
    "tables", ["sample_tables", "awkward_tables"]
)


def read_return_matrix(data_dir: str) -> pd.DataFrame:
    returns_pdf = (
        connect_duckdb(data_dir)
        .sql(sql.prepend_shared_ctes("-- uses: closes, returns\nfrom returns"))
        .df()
    )
    return returns_pdf.pivot(index="ticker", columns="trade_date", values="log_return")


def matrix_to_returns(spark, matrix: np.ndarray):
    days = pd.date_range("2024-01-01", periods=matrix.shape[1]).date
    wide_pdf = pd.DataFrame(
        matrix, index=[f"T{n}" for n in range(len(matrix))], columns=days
    )
    long_pdf = wide_pdf.stack().reset_index()
    return wide_pdf, spark.createDataFrame(
        long_pdf, "ticker string, trade_date date, log_return double"
    )


def assert_good_neighbours(result_pdf: pd.DataFrame, matrix: pd.DataFrame) -> None:
    matrix = matrix.fillna(0)
    matrix = matrix[matrix.any(axis=1)]
    unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    top_k = min(5, len(matrix) - 1)
    within_tolerance = []
    assert set(result_pdf["ticker"]) == set(matrix.index)
    for ticker, rows in result_pdf.sort_values("place").groupby("ticker"):
        exact_similarities = cosines[ticker].drop(ticker)
        assert (
            list(rows["place"]) == list(range(1, top_k + 1))
            and rows["neighbour"].is_unique
        )
        assert rows["similarity"].is_monotonic_decreasing
        np.testing.assert_allclose(
            rows["similarity"], exact_similarities[rows["neighbour"]], atol=1e-12
        )
        within_tolerance += list(
            rows["similarity"] >= exact_similarities.nlargest(top_k).min() - 0.05
        )
    assert np.mean(within_tolerance) >= 0.9


@PARAMETRIZE_TABLES
def test_similar_tickers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_good_neighbours(
        quotes.approx_correlated_tickers(spark, data_dir).toPandas(),
        read_return_matrix(data_dir),
    )


def test_search_widens_on_noise_and_tiles_cell_of_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_SIDE", 60)
    noise = np.random.default_rng(0).normal(size=(450, 12))
    noise[:150] = noise[0]
    matrix, returns_df = matrix_to_returns(spark, noise)
    assert_good_neighbours(
        neighbours.find_similar_tickers(returns_df, probes=1).toPandas(), matrix
    )


def test_returns_are_not_shuffled_to_every_probed_cell(spark):
    trade_date_expr = "date_add(date'2020-01-01', int(id div 300)) as trade_date"
    returns_df = spark.range(300 * 500).selectExpr(
        "string(id % 300) as ticker", trade_date_expr, "hash(id) / 3e9 as log_return"
    )
    with measured() as metrics:
        result_pdf = neighbours.find_similar_tickers(returns_df, probes=45).toPandas()
    assert_good_neighbours(
        result_pdf,
        returns_df.toPandas().pivot(
            index="ticker", columns="trade_date", values="log_return"
        ),
    )
    assert metrics.shuffled_bytes < 20 * 300 * 500 * 8


def test_fewer_tickers_than_requested_neighbours(spark):
    matrix, returns_df = matrix_to_returns(
        spark, np.array([[1.0, 0], [-1, 0], [1, 1], [0, 0]])
    )
    assert_good_neighbours(
        neighbours.find_similar_tickers(returns_df).toPandas(), matrix
    )


@PARAMETRIZE_TABLES
def test_factors_are_the_leading_singular_vectors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    matrix = read_return_matrix(data_dir).fillna(0).clip(-0.2, 0.2)
    singular_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    result_pdf = (
        quotes.return_factors(spark, data_dir)
        .toPandas()
        .pivot(index="ticker", columns="factor")
        .loc[matrix.index]
    )
    np.testing.assert_allclose(
        np.abs(result_pdf["loading"].T @ singular_vectors[:, :3]), np.eye(3), atol=1e-8
    )
    np.testing.assert_allclose(
        result_pdf["singular_value"].iloc[0], singular_values[:3]
    )
    np.testing.assert_allclose(
        result_pdf["explained_share"].iloc[0],
        singular_values[:3] ** 2 / (singular_values**2).sum(),
    )


@pytest.mark.parametrize(("scale", "rank"), [(0.01, 1), (0.0, 0)])
def test_factor_count_is_limited_to_matrix_rank(spark, scale, rank):
    _, returns_df = matrix_to_returns(
        spark, scale * np.outer([1, 2, -3, 0], [1, -1, 2, 5, 3])
    )
    assert return_factors(returns_df).count() == 4 * rank


def test_min_variance_solver_matches_brute_force():
    rng = np.random.default_rng(4)
    for size in [1, 2, 3, 5, 7] * 20:
        returns = (rng.normal(size=(size, 9)) + 2 * rng.normal(size=9)) * rng.choice(
            [0.01, 0.05, 1], (size, 1)
        )
        returns[-1] = returns[rng.integers(size)]
        covariance = np.cov(returns) + RIDGE * np.eye(size)
        subsets = (
            list(subset)
            for count in range(size)
            for subset in itertools.combinations(range(size), count + 1)
        )
        solutions = (
            np.linalg.solve(covariance[subset][:, subset], np.ones(len(subset)))
            for subset in subsets
        )
        weights = solve_min_variance(covariance)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert weights @ covariance @ weights == pytest.approx(
            min(1 / x.sum() for x in solutions if x.min() >= 0), rel=1e-5
        )


@PARAMETRIZE_TABLES
def test_min_variance_weights_satisfy_optimality_conditions(
    spark, request, tables, monkeypatch
):
    monkeypatch.setattr(series, "ROWS_PER_BUCKET", 20)
    data_dir = request.getfixturevalue(tables)
    matrix = read_return_matrix(data_dir)
    key_columns = ["investor_id", "portfolio_id"]
    results_by_portfolio = dict(
        list(
            holdings.minimum_variance_weights(spark, data_dir)
            .toPandas()
            .groupby(key_columns)
        )
    )
    for portfolio, positions in pd.read_parquet(f"{data_dir}/holdings.parquet").groupby(
        key_columns
    ):
        aligned_returns = matrix.reindex(positions["ticker"]).dropna(axis=1)
        assert (portfolio in results_by_portfolio) == (aligned_returns.shape[1] >= 60)
        if portfolio in results_by_portfolio:
            rows = (
                results_by_portfolio[portfolio]
                .set_index("ticker")
                .loc[aligned_returns.index]
            )
            weights = rows["weight"].to_numpy()
            marginal_variance = (
                np.cov(aligned_returns) + RIDGE * np.eye(len(aligned_returns))
            ) @ weights
            assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
            assert marginal_variance.min() >= (1 - 1e-5) * weights @ marginal_variance
            np.testing.assert_allclose(
                rows["min_variance"], weights @ marginal_variance
            )


def test_correlations_with_empty_buckets(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_BUCKET", 1)
    result_df = holdings.coheld_ticker_correlations(spark, awkward_tables)
    assert_matches_sql(result_df, "coheld_ticker_correlations", awkward_tables)


def test_increasing_probe_count_only_appends_cells():
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(400, 6))
    cell_groups = np.array_split(np.arange(400), 20)
    query = rng.normal(size=6), rng.permutation(20)
    nearest_10, nearest_200, all_cells = (
        neighbours._nearest_cells(*query, centroids, cell_groups, count)
        for count in (10, 200, 400)
    )
    assert (
        nearest_10 == nearest_200[:10]
        and nearest_200 == all_cells[:200]
        and sorted(all_cells) == list(range(400))
    )
