"""Cluster portfolios into peer groups with similar daily risk using k-means.

A single k-means run can converge to a poor local optimum, and many runs over all portfolios are expensive.
Restarts therefore run on a fixed-size grid of counts, and only the best result is refined on all points.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, floor, lit, try_divide

from markbook.schemas import PORTFOLIO_KEY
from markbook.sources.scratch import checkpoint

FEATURES = ["volatility", "typical_move"]
GRID_SIZE = 128
RESTARTS = 20
MAX_ITERATIONS = 100
MAX_MISASSIGNED_FRACTION = 0.01


def build_risk_features(nav: DataFrame, min_rows: int = 30) -> DataFrame:
    """Compute the log-scaled standard deviation and mean absolute value of each portfolio's daily percent changes."""
    return (
        nav.groupBy(*PORTFOLIO_KEY)
        .agg(
            count("daily_change_pct").alias("rows"),
            expr("log1p(stddev_samp(daily_change_pct)) as volatility"),
            expr("log1p(avg(abs(double(daily_change_pct)))) as typical_move"),
        )
        .filter(col("rows") >= min_rows)
        .drop("rows")
    )


def cluster_points(points: DataFrame, k: int = 4) -> DataFrame:
    """Add `cluster_id`, numbered by ascending mean volatility. Uses all `k` clusters given enough distinct points.

    Raises RuntimeError if more than `MAX_MISASSIGNED_FRACTION` of the points are closer to another cluster's centroid.
    """
    points = checkpoint(points)
    cells, weights = _compute_centroids(points, _grid_cell(points))
    if not len(cells):
        return points.withColumn("cluster_id", lit(0))
    centroids = _fit_centroids(cells, weights, k)
    for _ in range(MAX_ITERATIONS):
        updated, _ = _compute_centroids(points, _nearest_centroid(centroids)["index"])
        if len(updated) < k:
            updated = np.unique(
                np.vstack([updated, *_farthest_point(points, updated)]), axis=0
            )
        converged = updated.shape == centroids.shape and np.allclose(
            updated, centroids, rtol=0, atol=1e-6 * np.ptp(cells)
        )
        centroids = updated
        if converged:
            break
    else:
        label = _nearest_centroid(centroids)["index"]
        misassigned = points.agg(
            avg(
                (
                    label
                    != _nearest_centroid(_compute_centroids(points, label)[0])["index"]
                ).cast("int")
            )
        ).first()[0]
        if misassigned > MAX_MISASSIGNED_FRACTION:
            raise RuntimeError(
                f"{misassigned:.1%} of the points still change groups after {MAX_ITERATIONS} iterations"
            )
    return points.withColumn("cluster_id", _nearest_centroid(centroids)["index"])


def _grid_cell(points: DataFrame) -> Column:
    bounds = points.agg(
        *(array(F.min(feature), F.max(feature)) for feature in FEATURES)
    ).first()
    scaled = (
        try_divide(col(feature) - low, lit(high) - low)
        for feature, (low, high) in zip(FEATURES, bounds)
    )
    return array(*(floor(value * GRID_SIZE) for value in scaled))


def _compute_centroids(
    points: DataFrame, group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's centroid and size, by ascending volatility. The number of groups must be bounded."""
    groups = (
        points.groupBy(group_key.alias("group"))
        .agg(*map(avg, FEATURES), count("*"))
        .drop("group")
    )
    stats = np.array(sorted(groups.collect()), dtype=float).reshape(
        -1, len(FEATURES) + 1
    )
    return stats[:, :-1], stats[:, -1]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's `index`."""
    distances = (
        " + ".join(
            f"pow({name} - {coord:.17e}, 2)" for name, coord in zip(FEATURES, row)
        )
        for row in centroids
    )
    candidates = (
        f"struct({distance} as distance, {index} as index)"
        for index, distance in enumerate(distances)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _farthest_point(points: DataFrame, centroids: np.ndarray) -> list:
    """Return a list with the point farthest from its nearest centroid, empty if every point is at a centroid."""
    distance = _nearest_centroid(centroids)["distance"]
    return (
        points.filter(distance > 1e-24)
        .orderBy(distance.desc())
        .select(*FEATURES)
        .take(1)
    )


def _fit_centroids(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several weighted k-means++ runs over the grid cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            means = np.array(
                [
                    np.average(cells, 0, weights * (labels == label))
                    for label in np.unique(labels)
                ]
            )
            if np.array_equal(means, centroids):
                break
            centroids = means
        return np.unique(centroids, axis=0)

    return min(
        (run_kmeans() for _ in range(RESTARTS)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    )
