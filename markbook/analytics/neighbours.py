"""Approximate nearest-neighbour search over the return vectors of all tickers.

Comparing all pairs is quadratic, so tickers are partitioned into cells around sampled landmarks, as in an inverted
file (IVF) index, and each query probes only its nearest cells. An exact search on a validation sample measures
recall, and more cells are probed until it meets the target. No query probes the same cell twice.

The landmarks are themselves grouped into regions, so a query finds its cells without scanning every landmark.
With n tickers there are about n^(1/3) regions, cells per region and tickers per cell. A query's cells span few
regions, so its returns are shuffled once per bucket (`district`, a bounded subset of a region) instead of per cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit, row_number, xxhash64

from markbook.analytics.series import collect_distinct_days, pack_series, to_matrix
from markbook.operators.skew import get_shuffle_partitions
from markbook.sources.scratch import checkpoint

# A query ranks the cells of this many regions at a time, starting with the nearest regions.
REGION_BATCH_SIZE = 8

CELLS_PER_BUCKET = 32

# A skewed bucket is split into tiles of about this many candidates by three times as many queries.
TILE_SIDE = 4_000

# These limit the size of the in-memory similarity matrix and the number of series each task sorts.
QUERY_BATCH_SIZE = 1_000
PROBES_PER_TASK = 40_000

_MATCH_SCHEMA = "ticker string, neighbour string, similarity double"


def find_similar_tickers(
    returns: DataFrame,
    k: int = 5,
    probes: int = 10,
    tolerance: float = 0.05,
    target_recall: float = 0.9,
    validation_size: int = 500,
    max_landmarks: int = 16_384,
) -> DataFrame:
    """Return each ticker's top `k` neighbours by cosine similarity as `(ticker, place, neighbour, similarity)`.

    Missing returns are 0. Similarities are exact, but neighbour selection is approximate. The search starts with
    `probes` cells per ticker and widens until a `target_recall` fraction of rows is within `tolerance` of the true
    k-th best similarity, estimated on `validation_size` tickers with a margin of three standard errors. That size and
    `max_landmarks` bound the data collected and sent to every task; fewer landmarks only make the cells larger.
    """
    series = checkpoint(pack_series(returns.where("log_return != 0")))
    search = _NeighbourSearch(collect_distinct_days(series), k)
    count = series.count()
    num_cells = min(max(round(count ** (2 / 3)), k + 1), max_landmarks)
    landmarks = _sample(series, num_cells, count, seed=1)
    validation = _sample(series, validation_size, count, seed=2)
    ground_truth = _best(search.exactly(series, validation), k)
    thresholds = checkpoint(
        ground_truth.groupBy("ticker").agg(
            (F.min("similarity") - tolerance).alias("bar")
        )
    )
    # Seed every ticker with a few candidates so that none ends up with too few neighbours.
    top_k = search.among(series, landmarks[: k + 1])
    probed = 0
    while True:
        num_tasks = max(
            get_shuffle_partitions(series),
            count * (probes - probed + 1) // PROBES_PER_TASK,
        )
        matches = top_k.unionByName(
            search.nearby(series, landmarks, probed, probes, num_tasks),
            allowMissingColumns=True,
        )
        top_k = checkpoint(_best(matches.dropDuplicates(["ticker", "neighbour"]), k))
        recalls = (
            top_k.join(thresholds, "ticker")
            .groupBy("ticker")
            .agg(expr("avg(int(similarity >= bar)) as share"))
        )
        recall_lower_bound = recalls.selectExpr(
            "coalesce(avg(share) - 3 * stddev_pop(share) / sqrt(count(*)), 1)"
        )
        if probes >= len(landmarks) or recall_lower_bound.first()[0] >= target_recall:
            return top_k
        probed, probes = probes, 2 * probes


def _sample(series: DataFrame, size: int, count: int, seed: int) -> pd.DataFrame:
    """Sample `size` of the `count` series. Prefiltering by hash avoids collecting `size` rows from every task."""
    draw = xxhash64("ticker", lit(seed)) / 2.0**64 + 0.5
    return (
        series.where(draw * count <= 2 * size + 100)
        .orderBy(draw, "ticker")
        .limit(size)
        .toArrow()
        .to_pandas()
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("similarity"), "neighbour")
    )
    return matches.select(
        "ticker", rank.alias("place"), "neighbour", "similarity"
    ).where(f"place <= {k}")


@dataclass(frozen=True)
class _NeighbourSearch:
    days: np.ndarray
    places: int

    def exactly(self, series: DataFrame, queries: pd.DataFrame) -> DataFrame:
        """Search by brute force, returning a superset of the true top matches for a small set of `queries`."""
        return series.mapInPandas(
            lambda batches: (self.matches(queries, batch) for batch in batches),
            _MATCH_SCHEMA,
        )

    def among(self, series: DataFrame, candidates: pd.DataFrame) -> DataFrame:
        """Return each ticker's matches among a small set of `candidates`."""
        return series.mapInPandas(
            lambda batches: (self.matches(batch, candidates) for batch in batches),
            _MATCH_SCHEMA,
        )

    def nearby(
        self,
        series: DataFrame,
        landmarks: pd.DataFrame,
        probed: int,
        probes: int,
        num_tasks: int,
    ) -> DataFrame:
        """Return each ticker's matches in its nearest `probes` cells, skipping the first `probed` cells."""

        def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            centroids = self.directions(landmarks)
            region_centroids = centroids[: math.isqrt(len(centroids))]
            regions = np.argsort(
                -centroids @ region_centroids.T, axis=1, kind="stable"
            )[:, :1]
            region_cells = [
                np.flatnonzero(regions == region)
                for region in range(len(region_centroids))
            ]
            buckets = np.empty(len(centroids), np.int64)
            for region in region_cells:
                buckets[region] = region[::CELLS_PER_BUCKET].repeat(CELLS_PER_BUCKET)[
                    : len(region)
                ]
            for batch in batches:
                vectors = self.directions(batch)
                nearest = np.argsort(
                    -vectors @ region_centroids.T, axis=1, kind="stable"
                )
                cells = [
                    _nearest_cells(*query, centroids, region_cells, probes)
                    for query in zip(vectors, nearest)
                ]
                index_cells, probe_cells = [ranked[0] for ranked in cells], [
                    ranked[probed:] for ranked in cells
                ]
                bucket_ids = [
                    [buckets[cell], *np.unique(buckets[ids])]
                    for cell, ids in zip(index_cells, probe_cells)
                ]
                yield batch.assign(
                    home=index_cells, cells=probe_cells, districts=bucket_ids
                )

        def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
            candidates_by_cell = dict(list(tile[tile["resident"]].groupby("home")))
            probe_rows = tile[~tile["resident"]].explode("cells")
            results = [
                self.matches(
                    queries.iloc[start : start + QUERY_BATCH_SIZE],
                    candidates_by_cell[cell],
                )
                for cell, queries in probe_rows[
                    probe_rows["cells"].isin(list(candidates_by_cell))
                ].groupby("cells")
                for start in range(0, len(queries), QUERY_BATCH_SIZE)
            ]
            return pd.concat(results) if results else pd.DataFrame()

        schema = f"{series.schema.toDDL()}, home bigint, cells array<bigint>, districts array<bigint>"
        tiles = _assign_tiles(
            checkpoint(series.mapInPandas(assign_cells, schema)), self.places
        )
        return (
            tiles.repartition(num_tasks, "tile")
            .groupBy("tile")
            .applyInPandas(search_tile, _MATCH_SCHEMA)
        )

    def directions(self, series: pd.DataFrame) -> np.ndarray:
        matrix = to_matrix(series, self.days)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def matches(self, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        """Return each query's top candidates, taking one extra to allow for dropping a self-match."""
        similarities = self.directions(queries) @ self.directions(candidates).T
        top_indices = np.argsort(-similarities, axis=1)[:, : self.places + 1]
        pairs = pd.DataFrame(
            {
                "ticker": queries["ticker"].to_numpy().repeat(top_indices.shape[1]),
                "neighbour": candidates["ticker"].to_numpy()[top_indices.ravel()],
                "similarity": np.take_along_axis(similarities, top_indices, axis=1)
                .ravel()
                .clip(-1, 1),
            }
        )
        return pairs[pairs["ticker"] != pairs["neighbour"]]


def _nearest_cells(
    query_vector: np.ndarray,
    regions: np.ndarray,
    centroids: np.ndarray,
    region_cells: list[np.ndarray],
    count: int,
) -> list[int]:
    """Return the first `count` cells to probe, given `regions` nearest first. A larger count keeps the same prefix."""
    cells = []
    for start in range(0, len(regions), REGION_BATCH_SIZE):
        batch_cells = np.concatenate(
            [
                region_cells[region]
                for region in regions[start : start + REGION_BATCH_SIZE]
            ]
        )
        cells += batch_cells[
            np.argsort(-centroids[batch_cells] @ query_vector, kind="stable")
        ].tolist()
        if len(cells) >= count:
            break
    return cells[:count]


def _assign_tiles(assignments: DataFrame, k: int) -> DataFrame:
    """Replicate candidates and queries across tiles, so each query-candidate pair in a bucket shares exactly one tile.

    The first entry in a ticker's `districts` is the bucket it is indexed in; the rest are the buckets it probes.
    """
    # Keep at most k + 1 candidates with identical returns; further duplicates cannot improve the top k.
    duplicate_rank = row_number().over(
        Window.partitionBy("days", "returns").orderBy("ticker")
    )
    candidates = (
        assignments.withColumn("copy", duplicate_rank)
        .where(f"copy <= {k + 1}")
        .drop("copy")
    )
    bucket_rows = candidates.selectExpr(
        "*", "true as resident", "districts[0] as district"
    ).unionByName(
        assignments.selectExpr(
            "*",
            "false as resident",
            "explode(slice(districts, 2, size(districts))) as district",
        )
    )
    grid_sizes = (
        assignments.selectExpr("posexplode(districts) as (stop, district)")
        .groupBy("district")
        .agg(
            expr(f"1 + count_if(stop = 0) div {TILE_SIDE} as columns"),
            expr(f"1 + count_if(stop > 0) div {3 * TILE_SIDE} as rows"),
        )
    )
    tiles_expr = """if(resident,
        transform(sequence(0, rows - 1), row -> array(district, row, pmod(xxhash64(ticker), columns))),
        transform(sequence(0, columns - 1), column -> array(district, pmod(xxhash64(ticker), rows), column)))"""
    # Safe to broadcast: there is at most one row per landmark.
    return bucket_rows.join(broadcast(grid_sizes), "district").selectExpr(
        "ticker",
        "days",
        "returns",
        "home",
        "cells",
        "resident",
        f"explode({tiles_expr}) as tile",
    )
