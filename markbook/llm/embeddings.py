"""Find near-duplicate embeddings with an exact range join on angular distance.

Pivots partition the sphere into Voronoi cells, and each vector is assigned to the cell of its nearest pivot.
It is also replicated to cells where the triangle inequality can't rule out a neighbour, so cells can be joined
independently. For each pair of cells, replication goes in one direction only. Large cells are split into tiles
of bounded size, and each tile returns a count and at most one edge per vector instead of all matching pairs.
Identical vectors are deduplicated before the join.

Pruning is less effective on weakly clustered data: uniformly distributed high-dimensional vectors are
compared against every cell, so the cost becomes quadratic, as with any exact method.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, count, expr, first

from markbook.llm.components import find_component_roots, with_component_ids
from markbook.llm.rows import bounded_sample
from markbook.operators.skew import salted_join
from markbook.sources.scratch import checkpoint

# Limits the number of pivots, which are collected and broadcast, and the size of the per-cell table.
MAX_PIVOTS = 4096

# Number of cosine similarities held in memory per batch.
COSINES_AT_ONCE = 2**20

# Widens the angle bounds by more than their floating-point error, which is largest near 0.
ANGLE_TOLERANCE = 1e-6

VALID_EMBEDDING_EXPR = """forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"""


def find_near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.9, block_size: int = 8192
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding)` row.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`. `component_id` is
    the lowest id in the connected component, and `kept` is true for rows with that id. Vectors that are null,
    empty or zero, or contain a null or non-finite element, are never linked; nor are vectors of different dimensions.
    Duplicate rows are linked to each other. `component_id` is null only if every id in the component is null.
    `block_size` is the side length of a tile; it affects how the work is partitioned, never the result.
    """
    digest = f"if({VALID_EMBEDDING_EXPR}, struct(xxhash64(embedding), xxhash64(size(embedding), embedding)), null) as digest"
    hashed_df = checkpoint(
        vectors.selectExpr(
            "vec_id", "embedding", digest, "monotonically_increasing_id() as row"
        )
    )
    valid_df = hashed_df.filter("digest is not null")
    points = valid_df.groupBy("digest").agg(
        F.min("row").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    points = checkpoint(points)
    joined = checkpoint(
        _join_tiles(
            _assign_cells(points.drop("digest"), min_cosine, block_size),
            min_cosine,
            block_size,
        )
    )
    link_counts = points.selectExpr(
        "node", "digest", "copies - 1 as partners"
    ).unionByName(joined, True)
    link_counts = link_counts.groupBy("node").agg(
        F.max("digest").alias("digest"), F.sum("partners").alias("n_links")
    )
    members = salted_join(
        valid_df.select("row", "vec_id", "digest"), link_counts, ["digest"]
    )
    invalid_df = hashed_df.filter("digest is null").selectExpr(
        "vec_id", "row as node", "0L as n_links"
    )
    members = checkpoint(members.select(*invalid_df.columns).union(invalid_df))
    components = with_component_ids(
        members,
        joined.filter("node != low").selectExpr("node as high", "low"),
        "vec_id",
    )
    return components.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id as kept"
    )


def _assign_cells(points: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Add `home` (the cell of the nearest pivot) and `cells` (all cells in which the point is compared)."""
    num_pivots = min(MAX_PIVOTS, 1 + 2 * points.count() // block_size)
    pivots = (
        bounded_sample(points, num_pivots, "embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(
        _normalize_vectors(pivots)
    )
    max_angle = math.acos(min_cosine) + ANGLE_TOLERANCE

    def iter_pivot_angles(embeddings: pa.Array):
        batch_size = max(1, COSINES_AT_ONCE // num_pivots)
        for start in range(0, len(embeddings), batch_size):
            unit_vectors = _normalize_vectors(embeddings[start : start + batch_size])
            dim = min(unit_vectors.shape[1], broadcast_pivots.value.shape[1])
            yield start, np.arccos(
                (unit_vectors[:, :dim] @ broadcast_pivots.value[:, :dim].T).clip(-1, 1)
            )

    @arrow_udf("home long, angle double")
    def find_nearest_pivot(embeddings: pa.Array) -> pa.Array:
        batch_results = [
            (angles.argmin(axis=1), angles.min(axis=1))
            for _, angles in iter_pivot_angles(embeddings)
        ]
        return pa.StructArray.from_arrays(
            [np.concatenate(chunks) for chunks in zip(*batch_results)],
            ["home", "angle"],
        )

    assigned = checkpoint(
        points.withColumn("nearest", find_nearest_pivot("embedding")).select(
            *points.columns, "nearest.*"
        )
    )
    radii = np.full(len(pivots), -np.inf)
    for home, radius in assigned.groupBy("home").max("angle").collect():
        radii[home] = radius

    @arrow_udf("array<long>")
    def find_candidate_cells(embeddings: pa.Array, home_cells: pa.Array) -> pa.Array:
        cell_ids = np.arange(len(radii))
        candidate_cells = []
        for start, angles in iter_pivot_angles(embeddings):
            home = home_cells[start : start + len(angles)].to_numpy()[:, None]
            # A neighbour is within its cell's radius of its own pivot, and is no closer to this point's pivot.
            in_range = angles <= np.minimum(
                radii + max_angle,
                np.take_along_axis(angles, home, axis=1) + 2 * max_angle,
            )
            can_replicate = (cell_ids > home) == ((cell_ids + home) % 2 == 0)
            candidate_cells += map(
                np.flatnonzero, (in_range & can_replicate) | (cell_ids == home)
            )
        return pa.array(candidate_cells, pa.list_(pa.int64()))

    return checkpoint(
        assigned.withColumn("cells", find_candidate_cells("embedding", "home"))
    )


def _join_tiles(points: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Return `(node, partners, low)`: each point's linked row count and lowest connected node within a tile.

    A cell's own points are hashed into blocks numbered from 0 up, and its replicated points into blocks from -1
    down. Each tile compares a block of the cell's own points (`host`) with the same or a lower block (`guest`).
    """
    cell_points = points.selectExpr("*", "explode(cells) as cell")
    block_counts = cell_points.groupBy("cell").agg(
        expr(f"ceil(count_if(cell = home) / {block_size}) as resident_blocks"),
        expr(f"ceil(count_if(cell != home) / {block_size}) as visitor_blocks"),
    )
    block_expr = "if(cell = home, pmod(xxhash64(node), resident_blocks), -1 - pmod(xxhash64(node), visitor_blocks))"
    tiles = (
        cell_points.join(broadcast(block_counts), "cell")
        .selectExpr("*", f"{block_expr} as block", "size(embedding) as width")
        .selectExpr(
            "*",
            "explode(sequence(if(block < 0, 0, -visitor_blocks), resident_blocks - 1)) as other",
        )
        .selectExpr(
            "*", "greatest(block, other) as host", "least(block, other) as guest"
        )
        .select(
            "cell", "width", "host", "guest", "block", "node", "copies", "embedding"
        )
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        left_rows, right_rows = (
            np.flatnonzero(blocks == tile[side][0].as_py())
            for side in ("host", "guest")
        )
        unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
        is_diagonal = tile["host"][0] == tile["guest"][0]
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        right_vectors = unit_vectors[right_rows]
        batch_size = max(1, COSINES_AT_ONCE // max(len(right_rows), 1))
        for start in range(0, len(left_rows), batch_size):
            batch_rows = left_rows[start : start + batch_size]
            right_offset = start if is_diagonal else 0
            is_match = (
                unit_vectors[batch_rows] @ right_vectors[right_offset:].T >= min_cosine
            )
            left, right = np.unravel_index(np.flatnonzero(is_match), is_match.shape)
            left = batch_rows[left]
            right = right_rows[right_offset + right]
            if is_diagonal:
                left, right = left[left < right], right[left < right]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = find_component_roots(len(nodes), roots[left], roots[right])[roots]
        return pa.table(
            {"node": nodes, "partners": link_counts, "low": nodes[roots]}
        ).filter(link_counts > 0)

    return tiles.groupBy("cell", "width", "host", "guest").applyInArrow(
        join_tile, "node long, partners long, low long"
    )


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert valid embeddings to a matrix of L2-normalized rows, zero-padding shorter vectors."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    # Scaling by a power of two is exact and prevents overflow and underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
