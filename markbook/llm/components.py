"""Connected components of linked rows. Each task reduces its dense clusters to trees locally."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from markbook.analytics.networks import connected_components
from markbook.operators.skew import salted_join
from markbook.sources.scratch import checkpoint

# Number of edges each task contracts in memory before the distributed passes merge the remaining components.
LINKS_PER_TASK = 1_000_000


def find_component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest connected node for each node from 0 to `count - 1`, given the edges `(left, right)`."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to at most one `(high, low)` edge per node, preserving the connected components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), endpoints[: len(left)], endpoints[len(left) :])
    ]
    return pa.record_batch(
        {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
    )


def with_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add `root` (the component's lowest `node`) and `component_id` (its lowest non-null id) to `members`.

    `members` should be materialized and may have many rows per `node`. `edges` holds `(high, low)` node pairs.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= LINKS_PER_TASK:
                yield build_star_edges(
                    *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
                )
                buffer = []
        if buffer:
            yield build_star_edges(
                *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
            )

    edges = checkpoint(edges.select("high", "low"))
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    roots = connected_components(
        edges.coalesce(num_partitions).mapInArrow(contract_edges, "high long, low long")
    )
    with_roots = salted_join(members, roots.toDF("node", "root"), ["node"], "left")
    with_roots = checkpoint(with_roots.withColumn("root", coalesce("root", "node")))
    return salted_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min(id_column).alias("component_id")),
        ["root"],
    )
