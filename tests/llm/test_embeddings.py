import numpy as np
import pytest

from markbook.llm import components, embeddings
from tests.llm.corpus import find_connected_components
from tests.support import make_df, collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_deduplicate(points, min_cosine):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(points), dtype=bool
    )
    groups = find_connected_components(len(points), np.argwhere(adjacency).tolist())
    return [
        (n, adjacency[n].sum(), min(group), n == min(group))
        for n, group in enumerate(groups)
    ]


@pytest.mark.parametrize(
    "width, min_cosine, block_size", [(3, 0.99, 16), (8, 0.9, 64), (64, 0.9, 8192)]
)
def test_degrees_and_components_match_brute_force(
    monkeypatch, everything_crowded, width, min_cosine, block_size
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 400)
    monkeypatch.setattr(embeddings, "COSINES_AT_ONCE", 100)
    rng = np.random.default_rng(width)
    random_points = rng.normal(size=(300, width))
    dense_cluster = (
        random_points[0]
        + rng.normal(size=(150, width))
        * np.linalg.norm(random_points[0])
        * 0.3
        / width**0.5
    )
    points = rng.permutation(
        np.vstack(
            [
                random_points,
                dense_cluster,
                [random_points[1]] * 40,
                random_points[:20] * 7,
            ]
        )
    )
    result_df = embeddings.find_near_duplicates(
        make_df(VECTORS_SCHEMA, enumerate(points.tolist())), min_cosine, block_size
    )
    assert collect_sorted(result_df) == brute_force_deduplicate(points, min_cosine)


def test_clustered_vectors_probe_few_cells():
    rng = np.random.default_rng(1)
    points = (
        np.repeat(rng.normal(size=(10, 32)), 100, axis=0)
        + rng.normal(size=(1000, 32)) * 0.1
    )
    assignments_df = embeddings._assign_cells(
        make_df("node long, embedding array<double>", enumerate(points.tolist())),
        0.9,
        32,
    )
    num_cells, avg_probes = assignments_df.selectExpr(
        "count(distinct home)", "avg(size(cells))"
    ).first()
    assert num_cells > 50 and avg_probes < num_cells / 8


def test_handles_edge_case_vectors():
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 0],
        [0, 0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1, 0]),
        (10, [1, 0]),
        (11, [1e300, 1e299]),
        (None, [5e-324, 0]),
    ]
    rows += [(12, [1, 0, 0]), (13, [-1, 0]), (None, [0, 1])]
    vectors = make_df(VECTORS_SCHEMA, rows).selectExpr(
        "*", "1 as node", "2 as row", "3 as digest", "4 as kept"
    )
    assert collect_sorted(embeddings.find_near_duplicates(vectors, block_size=2)) == [
        (None, 0, None, True),
        (None, 3, 10, False),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *[(10, 3, 10, True)] * 2,
        (11, 3, 10, False),
        (12, 0, 12, True),
        (13, 0, 13, True),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(rows):
    assert collect_sorted(
        embeddings.find_near_duplicates(make_df(VECTORS_SCHEMA, rows))
    ) == [(1, 0, 1, True)] * len(rows)
