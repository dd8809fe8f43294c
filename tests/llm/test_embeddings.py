"""Tests for the vector similarity range join, checked against an all-pairs comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import sorted_tuples, reference_component_ids, table
from wattledger.llm.embeddings import _place, group_similar_vectors
from wattledger.llm.pivots import Extents, Pivots, fit_best_pivots

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]
RADIUS = math.sqrt(0.2)


def reference_groups(rows):
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return [x / math.hypot(*vector) for x in vector] if is_valid else []

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and math.sumprod(unit_vectors[a], unit_vectors[b]) >= 0.9
    ]
    degrees = Counter(index for edge in edges for index in edge)
    component_ids = reference_component_ids(ids, edges)
    return [
        (vec_id, degrees[index], component_ids[index], vec_id == component_ids[index])
        for index, vec_id in enumerate(ids)
    ]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_embeddings(count, clusters=40, seed=0):
    """Generate embeddings with cosine similarity of about 0.7 within clusters (below the threshold) and 0 across."""
    rng = np.random.default_rng(seed)
    centroids = l2_normalize(rng.normal(size=(clusters, 64)))
    return l2_normalize(
        centroids[rng.integers(clusters, size=count)] + rng.normal(0, 0.08, (count, 64))
    )


def assign_to_cells(pivots, unit_vectors):
    extents = Extents.empty(len(pivots))
    pivots.measure(unit_vectors, extents)
    return pivots.place(unit_vectors, extents)


@pytest.mark.parametrize("block_rows", [25, 8192])
def test_link_counts_and_groups_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    scattered = (rng.normal(size=(400, 6)) * rng.uniform(0.1, 10, (400, 1))).tolist()
    dense_cluster = (np.ones(6) + rng.normal(0, 0.2, (250, 6))).tolist()
    mixed_dimensions = [[1e300, 1e300], [1e-300, 1e-300], [1.0, 1.0, 0.0], [1.0] * 5000]
    rows = [
        *enumerate(
            scattered
            + dense_cluster
            + dense_cluster[:20]
            + 2 * INVALID_EMBEDDINGS
            + mixed_dimensions
        ),
        (3, scattered[3]),
    ]
    rows += [
        (900, [1.0, -0.4]),
        (None, [1.0, -0.9]),
        (901, [1.0, -2.0]),
        (None, [-1.0, 0.0]),
        (None, None),
    ]
    grouped_df = group_similar_vectors(
        table(spark, VECTOR_SCHEMA, rows), block_rows=block_rows
    )
    assert sorted_tuples(grouped_df.collect()) == sorted_tuples(reference_groups(rows))


def test_only_vectors_near_a_boundary_are_replicated():
    """Cells 0 and 1 are centred on the two axes, and cells 2 and 3 are their cores."""
    batch = pa.record_batch(
        {"embedding": [[1.0, 0.1], [1.0, -0.5], [-0.9, 1.0], [1.0, 0.9], [0.9, 1.0]]}
    )
    full_extents = Extents(np.full((2, 2), [2.0, RADIUS / 2]), np.zeros((2, 2)))
    (assigned,) = _place(Pivots(np.eye(2), RADIUS), full_extents, iter([batch]))
    assert assigned["cells"].to_pylist() == [[2], [0, 2], [1], [0], [0, 1]]


def test_skips_replication_to_cell_with_no_members_near_boundary():
    _, cell_mask = assign_to_cells(
        Pivots(np.eye(2), RADIUS), l2_normalize(np.array([[1.0, -0.5], [0.9, 1.0]]))
    )
    assert np.flatnonzero(cell_mask[1]).tolist() == [1]


def test_finds_all_similar_pairs_within_and_between_clusters(spark):
    rng = np.random.default_rng(1)
    members = make_clustered_embeddings(4000)
    near_threshold = l2_normalize(members[:500] + rng.normal(0, 0.06, (500, 64)))
    bridges = [
        l2_normalize(np.linspace(members[n], members[n + 1], 6))
        for n in range(600, 640, 2)
    ]
    unit_vectors = np.vstack([members, near_threshold, *bridges])
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))
    degrees = np.bincount(edges.ravel(), minlength=len(unit_vectors))
    component_ids = reference_component_ids(range(len(unit_vectors)), edges.tolist())
    grouped_df = group_similar_vectors(
        table(spark, VECTOR_SCHEMA, list(enumerate(unit_vectors.tolist())))
    )
    assert len(edges) > 300
    assert sorted(grouped_df.collect()) == [
        (n, degrees[n], component_ids[n], n == component_ids[n])
        for n in range(len(unit_vectors))
    ]


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("dimensions", [2, 3, 5])
def test_each_similar_pair_is_compared_in_exactly_one_cell(dimensions, seed):
    unit_vectors = l2_normalize(
        np.random.default_rng(seed).normal(size=(150, dimensions))
    )
    home_cells, cell_mask = assign_to_cells(
        Pivots(unit_vectors[:8], RADIUS), unit_vectors
    )
    for left, right in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)):
        assert (
            sum(
                cell_mask[left, cell] and cell_mask[right, cell]
                for cell in {home_cells[left], home_cells[right]}
            )
            == 1
        )


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_clustered_vectors_have_low_replication_and_skew(count):
    unit_vectors = make_clustered_embeddings(count)
    pivots = fit_best_pivots(
        unit_vectors[: count // 8], count, RADIUS, 8192, count // 64
    )
    home_cells, cell_mask = assign_to_cells(pivots, unit_vectors)
    assert cell_mask.sum() < 1.05 * count and np.bincount(home_cells).max() < count / 20


def test_uniform_vectors_use_few_cells_and_near_duplicates_go_to_core_cell():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 64))
    vectors[::3] = 1 + rng.normal(0, 0.05, (2000, 64))
    pivots = fit_best_pivots(l2_normalize(vectors)[1:], 50_000, RADIUS, 8192, 750)
    home_cells, _ = assign_to_cells(pivots, l2_normalize(vectors))
    assert len(pivots) < 20 and (home_cells[::3] >= len(pivots)).all()


def test_handles_table_without_valid_vectors(spark):
    assert group_similar_vectors(table(spark, VECTOR_SCHEMA, [])).collect() == []
    assert group_similar_vectors(
        table(spark, VECTOR_SCHEMA, [(1, None)])
    ).collect() == [(1, 0, 1, True)]


@pytest.mark.parametrize("min_cosine, links", [(-1, 2), (1, 0)])
def test_min_cosine_boundary_values(spark, min_cosine, links):
    vectors_df = table(
        spark, VECTOR_SCHEMA, [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 1.0])]
    )
    assert {
        row.n_links for row in group_similar_vectors(vectors_df, min_cosine).collect()
    } == {links}
