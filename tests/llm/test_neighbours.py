"""Tests for random-projection nearest-neighbour search, checked against brute force."""

import math

import numpy as np
import pytest

from feedstrata.llm.kdtree import KdTree
from feedstrata.llm.neighbours import nearest_neighbours
from feedstrata.llm.projected_search import Projection
from tests.comparing import collect_sorted_rows, table
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_radius_query_visits_all_matching_leaves_and_prunes_most_others():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    tree, leaves = KdTree.build(points, 6)
    assert all(
        set(tree.leaf_of(points[indices])) == {leaf}
        for leaf, indices in enumerate(leaves)
    )
    visits = tree.leaves_within(points[:50], np.full(50, 0.1))
    visited = {(query, leaf) for leaf, queries in visits for query in queries}
    queries, neighbours = np.nonzero(
        ((points[:50, None] - points) ** 2).sum(axis=2) <= 0.1
    )
    assert set(zip(queries, tree.leaf_of(points[neighbours]), strict=True)) <= visited
    assert len(visited) < 50 * 64 / 8


def test_stopping_radius_contains_neighbour_at_configured_confidence():
    difference = np.array([1.0, 0.0]) - np.array([0.6, 0.8])
    projections = [Projection.draw(2, 12, 0.9, seed) for seed in range(3000)]
    within_radius = [
        ((difference @ p.matrix) ** 2).sum() <= p.reach(0.6) for p in projections
    ]
    assert np.mean(within_radius) == pytest.approx(0.9, abs=0.02)


@pytest.mark.parametrize("spread", [0.05, 100.0])
def test_recall_on_clustered_and_noisy_vectors_with_duplicates(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 32))[np.arange(1500) % 20]
    vectors += spread * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors))
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, cell_rows=100
    )
    query_ids, ranks, neighbour_ids, scores = map(
        np.array, zip(*collect_sorted_rows(neighbours_df), strict=True)
    )
    assert list(zip(query_ids, ranks)) == [
        (q, r) for q in range(0, 1500, 7) for r in range(1, 6)
    ]

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = np.round(unit_vectors @ unit_vectors.T, 13) - 9 * np.eye(1500)
    exact_neighbours = np.argsort(-similarities, axis=1, kind="stable")[:, :5]
    assert scores == pytest.approx(similarities[query_ids, neighbour_ids], abs=1e-12)
    assert (exact_neighbours[query_ids] == neighbour_ids[:, None]).any(
        axis=1
    ).mean() >= 0.95
    assert neighbour_ids[query_ids == 0].tolist() == [3, 6, 9, 12, 15]
    assert neighbour_ids[query_ids == 21].tolist() == [0, 3, 6, 9, 12]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_vector_rows = [
        (1, [1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (2, [0.0, 1e-200]),
        (3, [-2.0]),
        (None, [1.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark, VECTORS_SCHEMA, [*enumerate(invalid_vectors, 10), *valid_vector_rows]
        )
    )
    assert collect_sorted_rows(nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -1.0),
    ]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    assert nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0)).collect() == []
