"""Nearest neighbour search within one cell, using stable random projections (Sun et al., 2014).

Under a Gaussian projection to m dimensions, the projected squared distance is the true squared
distance times a chi-square variable with m degrees of freedom. Candidates are visited in order of
projected distance and verified against the full vectors. The search stops early once the next
projected distance is so large that, at the chosen confidence level, any vector closer than the
current k-th best would already have been found.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from feedstrata.llm import ragged
from feedstrata.llm.kdtree import KdTree

LEAF_ROWS = 32

# Keeps vectors equal to the query inside the search radius when their distance rounds to zero.
_ROUNDING_TOLERANCE = 1e-12

_RESULT_SCHEMA = pa.schema(
    {"query": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Projection:
    """A Gaussian projection matrix and the chi-square quantile used for early termination."""

    matrix: np.ndarray
    quantile: float

    @classmethod
    def draw(
        cls, input_dim: int, projected_dim: int, confidence: float, seed: int
    ) -> "Projection":
        """Sample a random projection. The quantile uses the Wilson-Hilferty approximation."""
        variance = 2 / (9 * projected_dim)
        cube_root = (
            1 - variance + NormalDist().inv_cdf(confidence) * math.sqrt(variance)
        )
        matrix = np.random.default_rng(seed).standard_normal((input_dim, projected_dim))
        return cls(matrix, projected_dim * cube_root**3)

    def unit_vectors(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """L2-normalise non-zero vectors into a float64 matrix, zero-padding shorter vectors."""
        values, offsets = ragged.from_lists(vectors)
        rows = np.zeros((len(vectors), len(self.matrix)))
        rows[np.arange(len(self.matrix)) < np.diff(offsets)[:, None]] = values
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Normalise and project the vectors."""
        return self.unit_vectors(vectors) @ self.matrix

    def reach(self, similarities: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space for each cosine similarity.

        Vectors outside the radius are unlikely to have a higher similarity.
        """
        return self.quantile * (
            np.maximum(2 - 2 * similarities, 0) + _ROUNDING_TOLERANCE
        )


def search_cell(
    queries: pa.Table, cell: pa.Table, projection: Projection, k: int
) -> pa.Table:
    """Return up to ``k`` matches per query as ``query`` (its row index), ``vec_id`` and ``score``.

    Both tables must have ``vec_id`` and ``embedding``. A query's ``floor`` is its k-th best cosine
    similarity from a previous search. The search is vectorised: in each iteration, every active
    query scans its own next-nearest leaf.
    """
    if not len(queries) or not len(cell):
        return _RESULT_SCHEMA.empty_table()
    cell = cell.sort_by("vec_id")
    vec_ids = cell["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    vectors = projection.unit_vectors(cell["embedding"])
    query_vectors = projection.unit_vectors(queries["embedding"])
    points = vectors @ projection.matrix
    query_points = query_vectors @ projection.matrix
    leaf_rows, valid_mask, leaf_sq_dists = _build_leaves(points, query_points)
    leaf_points = points[leaf_rows]
    min_scores = queries["floor"].to_numpy()

    scores = np.full((len(query_vectors), k), -np.inf)
    rows = np.zeros((len(query_vectors), k), np.int64)
    active = np.arange(len(query_vectors))
    for next_leaves in np.argsort(leaf_sq_dists, axis=1, kind="stable").T:
        sq_radii = projection.reach(np.maximum(scores[:, -1], min_scores))
        active = active[leaf_sq_dists[active, next_leaves[active]] <= sq_radii[active]]
        if not len(active):
            break
        leaves = next_leaves[active]
        candidates = leaf_rows[leaves]
        deltas = leaf_points[leaves] - query_points[active, None]
        is_eligible = np.einsum("qcm,qcm->qc", deltas, deltas) <= sq_radii[active, None]
        is_eligible &= valid_mask[leaves] & (
            vec_ids[candidates] != query_ids[active, None]
        )
        similarities = np.full(candidates.shape, -np.inf)
        query_indices = active[np.nonzero(is_eligible)[0]]
        dot_products = np.einsum(
            "pd,pd->p", query_vectors[query_indices], vectors[candidates[is_eligible]]
        )
        similarities[is_eligible] = np.clip(dot_products, -1, 1)
        needs_update = similarities.max(axis=1) >= np.maximum(
            scores[active, -1], min_scores[active]
        )
        _update_top_k(
            scores,
            rows,
            active[needs_update],
            similarities[needs_update],
            candidates[needs_update],
        )

    is_match = np.isfinite(scores) & (scores >= min_scores[:, None])
    return pa.table(
        [np.nonzero(is_match)[0], vec_ids[rows[is_match]], scores[is_match]],
        schema=_RESULT_SCHEMA,
    )


def _build_leaves(
    points: np.ndarray, query_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition the points into kd-tree leaves.

    Returns each leaf's padded row indices, a mask of the non-padding entries, and the squared
    distance from each query point to each leaf's bounding box.
    """
    _, leaves = KdTree.build(points, ((len(points) - 1) // LEAF_ROWS).bit_length())
    sizes = np.array(list(map(len, leaves)))
    leaf_rows = np.stack([np.resize(leaf, sizes.max()) for leaf in leaves])
    boxes = zip(
        points[leaf_rows].min(axis=1), points[leaf_rows].max(axis=1), strict=True
    )
    sq_dists = [
        ((query_points - np.clip(query_points, low, high)) ** 2).sum(axis=1)
        for low, high in boxes
    ]
    return (
        leaf_rows,
        np.arange(sizes.max()) < sizes[:, None],
        np.stack(sq_dists, axis=1),
    )


def _update_top_k(
    scores: np.ndarray,
    rows: np.ndarray,
    query_indices: np.ndarray,
    new_scores: np.ndarray,
    new_rows: np.ndarray,
) -> None:
    all_scores = np.hstack([scores[query_indices], new_scores])
    all_rows = np.hstack([rows[query_indices], new_rows])
    top_indices = np.lexsort((all_rows, -all_scores), axis=1)[:, : scores.shape[1]]
    scores[query_indices] = np.take_along_axis(all_scores, top_indices, axis=1)
    rows[query_indices] = np.take_along_axis(all_rows, top_indices, axis=1)
