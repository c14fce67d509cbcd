"""A balanced kd-tree stored as flat arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """Splitting planes in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    axes: np.ndarray
    planes: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> tuple["KdTree", list[np.ndarray]]:
        """Build a tree by splitting each node at the median of its highest-variance axis.

        Returns the tree and each leaf's row indices. Requires at least ``2 ** depth`` points.
        """
        axes = np.zeros(1 << depth, np.int64)
        planes = np.zeros(1 << depth)
        rows_by_node = {1: np.arange(len(points))}
        for node in range(1, 1 << depth):
            rows = rows_by_node.pop(node)
            axes[node] = points[rows].var(axis=0).argmax()
            rows, mid = (
                rows[np.argsort(points[rows, axes[node]], kind="stable")],
                len(rows) // 2,
            )
            planes[node] = points[rows[mid], axes[node]]
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = rows[:mid], rows[mid:]
        return cls(axes, planes), list(rows_by_node.values())

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.planes[nodes])
        return nodes - len(self.axes)

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf within any point's search radius, with those points' row indices."""
        stack = [(1, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, rows, axis_distances = stack.pop()
            if node >= len(self.axes):
                yield node - len(self.axes), rows
                continue
            axis = self.axes[node]
            signed_distance = points[rows, axis] - self.planes[node]
            for child, distance in (
                (2 * node, signed_distance),
                (2 * node + 1, -signed_distance),
            ):
                child_distances = axis_distances.copy()
                child_distances[:, axis] = np.maximum(axis_distances[:, axis], distance)
                in_radius = (child_distances**2).sum(axis=1) <= squared_radii[rows]
                if in_radius.any():
                    stack.append((child, rows[in_radius], child_distances[in_radius]))
