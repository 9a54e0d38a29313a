"""A balanced k-d tree that partitions feature space into cells, and exact nearest-neighbour search within a cell.

Like :mod:`millwatch.operators.kernels`, the module is pickled by value.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from millwatch.operators import kernels

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_PER_BLOCK = 1 << 18


class KDTree(NamedTuple):
    """An array-backed k-d tree. The root is 1, node i has children 2i and 2i + 1, and cell c is leaf ``n_cells + c``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of_sample(cls, sample: np.ndarray, depth: int) -> KDTree:
        """Build a tree from a sample, splitting each node at the median of the axis along which its points vary most."""
        tree = cls(np.zeros(1 << depth, np.intp), np.zeros(1 << depth))
        points_by_node = {1: sample}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            if len(points):
                median = np.sort(points, axis=0)[(len(points) - 1) // 2]
                tree.axes[node] = np.abs(points - median).sum(axis=0).argmax()
                tree.cuts[node] = median[tree.axes[node]]
            is_above = points[:, tree.axes[node]] > tree.cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return tree

    @property
    def n_cells(self) -> int:
        return len(self.axes)

    def cells(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.n_cells.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.n_cells


class BoundingBoxes(NamedTuple):
    """The minimum bounding box of each :class:`KDTree` node. Empty nodes have inverted bounds (low > high)."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def around(
        cls, n_cells: int, cells: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> BoundingBoxes:
        shape = (2 * n_cells, lows.shape[1])
        boxes = cls(np.full(shape, np.inf), np.full(shape, -np.inf))
        boxes.lows[n_cells + cells], boxes.highs[n_cells + cells] = lows, highs
        for node in range(n_cells - 1, 0, -1):
            children = slice(2 * node, 2 * node + 2)
            boxes.lows[node], boxes.highs[node] = boxes.lows[children].min(
                axis=0
            ), boxes.highs[children].max(axis=0)
        return boxes

    def within_reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point index, cell) pairs where the cell's bounding box intersects the point's search radius."""
        n_cells = len(self.lows) // 2
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(n_cells.bit_length() - 1):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            lows, highs = self.lows[nodes], self.highs[nodes]
            with np.errstate(over="ignore"):
                distances = np.sqrt(
                    kernels.squared_distances(
                        points[rows], np.clip(points[rows], lows, highs)
                    )
                )
            in_range = (distances <= radii[rows]) & (lows[:, 0] <= highs[:, 0])
            rows, nodes = rows[in_range], nodes[in_range]
        return rows, nodes - n_cells


def find_nearest_neighbors(
    points: np.ndarray, candidates: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``n`` nearest candidates, breaking ties by lowest index."""
    neighbors = np.empty((len(points), min(n, len(candidates))), np.int64)
    block_size = max(_PAIRS_PER_BLOCK // max(len(candidates), 1), 1)
    with np.errstate(over="ignore"):
        for start in range(0, len(points), block_size):
            distances = np.sqrt(
                kernels.squared_distances(
                    points[start : start + block_size, None], candidates
                )
            )
            np.minimum(distances, sys.float_info.max, out=distances)
            for nearest in neighbors[start : start + block_size].T:
                nearest[:] = distances.argmin(axis=1)
                distances[np.arange(len(nearest)), nearest] = np.inf
        return neighbors, np.sqrt(
            kernels.squared_distances(points[:, None], candidates[neighbors])
        )
