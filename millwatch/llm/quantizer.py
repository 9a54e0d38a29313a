"""Product quantizer with one codebook per vector half. Each pair of centroids defines a multi-index cell."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 12
_POINTS_PER_BLOCK = 4096


class Quantizer(NamedTuple):
    """A pair of codebooks. Centroid i of ``first`` and centroid j of ``second`` define cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Quantizer:
        """Fit k-means on each half of a randomly ordered ``sample``, initialized from its first distinct subvectors."""
        return cls(*(_fit_kmeans(half, n_centroids) for half in _split_halves(sample)))

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = _split_halves(vectors)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in order of summed centroid distance, where distance is the negative inner product.

        This is the multi-sequence traversal of Babenko and Lempitsky (2012). With each codebook sorted by
        distance, cell distances are non-decreasing along every row and column, so the heap only needs
        to hold the frontier and unreached cells are never evaluated.
        """
        sorted_halves = []
        for centroids, half in zip(self, _split_halves(query)):
            distances = -(centroids @ half)
            order = np.argsort(distances, kind="stable")
            sorted_halves.append((order.tolist(), distances[order].tolist()))
        (rows, row_distances), (columns, column_distances) = sorted_halves
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, [vectors.shape[-1] // 2], axis=-1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.split(points, range(_POINTS_PER_BLOCK, len(points), _POINTS_PER_BLOCK))
    return np.concatenate(
        [(block @ centroids.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    _, unique_indices = np.unique(points, axis=0, return_index=True)
    centroids = points[np.sort(unique_indices)[:n_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
