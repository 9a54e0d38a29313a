"""NumPy kernels that tasks run on one block of points at a time.

These are used when a model is too large for code generation or changes on every iteration. The module
is pickled by value and imports nothing from this package, so executors need only NumPy and PyArrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Point-to-centre scores per block; small enough to fit in the CPU cache.
_BLOCK_CELLS = 1 << 16

# Conservative bounds on a dot product's relative rounding error (per feature) and absolute error.
_DOT_ERROR_BOUND = 1e-14
_UNDERFLOW = 1e-300

# The leading columns of `cluster_totals`; the coordinate sums follow them.
TOTAL_FIELDS = ("n_points", "n_moved", "n_kept", "distance_sum", "cost")


def as_matrix(columns: list[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a matrix with one row per point. Nulls become NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    ).T


def iter_point_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the points in ``batches`` as matrices. Columns must hold doubles or the output of :func:`pack`."""
    for batch in batches:
        if pa.types.is_floating(batch.schema[0].type):
            yield as_matrix(batch.columns)
        else:
            for row in zip(*batch.columns):
                yield np.array([np.frombuffer(cell.as_buffer()) for cell in row]).T


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of doubles into a single row, serializing each column as one binary value."""
    for batch in batches:
        yield pa.record_batch(
            [[column.tobytes()] for column in as_matrix(batch.columns).T],
            names=batch.schema.names,
        )


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, summed in feature order. The leading axes broadcast."""
    return sum(
        np.square(points[..., axis] - centers[..., axis])
        for axis in range(points.shape[-1])
    )


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of each point's nearest centre, breaking ties by lowest index.

    A matrix product gives a fast approximate ranking of the centres. If a second centre is within
    its rounding error, the point is resolved with exact differences.
    """
    block_size = max(1, _BLOCK_CELLS // len(centers))
    # Multiplying this by a point's mask of close centres gives their count and the sum of their indices.
    reducer = np.array(
        [np.ones(len(centers)), np.arange(len(centers))], dtype=np.float32
    )
    close_totals = np.empty((2, len(points)), dtype=np.float32)
    with np.errstate(over="ignore", invalid="ignore"):
        norms = np.square(centers).sum(axis=1)
        tolerance = (
            _DOT_ERROR_BOUND
            * points.shape[1]
            * (np.square(points).sum(axis=1) + norms.max())
            + _UNDERFLOW
        )
        weights = np.column_stack([-2.0 * centers, norms])
        columns = np.vstack([points.T, np.ones(len(points))])
        for start in range(0, len(points), block_size):
            block = slice(start, start + block_size)
            scores = weights @ columns[:, block]
            is_close = scores <= scores.min(axis=0) + tolerance[block]
            close_totals[:, block] = reducer @ is_close.astype(np.float32)
        n_close, labels = close_totals.astype(np.int32)
        ambiguous = np.flatnonzero(n_close != 1)
        for start in range(0, len(ambiguous), block_size):
            block = ambiguous[start : start + block_size]
            labels[block] = squared_distances(points[block, None, :], centers).argmin(
                axis=1
            )
        return labels, squared_distances(points, centers.T.take(labels, axis=1).T)


def nearest_in_passing(
    batches: Iterator[pa.RecordBatch], noise: float
) -> Iterator[pa.RecordBatch]:
    """Buffer the leading rows (null ``label``), then stream the centres after them to find the nearest to each ``point``.

    At least one centre must follow, sorted by ascending label. Distances below ``noise`` are treated as 0.
    """

    def extract_points(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return np.asarray(pc.list_flatten(rows["point"])).reshape(len(rows), -1)

    buffered = []
    while (batch := next(batches))["label"].null_count == len(batch):
        buffered.append(batch)
    n_unlabelled = batch["label"].null_count
    block = pa.Table.from_batches([*buffered, batch[:n_unlabelled]])
    if not len(block):
        return
    points = extract_points(block)
    labels = np.zeros(len(block), np.int32)
    distances = np.full(len(block), np.nan)
    for centers in chain([batch[n_unlabelled:]], batches):
        nearest, squared = find_nearest_centers(points, extract_points(centers))
        new_distances = np.where(squared < noise * noise, 0.0, np.sqrt(squared))
        is_nearer = np.isnan(distances) | (new_distances < distances)
        labels[is_nearer], distances[is_nearer] = (
            centers["label"].to_numpy()[nearest[is_nearer]],
            new_distances[is_nearer],
        )
    yield pa.record_batch(
        {
            "vec_id": block["vec_id"].combine_chunks(),
            "nearest_label": labels,
            "distance": distances,
        }
    )


def cluster_totals(
    points: np.ndarray,
    centers: np.ndarray,
    limits: np.ndarray | None = None,
    prev_centers: np.ndarray | None = None,
    noise: float = 0.0,
) -> np.ndarray:
    """Return one row of additive totals per centre: :data:`TOTAL_FIELDS`, then the sum of each coordinate.

    ``n_points`` counts the points assigned to the centre, and ``n_moved`` those of them that had a
    different cluster under ``prev_centers``. The other totals cover only points within the cluster's
    entry in ``limits``, or all points if ``limits`` is None. Distances below ``noise`` are treated as 0.
    """
    k = len(centers)
    labels, squared = find_nearest_centers(points, centers)
    squared[squared < noise * noise] = 0.0
    distances = np.sqrt(squared)
    moved_labels = (
        labels
        if prev_centers is None
        else labels[labels != find_nearest_centers(points, prev_centers)[0]]
    )
    counts = [np.bincount(labels, minlength=k), np.bincount(moved_labels, minlength=k)]
    if limits is not None:
        inliers = distances <= limits[labels]
        points, labels, distances, squared = (
            points[inliers],
            labels[inliers],
            distances[inliers],
            squared[inliers],
        )
    sums = [
        np.bincount(labels, values, minlength=k)
        for values in (None, distances, squared, *points.T)
    ]
    return np.column_stack([*counts, *sums]).astype(np.float64)


def cluster_means(totals: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute updated k-means centres from :func:`cluster_totals`. Empty clusters keep their current centre."""
    n_kept = totals[:, [TOTAL_FIELDS.index("n_kept")]]
    return np.where(
        n_kept > 0, totals[:, len(TOTAL_FIELDS) :] / np.maximum(n_kept, 1), centers
    )


def deduplicate_readings(
    readings: pa.Table, features: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``reading_id`` values in ascending order, and the feature vector of each."""
    reading_ids, first_indices = np.unique(
        readings["reading_id"].to_numpy(), return_index=True
    )
    return reading_ids, as_matrix([readings[name] for name in features])[first_indices]


def fit_kmeans_from_first_k(
    points: np.ndarray, k: int, max_iter: int, noise: float
) -> tuple[np.ndarray, ...]:
    """Fit k-means initialized with the first ``k`` distinct points. Return centres, cluster sizes and mean distances."""
    centers, remaining = points[:0], points
    while len(centers) < k and len(remaining):
        centers = np.vstack([centers, remaining[0]])
        remaining = remaining[(remaining != remaining[0]).any(axis=1)]
    totals = cluster_totals(points, centers, noise=noise)
    for _ in range(max_iter):
        centers, prev_centers = cluster_means(totals, centers), centers
        if np.array_equal(centers, prev_centers):
            break
        totals = cluster_totals(points, centers, noise=noise)
    n_points, distance_sum = (
        totals[:, TOTAL_FIELDS.index(name)] for name in ("n_points", "distance_sum")
    )
    return centers, n_points.astype(np.int64), distance_sum / np.maximum(n_points, 1)
