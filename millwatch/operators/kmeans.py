"""K-means with user-supplied initial centres, which MLlib's DataFrame API does not support.

Each iteration is one pass over the points: each task computes per-centre partial aggregates for its
partition, Spark sums them, and only the totals are collected. Any number of models can share a pass.
Throughout this module, ``points`` is a DataFrame containing only finite feature columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.functions.numbers import NOISE_FLOOR
from millwatch.model import DEFAULT_RULE, Model, Rule, Scaling, Vector
from millwatch.operators import kernels
from millwatch.runtime import cached

# Training has converged once no centre moves farther than this.
TOLERANCE = 1e-4

# Refinement stops once an update would reduce a model's cost by less than this fraction.
MIN_GAIN = 0.002

CLUSTER_SCHEMA = (
    "cluster_no int, center array<double>, n_points bigint, threshold double"
)


class Cluster(NamedTuple):
    """A row of :data:`CLUSTER_SCHEMA`. ``threshold`` is the mean distance, or None for an empty cluster."""

    cluster_no: int
    center: list[float]
    n_points: int
    threshold: float | None


class CenterSet(NamedTuple):
    """A set of centres to evaluate in a pass; see :func:`kernels.cluster_totals` for the options."""

    centers: Sequence[Vector]
    limits: Sequence[float] | None = None
    previous: Sequence[Vector] | None = None


@dataclass(frozen=True, eq=False)
class Clustering:
    """Cluster centres and the aggregates of the points assigned to each."""

    centers: np.ndarray
    totals: np.ndarray

    @classmethod
    def of_nothing(cls, n_features: int) -> Clustering:
        return cls(
            np.empty((0, n_features)),
            np.empty((0, len(kernels.TOTAL_FIELDS) + n_features)),
        )

    def total(self, name: str) -> np.ndarray:
        """Return the per-cluster values of one field in :data:`kernels.TOTAL_FIELDS`."""
        return self.totals[:, kernels.TOTAL_FIELDS.index(name)]

    def counts(self, name: str = "n_points") -> list[int]:
        return self.total(name).astype(np.int64).tolist()

    @property
    def counts_beyond_limits(self) -> list[int]:
        return [
            n_points - n_kept
            for n_points, n_kept in zip(self.counts(), self.counts("n_kept"))
        ]

    @property
    def coordinate_sums(self) -> np.ndarray:
        return self.totals[:, len(kernels.TOTAL_FIELDS) :]

    @property
    def n_points(self) -> int:
        return sum(self.counts())

    @property
    def cost(self) -> float:
        """The sum of squared distances."""
        return float(self.total("cost").sum())

    @property
    def next_centers(self) -> np.ndarray:
        return kernels.cluster_means(self.totals, self.centers)

    @property
    def max_shift(self) -> float:
        """The maximum distance between a centre and its updated position in :attr:`next_centers`."""
        shift = float(
            np.sqrt(
                kernels.squared_distances(self.next_centers, self.centers).max(
                    initial=0.0
                )
            )
        )
        return shift if shift >= NOISE_FLOOR else 0.0

    @property
    def sure_saving(self) -> float:
        """The cost reduction that :attr:`next_centers` guarantees even if no point is reassigned."""
        return float(
            self.total("n_kept")
            @ kernels.squared_distances(self.next_centers, self.centers)
        )

    @property
    def thresholds(self) -> dict[int, float]:
        distance_sums = self.total("distance_sum").tolist()
        return {
            i: distance_sums[i] / n_kept
            for i, n_kept in enumerate(self.counts("n_kept"))
            if n_kept
        }

    @property
    def clusters(self) -> list[Cluster]:
        thresholds = self.thresholds
        return [
            Cluster(cluster_no, center, n_points, thresholds.get(cluster_no))
            for cluster_no, (center, n_points) in enumerate(
                zip(self.centers.tolist(), self.counts())
            )
        ]

    def to_model(self, name: str, scaling: Scaling | None = None) -> Model:
        return Model(name, self.centers.tolist(), self.thresholds, scaling)

    def alert_probe(self, rule: Rule = DEFAULT_RULE) -> CenterSet:
        """Return a :class:`CenterSet` with the distance limits that scoring with this clustering would apply."""
        return CenterSet(
            self.centers,
            rule.limits(self.to_model("trial")) if len(self.centers) else None,
        )


def evaluate_center_sets(
    points: DataFrame, center_sets: Sequence[CenterSet], noise: float = 0.0
) -> list[Clustering]:
    """Assign points to clusters for every centre set in one pass. Distances below ``noise`` are treated as 0."""
    kernel_args = [
        [
            None if arg is None else np.asarray(arg, dtype=np.float64)
            for arg in center_set
        ]
        for center_set in center_sets
    ]
    center_counts = [len(center_set.centers) for center_set in center_sets]
    shape = (sum(center_counts), len(kernels.TOTAL_FIELDS) + len(points.columns))
    total_cols = [f"total_{i}" for i in range(shape[1])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for block in kernels.iter_point_blocks(batches):
            totals += np.vstack(
                [kernels.cluster_totals(block, *args, noise) for args in kernel_args]
            )
        slots = np.flatnonzero(totals[:, 0])
        yield pa.record_batch([slots, *totals[slots].T], names=["slot", *total_cols])

    totals = np.zeros(shape)
    if all(center_counts):
        schema = ", ".join(["slot bigint", *(f"{name} double" for name in total_cols)])
        for slot, *sums in (
            points.mapInArrow(aggregate_partition, schema)
            .groupBy("slot")
            .sum(*total_cols)
            .collect()
        ):
            totals[slot] = sums
    return [
        Clustering(centers.reshape(-1, len(points.columns)), set_totals)
        for (centers, *_), set_totals in zip(
            kernel_args, np.split(totals, np.cumsum(center_counts)[:-1])
        )
    ]


def evaluate_centers(points: DataFrame, centers: Sequence[Vector]) -> Clustering:
    return evaluate_center_sets(points, [CenterSet(centers)])[0]


def count_anomalies(
    points: DataFrame, clusterings: Sequence[Clustering], rule: Rule = DEFAULT_RULE
) -> list[list[int]]:
    """Count the anomalies per cluster for each clustering in a single pass."""
    return [
        result.counts_beyond_limits
        for result in evaluate_center_sets(
            points, [clustering.alert_probe(rule) for clustering in clusterings]
        )
    ]


def run_lloyd(
    points: DataFrame,
    initial_centers: Sequence[Vector],
    max_rounds: int = 20,
    tolerance: float = TOLERANCE,
) -> tuple[Clustering, int]:
    """Iterate until no centre moves more than ``tolerance``. Return the clustering and the iteration count."""
    with _cache_point_blocks(points) as blocks:
        assignments = _iter_assignments(blocks, initial_centers)
        n_rounds = 0
        for n_rounds, clustering in enumerate(islice(assignments, max_rounds), start=1):
            if np.array_equal(clustering.next_centers, clustering.centers):
                return clustering, n_rounds
            if clustering.max_shift <= tolerance:
                break
        return next(assignments), n_rounds


def trace_iterations(
    points: DataFrame, initial_centers: Sequence[Vector], n_rounds: int
) -> list[Clustering]:
    """Return the first ``n_rounds`` assignments, with ``n_moved`` counting the reassigned points.

    The previous assignment is recomputed from the previous centres, so no per-point state is stored.
    """
    with _cache_point_blocks(points) as blocks:
        return list(
            islice(
                _iter_assignments(blocks, initial_centers, count_moves=True), n_rounds
            )
        )


def refine_until_converged(
    points: DataFrame,
    initial_center_sets: Sequence[Sequence[Vector]],
    min_gain: float = MIN_GAIN,
) -> list[Clustering]:
    """Refine several models in shared passes, each until its relative cost reduction falls below ``min_gain``."""
    with _cache_point_blocks(points) as blocks:
        results = evaluate_center_sets(
            blocks, [CenterSet(centers) for centers in initial_center_sets]
        )
        active = list(range(len(results)))
        while active:
            updates = evaluate_center_sets(
                blocks, [CenterSet(results[i].next_centers) for i in active]
            )
            improved = {
                i: new
                for i, new in zip(active, updates)
                if new.cost < (1 - min_gain) * results[i].cost
            }
            results = [improved.get(i, old) for i, old in enumerate(results)]
            active = list(improved)
    return results


def run_trimmed_lloyd(
    points: DataFrame,
    initial_centers: Sequence[Vector],
    n_rounds: int,
    multiplier: float = DEFAULT_RULE.multiplier,
) -> Clustering:
    """Run k-means, excluding points beyond ``multiplier`` times their cluster's mean distance from centre updates.

    The result's ``n_kept`` and thresholds describe the points within that limit of the final centres.
    """
    trim_rule = Rule(multiplier, "assigned")
    with _cache_point_blocks(points) as blocks:
        centers = initial_centers
        for _ in range(n_rounds + 1):
            (untrimmed,) = evaluate_center_sets(
                blocks, [CenterSet(centers)], NOISE_FLOOR
            )
            (trimmed,) = evaluate_center_sets(
                blocks, [untrimmed.alert_probe(trim_rule)], NOISE_FLOOR
            )
            centers = trimmed.next_centers
    return trimmed


def _cache_point_blocks(points: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache ``points`` as packed blocks that later passes load into NumPy without per-row conversion."""
    return cached(
        points.mapInArrow(
            kernels.pack, ", ".join(f"`{name}` binary" for name in points.columns)
        )
    )


def _iter_assignments(
    points: DataFrame, initial_centers: Sequence[Vector], count_moves: bool = False
) -> Iterator[Clustering]:
    """Yield the assignment steps of Lloyd's algorithm indefinitely, starting with ``initial_centers``."""
    center_set = CenterSet(initial_centers)
    while True:
        (clustering,) = evaluate_center_sets(points, [center_set])
        yield clustering
        center_set = CenterSet(
            clustering.next_centers,
            previous=clustering.centers if count_moves else None,
        )
