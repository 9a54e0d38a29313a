"""K-means training with random initialization: a single model with MLlib, or multiple models in shared passes.

The default rule derives a model's anomaly limit from cluster 0. Clusters are therefore numbered by
descending size, so that cluster 0 is the main operating mode and never a small group of outliers.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, sqrt

from millwatch.functions.numbers import NOISE_FLOOR, population_variance
from millwatch.functions.vectors import standardize_features
from millwatch.model import ModelError, Scaling
from millwatch.operators.kmeans import (
    MIN_GAIN,
    TOLERANCE,
    Clustering,
    evaluate_centers,
    refine_until_converged,
)
from millwatch.operators.scoring import filter_scorable
from millwatch.operators.seeding import farthest_row, init_random_centers
from millwatch.runtime import cached

_log = logging.getLogger(__name__)

DEFAULT_SEED = 17

# When `max_rounds` is not set, MLlib runs up to this many iterations before the cost-based convergence check.
_FIRST_ROUNDS = 30

# Number of summary clusters that `fit_many` samples initial centres from, per centre of the largest model.
_CELLS_PER_CENTER = 8

# A sample is unrepresentative if one iteration over all points reduces the cost by more than this fraction.
_MAX_SAMPLE_LOSS = 0.05
_MAX_DRAWS = 5


def training_points(
    readings: DataFrame, features: Sequence[str], scaling: Scaling | None = None
) -> DataFrame:
    """Return the finite feature vectors of ``readings``, standardized if ``scaling`` is given."""
    return (
        filter_scorable(readings, features)
        .select(*standardize_features(features, scaling))
        .toDF(*features)
    )


def fit(
    points: DataFrame, k: int, max_rounds: int | None = None, seed: int = DEFAULT_SEED
) -> Clustering:
    """Fit a Euclidean k-means model with k-means|| initialization.

    The model has fewer than ``k`` centres only if there are fewer than ``k`` distinct points.
    Training runs until convergence, and logs a warning if ``max_rounds`` stops it early.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    first_point = points.first()
    if first_point is None:
        return Clustering.of_nothing(len(points.columns))
    n_rounds = _FIRST_ROUNDS if max_rounds is None else max_rounds
    centers = (
        _fit_mllib_centers(points, k, n_rounds, seed)
        if k > 1
        else evaluate_centers(points, [first_point]).next_centers
    )
    fitted = evaluate_centers(points, centers)
    if fitted.sure_saving > MIN_GAIN * fitted.cost and fitted.max_shift:
        if max_rounds is None:
            (fitted,) = refine_until_converged(points, [fitted.next_centers])
        else:
            gain_pct = 100 * fitted.sure_saving / fitted.cost
            _log.warning(
                "training ended after %d rounds, though another would save %.1f%%",
                max_rounds,
                gain_pct,
            )
    return _reseed_empty_clusters(points, fitted, k)


def fit_many(
    points: DataFrame, k_values: Sequence[int], seed: int = DEFAULT_SEED
) -> list[Clustering]:
    """Fit one model for each k in ``k_values``, each with its own random initialization.

    The models share every pass over the points, so ten models need barely more scans than one.
    """
    if points.isEmpty():
        return [Clustering.of_nothing(len(points.columns)) for _ in k_values]
    summary = evaluate_centers(
        points, _fit_mllib_centers(points, _CELLS_PER_CENTER * max(k_values), 0, seed)
    )
    rng = np.random.default_rng(seed)
    initial_centers = [
        init_random_centers(summary.next_centers, summary.total("n_points"), k, rng)
        for k in k_values
    ]
    return [
        _reseed_empty_clusters(points, result, k)
        for result, k in zip(refine_until_converged(points, initial_centers), k_values)
    ]


def select_smallest_adequate_fit(
    fits: Sequence[Clustering], max_cost_ratio: float = 1.25
) -> Clustering:
    """Return the first fit whose cost is at most ``max_cost_ratio`` times the minimum cost."""
    min_cost = min(result.cost for result in fits)
    return next(result for result in fits if result.cost <= max_cost_ratio * min_cost)


def fit_scaling(points: DataFrame) -> Scaling:
    """Compute the mean and population standard deviation of each feature."""
    means = array(*map(avg, points.columns))
    stddevs = array(*(sqrt(population_variance(name)) for name in points.columns))
    scaling = Scaling(*points.agg(means, stddevs).first())
    if not all(math.isfinite(stddev or 0) for stddev in scaling.stddevs):
        raise ModelError(
            "cannot standardize: some training readings are too large to square"
        )
    return scaling


def fit_on_sample(
    points: DataFrame,
    k: int,
    fraction: float = 0.1,
    min_rows: int = 5_000,
    seed: int = DEFAULT_SEED,
) -> tuple[Clustering, int]:
    """Fit centres on a random sample, and return their evaluation on all points along with the sample size.

    Each point is sampled with probability ``fraction``, increased if that would yield fewer than ``min_rows``.
    An unrepresentative sample, such as one that misses a few outliers, is retried with a new seed. If
    every attempt fails, a :class:`ModelError` is raised that suggests a larger ``fraction``.
    """
    n_points = points.count()
    sample_fraction = min(1.0, max(fraction, min_rows / max(n_points, 1)))
    for sample_seed in (
        np.random.default_rng(seed).integers(2**31, size=_MAX_DRAWS).tolist()
    ):
        with cached(points.sample(sample_fraction, sample_seed)) as sample:
            sample_fit = fit(sample, k, seed=seed)
        overall = evaluate_centers(points, sample_fit.centers)
        updated = (
            evaluate_centers(points, overall.next_centers)
            if overall.max_shift
            else overall
        )
        if (
            overall.n_points == n_points
            and updated.cost >= (1 - _MAX_SAMPLE_LOSS) * overall.cost
        ):
            return overall, sample_fit.n_points
        _log.warning(
            "a sample of %d readings misrepresents the rest", sample_fit.n_points
        )
    raise ModelError(
        f"{_MAX_DRAWS} samples of {sample_fraction:.1%} all misrepresent the readings: train on a larger fraction"
    )


def _fit_mllib_centers(
    points: DataFrame, k: int, max_rounds: int, seed: int
) -> list[np.ndarray]:
    vectors = points.select(array_to_vector(array(*points.columns)).alias("features"))
    return (
        KMeans(k=k, maxIter=max_rounds, tol=TOLERANCE, seed=seed)
        .fit(vectors)
        .clusterCenters()
    )


def _reseed_empty_clusters(
    points: DataFrame, clustering: Clustering, k: int
) -> Clustering:
    """Reseed missing and empty clusters with the points farthest from any centre, and sort by descending size.

    Random initialization can yield too few clusters when a few vectors make up nearly all of the data.
    """
    while True:
        sizes = clustering.total("n_points")
        nonempty_indices = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
        clustering = Clustering(
            clustering.centers[nonempty_indices], clustering.totals[nonempty_indices]
        )
        if len(clustering.centers) == k:
            return clustering
        row = farthest_row(
            points, clustering.centers, points.columns, tie_break=points.columns
        )
        point = np.array([row[name] for name in points.columns])
        if row.distance <= NOISE_FLOOR * max(1.0, np.abs(point).max()):
            return clustering
        (clustering,) = refine_until_converged(
            points, [np.vstack([clustering.centers, point])]
        )
