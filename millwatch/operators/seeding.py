"""Initialization strategies for k-means centres."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, array_contains, col, desc

from millwatch.functions.numbers import array_literal
from millwatch.model import Vector
from millwatch.operators import kernels
from millwatch.operators.nearest import with_nearest_center

# Rows fetched per requested centre. Over-fetching avoids another scan when a few are duplicates.
_ROWS_PER_CENTER = 8


class Seed(NamedTuple):
    """A reading selected as an initial centre, with its distance to the nearest previously selected centre."""

    reading_id: int
    center: list[float]
    gap: float | None


def first_distinct_vectors(
    readings: DataFrame, features: Sequence[str], k: int
) -> list[list[float]]:
    """Return the ``k`` distinct vectors with the lowest ``reading_id``, or all of them if there are fewer.

    Uses a top-n scan to avoid a shuffle. The scan repeats only if too few vectors remain after deduplication.
    """
    vectors: list[list[float]] = []
    remaining = readings.select("reading_id", array(*features).alias("point"))
    while len(vectors) < k and (
        candidate_rows := remaining.orderBy("reading_id").take(_ROWS_PER_CENTER * k)
    ):
        new_vectors = list(dict.fromkeys(tuple(row.point) for row in candidate_rows))[
            : k - len(vectors)
        ]
        vectors += map(list, new_vectors)
        remaining = remaining.filter(
            ~array_contains(array_literal(new_vectors), col("point"))
        )
    return vectors


def farthest_row(
    rows: DataFrame,
    centers: Sequence[Vector],
    features: Sequence[str],
    tie_break: Sequence[str],
) -> Row:
    """Return the row with the greatest ``distance`` to its nearest centre."""
    return (
        with_nearest_center(rows, centers, features)
        .orderBy(desc("distance"), *tie_break)
        .first()
    )


def farthest_first(readings: DataFrame, features: Sequence[str], k: int) -> list[Seed]:
    """Select up to ``k`` seeds by farthest-first traversal (Gonzalez, 1985).

    Starts from the lowest ``reading_id`` and breaks ties by lowest id. Each seed costs one scan.
    """
    first_row = readings.orderBy("reading_id").first()
    if first_row is None:
        return []
    seeds = [Seed(first_row.reading_id, [first_row[name] for name in features], None)]
    while len(seeds) < k:
        row = farthest_row(
            readings, [seed.center for seed in seeds], features, ["reading_id"]
        )
        if row.distance == 0:
            break
        seeds.append(
            Seed(row.reading_id, [row[name] for name in features], row.distance)
        )
    return seeds


def init_random_centers(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize up to ``k`` centres from the means and sizes of a few dozen cells that summarize the data.

    Centres are sampled with k-means++ (Arthur and Vassilvitskii, 2007) and then refined with weighted
    Lloyd iterations over the cells, which saves most of the passes over the full dataset.
    """
    centers = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
    while len(centers) < k:
        sampling_weights = weights * kernels.find_nearest_centers(cells, centers)[1]
        if not 0 < sampling_weights.sum() < np.inf:
            break
        centers = np.vstack(
            [
                centers,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    for _ in range(len(cells)):
        membership = (
            kernels.find_nearest_centers(cells, centers)[0]
            == np.arange(len(centers))[:, None]
        ) * weights
        membership = membership[membership.any(axis=1)]
        centers, previous_centers = (
            membership @ cells / membership.sum(axis=1, keepdims=True),
            centers,
        )
        if np.array_equal(centers, previous_centers):
            break
    return centers
