"""Nearest-centre search. Centres travel with the tasks, so the points are never joined or shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    transform,
    when,
)

from millwatch.functions.numbers import all_finite
from millwatch.functions.records import with_pushdown_barrier, first_match, make_struct
from millwatch.functions.vectors import (
    can_inline_distances,
    squared_distance,
    squared_distances,
)
from millwatch.model import Vector
from millwatch.operators import kernels


def with_nearest_center(
    points: DataFrame, centers: Sequence[Vector], coordinates: Sequence[Column | str]
) -> DataFrame:
    """Add ``cluster_no`` and the Euclidean ``distance`` of the nearest centre, the lowest on ties.

    Both are null unless all coordinates are finite. Small models are compiled into the query and
    larger ones are searched with NumPy; the results are the same to the last bit.
    """
    if not can_inline_distances(centers):
        return points.select(
            "*", inline(nearest_center_per_set([centers], array(*coordinates)))
        )

    axes = _null_safe_coordinates(coordinates)
    squares = {
        f"_square_{no}": squared_distance(axes, center)
        for no, center in enumerate(centers)
    }
    cluster_no = first_match(
        (col(square) == col("_least"), no) for no, square in enumerate(squares)
    )
    return (
        points.withColumns(axes)
        .withColumns(squares)
        .withColumn("_least", when(all_finite(axes), least(*squares, lit(math.inf))))
        .select(
            *points.columns,
            with_pushdown_barrier(cluster_no=cluster_no, distance=sqrt("_least")),
        )
    )


def nearest_center_per_set(
    center_sets: Sequence[Sequence[Vector]], point: Column
) -> Column:
    """For an ``array<double>`` point, an array with ``cluster_no`` and ``distance`` in each set of centres."""
    matrices = [np.asarray(centers, dtype=np.float64) for centers in center_sets]
    width = matrices[0].shape[1]

    @arrow_udf("array<struct<cluster_no: int, distance: double>>")
    def search(vectors: pa.Array) -> pa.Array:
        points = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(vectors), width)
        )
        labels, squares = zip(
            *(kernels.find_nearest_centers(points, centers) for centers in matrices)
        )
        unusable = np.repeat(~np.isfinite(points).all(axis=1), len(matrices))
        matches = pa.StructArray.from_arrays(
            [
                pa.array(np.column_stack(labels).ravel(), mask=unusable),
                pa.array(np.sqrt(np.column_stack(squares).ravel()), mask=unusable),
            ],
            names=["cluster_no", "distance"],
        )
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1, dtype=np.int32) * len(matrices), matches
        )

    return search(point)


def ranked_center_distances(
    points: DataFrame, centers: Sequence[Vector], coordinates: Sequence[Column | str]
) -> DataFrame:
    """One row per finite point and centre, with ``cluster_no``, ``distance`` and ``nearness_rank`` from 1.

    A point's distances are ranked within its own row, so nothing is shuffled.
    """

    def pair(square: Column, no: Column | int) -> Column:
        return make_struct(distance=sqrt(square), cluster_no=no)

    axes = _null_safe_coordinates(coordinates)
    if can_inline_distances(centers):
        pairs = array(
            *(
                pair(squared_distance(axes, center), no)
                for no, center in enumerate(centers)
            )
        )
    else:
        pairs = transform(squared_distances(axes, centers), pair)
    return (
        points.withColumns(axes)
        .filter(all_finite(axes))
        .select("*", posexplode(sort_array(pairs)).alias("_place", "_pair"))
        .select(
            *points.columns,
            "_pair.cluster_no",
            "_pair.distance",
            (col("_place") + 1).alias("nearness_rank"),
        )
    )


def _null_safe_coordinates(coordinates: Sequence[Column | str]) -> dict[str, Column]:
    """The coordinates with NaN for null, which spares the generated code a null check per term."""
    return {
        f"_axis_{no}": coalesce(value, lit(math.nan))
        for no, value in enumerate(coordinates)
    }
