"""Train a small k-means model for every machine in a single job.

A machine whose readings are known to fit in one task is trained in that task after a single
shuffle. Larger machines are trained together using joins and aggregations, with their readings
distributed across the cluster. Both paths produce the same model.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
)

from millwatch.functions.numbers import NOISE_FLOOR, zero_if_negligible
from millwatch.functions.records import with_pushdown_barrier
from millwatch.functions.vectors import squared_distance
from millwatch.model import DEFAULT_RULE
from millwatch.operators import kernels
from millwatch.operators.kmeans import CLUSTER_SCHEMA
from millwatch.operators.scoring import filter_scorable, without_replays
from millwatch.operators.skew import join_skewed_groups
from millwatch.runtime import cached, checkpoint_to_shared_folder

MACHINE_MODEL_SCHEMA = f"machine_id bigint, {CLUSTER_SCHEMA}"
_FLAGGED_SCHEMA = "reading_id bigint, machine_id bigint, cluster_no int, distance double, threshold double"

# Maximum number of readings per machine that a task holds in memory (about 13 MB).
MAX_TASK_ROWS = 200_000

# Maximum number of large machines whose centres are broadcast (about 20 MB). Above this, a shuffle join is used.
MAX_BROADCAST_MACHINES = 100_000


def fit_per_machine(
    readings: DataFrame,
    features: Sequence[str],
    k: int = 3,
    n_rounds: int = 10,
    max_task_rows: int = MAX_TASK_ROWS,
    max_broadcast_machines: int = MAX_BROADCAST_MACHINES,
) -> DataFrame:
    """Run ``n_rounds`` k-means iterations and return one row per machine and centre. Replayed rows are deduplicated.

    Each machine's centres are initialised from its ``k`` distinct vectors with the lowest ``reading_id``.
    """
    small_df, large_df, can_broadcast = _split_by_machine_size(
        readings, features, max_task_rows, max_broadcast_machines
    )

    def fit_machine(group: pa.Table) -> pa.Table:
        _, points = kernels.deduplicate_readings(group, features)
        centers, n_points, thresholds = kernels.fit_kmeans_from_first_k(
            points, k, n_rounds, NOISE_FLOOR
        )
        return pa.table(
            {
                "machine_id": pa.repeat(group["machine_id"][0], len(centers)),
                "cluster_no": np.arange(len(centers), dtype=np.int32),
                "center": centers.tolist(),
                "n_points": n_points,
                "threshold": pa.array(thresholds, mask=n_points == 0),
            }
        )

    small_machine_models = small_df.groupBy("machine_id").applyInArrow(
        fit_machine, MACHINE_MODEL_SCHEMA
    )
    if large_df is None:
        return small_machine_models
    with cached(without_replays(large_df)) as points:
        return small_machine_models.unionByName(
            _fit_distributed(points, features, k, n_rounds, can_broadcast).drop(
                "n_rows"
            )
        )


def find_per_machine_outliers(
    readings: DataFrame,
    features: Sequence[str],
    k: int = 3,
    n_rounds: int = 10,
    multiplier: float = DEFAULT_RULE.multiplier,
    max_task_rows: int = MAX_TASK_ROWS,
    max_broadcast_machines: int = MAX_BROADCAST_MACHINES,
) -> DataFrame:
    """Return readings whose distance to their machine's nearest centre exceeds ``multiplier`` times its threshold.

    Uses the same models as :func:`fit_per_machine`. A small machine is fitted and scored in the same
    task, with no further shuffle. Replayed rows are deduplicated.
    """
    small_df, large_df, can_broadcast = _split_by_machine_size(
        readings, features, max_task_rows, max_broadcast_machines
    )

    def find_machine_outliers(group: pa.Table) -> pa.Table:
        reading_ids, points = kernels.deduplicate_readings(group, features)
        centers, _, thresholds = kernels.fit_kmeans_from_first_k(
            points, k, n_rounds, NOISE_FLOOR
        )
        labels, sq_distances = kernels.find_nearest_centers(points, centers)
        distances = np.sqrt(sq_distances)
        columns = {
            "reading_id": reading_ids,
            "machine_id": pa.repeat(group["machine_id"][0], len(points)),
            "cluster_no": labels,
            "distance": distances,
            "threshold": thresholds[labels],
        }
        return pa.table(columns).filter(
            (distances >= NOISE_FLOOR) & (distances > multiplier * thresholds[labels])
        )

    small_machine_outliers = small_df.groupBy("machine_id").applyInArrow(
        find_machine_outliers, _FLAGGED_SCHEMA
    )
    if large_df is None:
        return small_machine_outliers
    with cached(without_replays(large_df)) as points:
        centers = _fit_distributed(points, features, k, n_rounds, can_broadcast)
    models = centers.groupBy("machine_id", "n_rows").agg(
        _collect_by_cluster_no("center").alias("centers"),
        _collect_by_cluster_no("threshold").alias("thresholds"),
    )
    large_machine_outliers = (
        _with_nearest_machine_center(
            _join_machine_models(large_df.drop("n_rows"), models, can_broadcast),
            features,
            k,
        )
        .withColumn("threshold", zeroifnull(get("thresholds", "cluster_no")))
        .filter(col("distance") > multiplier * col("threshold"))
    )
    return small_machine_outliers.unionByName(
        large_machine_outliers.select(*small_machine_outliers.columns).distinct()
    )


def _split_by_machine_size(
    readings: DataFrame,
    features: Sequence[str],
    max_task_rows: int,
    max_broadcast_machines: int,
) -> tuple[DataFrame, DataFrame | None, bool]:
    """Split the usable readings by each machine's row count.

    Returns the rows of small machines, the rows of large machines with ``n_rows`` (None if there are
    none), and whether the large machines' models can be broadcast.
    """
    scorable = (
        filter_scorable(readings, features)
        .filter("machine_id IS NOT NULL")
        .select("machine_id", "reading_id", *features)
    )
    is_large = col("n_rows") > max_task_rows
    # Including unusable rows gives a safe upper bound and only scans one column.
    row_counts = (
        readings.filter("machine_id IS NOT NULL")
        .groupBy("machine_id")
        .agg(count("*").alias("n_rows"))
    )
    row_counts = checkpoint_to_shared_folder(row_counts)
    n_large = row_counts.filter(is_large).count()
    if n_large == 0:
        return scorable, None, True
    can_broadcast = n_large <= max_broadcast_machines
    if can_broadcast:
        with_counts = scorable.join(
            broadcast(row_counts.filter(is_large)), "machine_id", "left"
        ).fillna({"n_rows": 0})
    else:
        with_counts = join_skewed_groups(scorable, row_counts, ["machine_id"], "n_rows")
    return (
        with_counts.filter(~is_large).drop("n_rows"),
        with_counts.filter(is_large),
        can_broadcast,
    )


def _join_machine_models(
    points: DataFrame, models: DataFrame, can_broadcast: bool
) -> DataFrame:
    if can_broadcast:
        return points.join(broadcast(models), "machine_id")
    return join_skewed_groups(points, models, ["machine_id"], "n_rows")


def _fit_distributed(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    n_rounds: int,
    can_broadcast: bool,
) -> DataFrame:
    """Fit per-machine models using joins and aggregations.

    ``points`` must have each machine's row count in ``n_rows``. Only the centres are checkpointed between iterations.
    """
    centers = (
        points.groupBy("machine_id", "n_rows", *features)
        .agg(F.min("reading_id").alias("reading_id"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("machine_id").orderBy("reading_id")),
        )
        .filter(col("place") <= k)
        .withColumns({"cluster_no": col("place") - 1, "center": array(*features)})
    )
    points = points.select("machine_id", *features)
    for _ in range(n_rounds):
        cluster_stats = _with_cluster_stats(points, centers, features, k, can_broadcast)
        centers = cluster_stats.withColumn("center", coalesce("mean", "center"))
    final_stats = _with_cluster_stats(
        points, centers, features, k, can_broadcast
    ).fillna({"n_points": 0})
    return checkpoint_to_shared_folder(
        final_stats.select(
            "machine_id", "n_rows", "cluster_no", "center", "n_points", "threshold"
        )
    )


def _with_cluster_stats(
    points: DataFrame,
    centers: DataFrame,
    features: Sequence[str],
    k: int,
    can_broadcast: bool,
) -> DataFrame:
    """Return ``centers`` with the ``n_points``, ``threshold`` and ``mean`` of the points assigned to each."""
    models = checkpoint_to_shared_folder(
        centers.groupBy("machine_id", "n_rows").agg(
            _collect_by_cluster_no("center").alias("centers")
        )
    )
    cluster_stats = (
        _with_nearest_machine_center(
            _join_machine_models(points, models, can_broadcast), features, k
        )
        .groupBy("machine_id", "cluster_no")
        .agg(
            count("*").alias("n_points"),
            avg("distance").alias("threshold"),
            array(*map(avg, features)).alias("mean"),
        )
    )
    exploded_centers = models.select(
        "machine_id", "n_rows", posexplode("centers").alias("cluster_no", "center")
    )
    return exploded_centers.join(cluster_stats, ["machine_id", "cluster_no"], "left")


def _collect_by_cluster_no(col_name: str) -> Column:
    """Collect a column over a machine's few centres into an array ordered by ``cluster_no``."""
    return sort_array(collect_list(struct("cluster_no", col_name)))[col_name]


def _with_nearest_machine_center(
    points: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Add ``cluster_no`` and ``distance`` for the nearest of up to ``k`` centres in each row's ``centers`` array."""
    center_cols = {f"_center_{i}": get("centers", i) for i in range(k)}
    min_sq_distance = array_min("_squares")
    cluster_no = (array_position("_squares", min_sq_distance) - 1).cast("int")
    return (
        points.withColumns(center_cols)
        .withColumn(
            "_squares",
            array(*(squared_distance(features, center) for center in center_cols)),
        )
        .select(
            *points.columns,
            with_pushdown_barrier(
                cluster_no=cluster_no,
                distance=zero_if_negligible(sqrt(min_sq_distance)),
            ),
        )
    )
