"""Outlier detection using baselines computed from the scored data instead of stored thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    sqrt,
    try_divide,
    zeroifnull,
)

from millwatch.functions.numbers import population_variance
from millwatch.functions.records import with_pushdown_barrier
from millwatch.functions.vectors import squared_norm
from millwatch.model import DEFAULT_RULE
from millwatch.operators.skew import join_skewed_groups
from millwatch.runtime import checkpoint_to_shared_folder


def find_machine_baseline_outliers(
    assigned: DataFrame, multiplier: float = DEFAULT_RULE.multiplier
) -> DataFrame:
    """Return readings whose distance exceeds ``multiplier`` times ``baseline``, the mean per machine and cluster."""
    group_cols = ["machine_id", "cluster_no"]
    # Checkpoint the projected rows so that the readings are scanned and scored only once.
    readings = checkpoint_to_shared_folder(
        assigned.select("reading_id", *group_cols, "distance").dropna().distinct()
    )
    baselines = readings.groupBy(*group_cols).agg(
        avg("distance").alias("baseline"), count("*").alias("n_baseline")
    )
    return (
        join_skewed_groups(readings, baselines, group_cols, "n_baseline")
        .filter(col("distance") > multiplier * col("baseline"))
        # In groups of at most `multiplier` rows, a reading can exceed the limit only through rounding error.
        .filter(col("n_baseline") > multiplier)
        .select(*readings.columns, "baseline", "n_baseline")
    )


def find_cluster_spread_outliers(
    assigned: DataFrame,
    features: Sequence[str],
    multiplier: float = DEFAULT_RULE.multiplier,
) -> DataFrame:
    """Return readings that are outliers after standardizing each feature within its cluster.

    ``scaled_distance`` is the norm of the standardized vector and ``scaled_threshold`` is its mean
    over the cluster. Both broadcast tables have one row per cluster.
    """
    id_cols = ["reading_id", "machine_id", "cluster_no"]
    # All three uses of this DataFrame reuse the same shuffle output.
    readings = (
        assigned.filter("cluster_no IS NOT NULL").select(*id_cols, *features).distinct()
    )
    cluster_stats = readings.groupBy("cluster_no").agg(
        *(avg(name).alias(f"{name}_mean") for name in features),
        *(sqrt(population_variance(name)).alias(f"{name}_stddev") for name in features),
    )
    z_scores = {
        name: zeroifnull(try_divide(col(name) - col(f"{name}_mean"), f"{name}_stddev"))
        for name in features
    }
    scaled = (
        readings.join(broadcast(cluster_stats), "cluster_no")
        .withColumns(z_scores)
        .select(
            *id_cols,
            with_pushdown_barrier(
                scaled_distance=sqrt(squared_norm(map(col, z_scores)))
            ),
        )
    )
    thresholds = scaled.groupBy("cluster_no").agg(
        avg("scaled_distance").alias("scaled_threshold")
    )
    return (
        scaled.join(broadcast(thresholds), "cluster_no")
        .filter(col("scaled_distance") > multiplier * col("scaled_threshold"))
        .select(*scaled.columns, "scaled_threshold")
    )
