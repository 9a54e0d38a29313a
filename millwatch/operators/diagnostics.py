"""Diagnostics for model fit and the effect of model settings on alerts.

All results have only a few rows per cluster and are computed with map-side partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    posexplode,
    sort_array,
    sqrt,
    to_date,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from millwatch.functions.numbers import array_literal, population_variance, total
from millwatch.functions.records import explode_records, make_struct
from millwatch.functions.vectors import squared_distances, standardize_features
from millwatch.model import DEFAULT_RULE, Model, Rule
from millwatch.operators.scoring import (
    applied_threshold,
    exceeds_threshold,
    lookup_by_cluster,
)
from millwatch.runtime import create_small_dataframe


def sweep_rules(assigned: DataFrame, model: Model, rules: Sequence[Rule]) -> DataFrame:
    """Count the readings and machines that each rule would flag, in a single scan."""
    anomaly_counts = array(
        *(count_if(exceeds_threshold(model, rule)) for rule in rules)
    )
    per_machine = (
        assigned.groupBy("machine_id")
        .agg(count("*").alias("n_scored"), anomaly_counts.alias("flags"))
        .select(
            "machine_id",
            "n_scored",
            posexplode("flags").alias("rule_no", "n_anomalies"),
        )
    )
    per_rule = per_machine.groupBy("rule_no").agg(
        F.sum("n_scored").alias("n_scored"),
        F.sum("n_anomalies").alias("n_anomalies"),
        count(when(col("n_anomalies") > 0, col("machine_id"))).alias("n_machines"),
    )
    rule_table = create_small_dataframe(
        assigned.sparkSession,
        [(rule_no, rule.scope, rule.multiplier) for rule_no, rule in enumerate(rules)],
        "rule_no int, threshold_scope string, multiplier double",
    )
    return rule_table.join(per_rule, "rule_no", "left").drop("rule_no").fillna(0)


def compare_cluster_assignments(paired_scores: DataFrame) -> DataFrame:
    """Count readings, shared alerts and single-model alerts for each pair of live and candidate clusters."""
    live = col("live_anomaly")
    candidate = col("candidate_anomaly")
    n_readings = count("*")
    return paired_scores.groupBy("live_cluster", "candidate_cluster").agg(
        n_readings.alias("n_readings"),
        (n_readings / F.sum(n_readings).over(Window.partitionBy("live_cluster"))).alias(
            "live_share"
        ),
        count_if(live & candidate).alias("n_both"),
        count_if(live & ~candidate).alias("n_live_only"),
        count_if(candidate & ~live).alias("n_candidate_only"),
    )


def compute_daily_drift(scored: DataFrame, model: Model) -> DataFrame:
    """Return size, alert count and the ratio of mean distance to stored threshold, per date and cluster."""
    return (
        scored.filter("read_at IS NOT NULL")
        .groupBy(to_date("read_at").alias("read_date"), "cluster_no")
        .agg(
            count("*").alias("n_points"),
            count_if("is_anomaly").alias("n_anomalies"),
            avg("distance").alias("mean_distance"),
        )
        .withColumn(
            "day_share",
            col("n_points") / F.sum("n_points").over(Window.partitionBy("read_date")),
        )
        .withColumn(
            "drift_ratio",
            try_divide(
                "mean_distance", applied_threshold(model, Rule(scope="assigned"))
            ),
        )
        .select(
            "read_date",
            "cluster_no",
            "n_points",
            "n_anomalies",
            "day_share",
            "mean_distance",
            "drift_ratio",
        )
    )


def profile_clusters(
    assigned: DataFrame, model: Model, features: Sequence[str]
) -> DataFrame:
    """Return the stored centre and the readings' mean, stddev and range per cluster and feature, in model units."""
    center = lookup_by_cluster(model.centers)
    profiles = (
        make_struct(
            feature=name,
            n_points=count("*"),
            center_value=center[axis],
            mean_value=avg(name),
            stddev_value=sqrt(population_variance(name)),
            min_value=F.min(name),
            max_value=F.max(name),
        ).alias(name)
        for axis, name in enumerate(features)
    )
    per_cluster = (
        _standardize_readings(assigned, model, features)
        .groupBy("cluster_no")
        .agg(*profiles)
    )
    return per_cluster.select("cluster_no", explode_records(features))


def compute_silhouettes(
    assigned: DataFrame, model: Model, features: Sequence[str]
) -> DataFrame:
    """Return each cluster's ``cost`` and exact mean silhouette score, using squared Euclidean distance.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance, so two scans suffice and no pairwise comparison is needed.
    """
    points = _standardize_readings(assigned, model, features)
    size_and_cost = [
        count("*").alias("n_points"),
        F.sum(col("distance") * col("distance")).alias("cost"),
    ]
    moments = [
        array(*map(avg, features)).alias("mean"),
        total(map(var_pop, features)).alias("variance"),
    ]
    clusters = points.groupBy("cluster_no").agg(*size_and_cost, *moments).collect()
    if len(clusters) < 2:
        rows = [(row.cluster_no, row.n_points, row.cost, None) for row in clusters]
        return create_small_dataframe(
            points.sparkSession,
            rows,
            "cluster_no int, n_points bigint, cost double, silhouette double",
        )

    # Add the variance by treating its square root as an extra coordinate that is 0 for every point.
    mean_squares = squared_distances(
        [*features, "zero"], [[*row.mean, math.sqrt(row.variance)] for row in clusters]
    )
    index_by_cluster = {row.cluster_no: index for index, row in enumerate(clusters)}
    index = lookup_by_cluster(
        [index_by_cluster.get(cluster_no) for cluster_no in range(len(model.centers))]
    ).cast("int")
    # Exclude each point from the mean over its own cluster; the factor is null for singleton clusters.
    leave_one_out = array_literal(
        row.n_points / (row.n_points - 1) if row.n_points > 1 else None
        for row in clusters
    )
    own, ranked, a, b = map(col, ("own", "ranked", "a", "b"))
    return (
        points.withColumn("zero", lit(0.0))
        .withColumn("squares", mean_squares)
        .withColumns({"own": col("squares")[index], "ranked": sort_array("squares")})
        .withColumns(
            {
                "a": own * leave_one_out[index],
                "b": when(ranked[0] == own, ranked[1]).otherwise(ranked[0]),
            }
        )
        .groupBy("cluster_no")
        .agg(
            *size_and_cost,
            avg(zeroifnull(try_divide(b - a, greatest(a, b)))).alias("silhouette"),
        )
    )


def audit_models(centers: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per model in either table, with missing and orphaned threshold counts and a ``status``."""
    n_centers = count("center")
    n_thresholds = count("threshold")
    n_orphans = count_if(isnull("center"))
    status = (
        when(n_centers == 0, "no_centers")
        .when(n_thresholds == 0, "no_thresholds")
        .when(n_orphans > 0, "stale_thresholds")
        .when(
            count_if((col("cluster_no") == 0) & (col("threshold") > 0)) == 0,
            "zero_limit",
        )
        .otherwise("ok")
    )
    return (
        centers.join(thresholds, ["model_name", "cluster_no"], "full")
        .groupBy("model_name")
        .agg(
            n_centers.cast("int").alias("n_centers"),
            F.max(array_size("center")).alias("n_features"),
            n_thresholds.cast("int").alias("n_thresholds"),
            count_if(isnull("threshold")).cast("int").alias("n_missing"),
            n_orphans.cast("int").alias("n_orphans"),
            status.alias("status"),
        )
    )


def compute_effective_limits(
    model_rows: DataFrame, multiplier: float = DEFAULT_RULE.multiplier
) -> DataFrame:
    """Return each centre in a registry table with its threshold and its model's ``anomaly_limit`` (0 if missing)."""
    model_window = Window.partitionBy("model_name")
    cluster0_threshold = F.max(when(col("cluster_no") == 0, col("threshold"))).over(
        model_window
    )
    return model_rows.filter("center IS NOT NULL").select(
        "model_name",
        "cluster_no",
        "center",
        count("*").over(model_window).cast("int").alias("n_centers"),
        zeroifnull("threshold").alias("threshold"),
        (multiplier * zeroifnull(cluster0_threshold)).alias("anomaly_limit"),
    )


def _standardize_readings(
    readings: DataFrame, model: Model, features: Sequence[str]
) -> DataFrame:
    return readings.withColumns(
        dict(zip(features, standardize_features(features, model.scaling)))
    )
