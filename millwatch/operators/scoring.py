"""Anomaly scoring for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    try_divide,
)

from millwatch.functions.numbers import all_finite, array_literal
from millwatch.functions.records import first_match
from millwatch.functions.vectors import squared_norm, standardize_features
from millwatch.model import DEFAULT_RULE, Model, Rule
from millwatch.operators.nearest import nearest_center_per_set, with_nearest_center
from millwatch.runtime import create_small_dataframe


def filter_scorable(readings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the readings whose features are all finite."""
    return readings.filter(all_finite(features))


def filter_unscorable(readings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the readings that cannot be scored, with a ``reason`` of ``missing_field`` or ``non_finite``."""
    reason = first_match(
        (isnull(name), "missing_field") for name in features
    ).otherwise("non_finite")
    return readings.filter(~all_finite(features).eqNullSafe(True)).withColumn(
        "reason", reason
    )


def without_replays(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by ``reading_id``. Duplicates are combined map-side before the shuffle."""
    return readings.dropDuplicates(["reading_id"])


def assign_clusters(
    readings: DataFrame, model: Model, features: Sequence[str]
) -> DataFrame:
    """Add ``cluster_no`` and ``distance`` using ``model``; both are null for unscorable readings."""
    model.require_features(features)
    return with_nearest_center(
        readings, model.centers, standardize_features(features, model.scaling)
    )


def lookup_by_cluster(values: Sequence) -> Column:
    """Look up the element of ``values`` at index ``cluster_no``."""
    return array_literal(values)[col("cluster_no")]


def applied_threshold(model: Model, rule: Rule) -> Column:
    """Return the threshold that ``rule`` applies to a reading with an assigned cluster."""
    thresholds = rule.thresholds(model)
    return (
        lit(float(thresholds[0]))
        if rule.scope == "cluster0"
        else lookup_by_cluster(thresholds)
    )


def exceeds_threshold(model: Model, rule: Rule) -> Column:
    """Return whether a reading with an assigned cluster is anomalous under ``rule``."""
    return col("distance") > rule.multiplier * applied_threshold(model, rule)


def score(
    readings: DataFrame,
    model: Model,
    features: Sequence[str],
    rule: Rule = DEFAULT_RULE,
) -> DataFrame:
    """Add ``cluster_no``, ``distance``, ``threshold`` and ``is_anomaly`` (null if unscorable)."""
    return assign_clusters(readings, model, features).withColumns(
        {
            "threshold": applied_threshold(model, rule),
            "is_anomaly": exceeds_threshold(model, rule),
        }
    )


def score_live_and_candidate(
    readings: DataFrame,
    live: Model,
    candidate: Model,
    features: Sequence[str],
    rule: Rule = DEFAULT_RULE,
) -> DataFrame:
    """Add ``live_cluster``, ``live_distance``, ``live_anomaly`` and the matching ``candidate_*`` columns."""
    for role, model in (("live", live), ("candidate", candidate)):
        column_mapping = {
            "cluster_no": f"{role}_cluster",
            "distance": f"{role}_distance",
            "is_anomaly": f"{role}_anomaly",
        }
        readings = (
            score(readings, model, features, rule)
            .drop("threshold")
            .withColumnsRenamed(column_mapping)
        )
    return readings


def with_attribution(
    assigned: DataFrame, model: Model, features: Sequence[str]
) -> DataFrame:
    """Attribute each distance to features: add ``deviations`` from the centre, ``top_feature`` and ``top_share``."""
    center = lookup_by_cluster(model.centers)
    deviations = [
        value - center[axis]
        for axis, value in enumerate(standardize_features(features, model.scaling))
    ]
    abs_deviations = [F.abs(col("deviations")[axis]) for axis in range(len(features))]
    max_deviation = col("_greatest")
    return (
        assigned.withColumn("deviations", array(*deviations))
        .withColumn("_greatest", array_max(array(*abs_deviations)))
        .withColumn(
            "top_feature",
            first_match(
                (deviation == max_deviation, name)
                for deviation, name in zip(abs_deviations, features)
            ),
        )
        .withColumn(
            "top_share",
            try_divide(max_deviation * max_deviation, squared_norm(abs_deviations)),
        )
        .drop("_greatest")
    )


def summarize_model_scores(
    readings: DataFrame,
    models: Sequence[Model],
    features: Sequence[str],
    multiplier: float = DEFAULT_RULE.multiplier,
) -> DataFrame:
    """Score readings against several models in one scan and return one row per model and cluster.

    ``n_points`` counts the cluster's readings, ``n_anomalies`` those above the model's cluster 0 limit
    and ``n_own_anomalies`` those above the cluster's own limit. The broadcast table has one row per centre.
    """
    for model in models:
        model.require_features(features)
    shared_rule = Rule(multiplier, "cluster0")
    per_cluster_rule = Rule(multiplier, "assigned")
    unscaled_models = [model for model in models if model.scaling is None]
    model_groups = [
        unscaled_models,
        *([model] for model in models if model.scaling is not None),
    ]
    cluster_limits = create_small_dataframe(
        readings.sparkSession,
        [
            (model_no, model.name, cluster_no, *limits)
            for model_no, model in enumerate(
                model for group in model_groups for model in group
            )
            for cluster_no, limits in enumerate(
                zip(shared_rule.limits(model), per_cluster_rule.limits(model))
            )
        ],
        "model_no int, model_name string, cluster_no int, shared_limit double, own_limit double",
    )
    # Add a placeholder row with a null distance per cluster so that empty clusters are reported too.
    distances = cluster_limits.withColumn("distance", lit(None).cast("double"))
    if models:
        nearest_center_exprs = [
            nearest_center_per_set(
                [model.centers for model in group],
                array(*standardize_features(features, group[0].scaling)),
            )
            for group in model_groups
            if group
        ]
        assignments = (
            filter_scorable(readings, features)
            .select(
                posexplode(concat(*nearest_center_exprs)).alias("model_no", "match")
            )
            .select("model_no", "match.*")
        )
        distances = distances.unionByName(
            assignments.join(broadcast(cluster_limits), ["model_no", "cluster_no"])
        )
    distance = col("distance")
    return distances.groupBy("model_name", "cluster_no").agg(
        count(distance).alias("n_points"),
        count_if(distance > col("shared_limit")).alias("n_anomalies"),
        count_if(distance > col("own_limit")).alias("n_own_anomalies"),
    )
