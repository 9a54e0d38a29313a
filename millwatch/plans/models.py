"""Maintenance jobs for saved models: consistency checks, fit diagnostics and threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millwatch.model import SCOPES, Rule
from millwatch.operators import diagnostics, thresholds
from millwatch.operators.scoring import score_live_and_candidate
from millwatch.plans.history import read_scored_history, read_usable_history
from millwatch.runtime import new_run_folder
from millwatch.sensors import PLC
from millwatch.settings import CANDIDATE_MODEL, LIVE_MODEL
from millwatch.sources.sinks import write_result
from millwatch.sources.tables import (
    Data,
    read_model_tables,
    read_model,
    read_models,
    get_or_init_registry,
)


def registry_load(
    spark: SparkSession, data_dir: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Save all models to a registry and reload them, with the effective thresholds used for scoring."""
    registry = get_or_init_registry(
        spark, data_dir, f"{output_dir or new_run_folder(spark, 'registry')}/models"
    )
    return diagnostics.compute_effective_limits(registry.table())


def registry_audit(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Check saved centres and thresholds for consistency, since interrupted training can leave them out of sync."""
    return diagnostics.audit_models(*read_model_tables(spark, data_dir))


def cluster_thresholds(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute a model's mean distances from landed readings, and save them as one Parquet file."""
    means = thresholds.mean_distances(read_scored_history(spark, data_dir, model_name))
    return write_result(
        means.coalesce(1),
        output_dir or new_run_folder(spark, "thresholds"),
        "thresholds",
    )


def percentile_thresholds(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Compute exact per-cluster distance percentiles, as thresholds that are more robust to outliers than a mean."""
    percentiles = thresholds.exact_percentiles(
        read_scored_history(spark, data_dir, model_name), [50, 95, 99, 100]
    )
    return percentiles.withColumnRenamed("p100_distance", "max_distance")


def threshold_clipping(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Recompute a model's thresholds, iteratively excluding outliers from each mean until it converges."""
    return thresholds.clipped_mean_distances(
        read_scored_history(spark, data_dir, model_name)
    )


def approx_distance_quantiles(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Estimate daily distance quantiles per cluster, to monitor the upper tail that triggers alerts."""
    return thresholds.daily_quantile_estimates(
        read_scored_history(spark, data_dir, model_name), [500, 900, 990]
    )


def multiplier_sweep(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    multipliers: Sequence[float] = (1, 1.5, 2, 2.5, 3, 4, 5, 8),
) -> DataFrame:
    """Count the alerts that each multiplier would raise under each threshold scope."""
    model = read_model(spark, data_dir, model_name)
    rules = [Rule(multiplier, scope) for scope in SCOPES for multiplier in multipliers]
    return diagnostics.sweep_rules(
        read_scored_history(spark, data_dir, model), model, rules
    )


def model_comparison(
    spark: SparkSession,
    data_dir: Data,
    *,
    live_name: str = LIVE_MODEL,
    candidate_name: str = CANDIDATE_MODEL,
) -> DataFrame:
    """Compare the cluster assignments and alerts of a candidate model with those of the deployed model."""
    models = read_models(spark, data_dir, live_name, candidate_name)
    return diagnostics.compare_cluster_assignments(
        score_live_and_candidate(
            read_usable_history(spark, data_dir), *models, PLC.features
        )
    )


def cluster_drift_daily(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Track each cluster's daily size, mean distance and alerts, to detect when retraining is needed."""
    model = read_model(spark, data_dir, model_name)
    return diagnostics.compute_daily_drift(
        read_scored_history(spark, data_dir, model), model
    )


def cluster_feature_profiles(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Compute summary statistics for every feature in each cluster, alongside the stored centre."""
    model = read_model(spark, data_dir, model_name)
    return diagnostics.profile_clusters(
        read_scored_history(spark, data_dir, model), model, PLC.features
    )


def cluster_silhouette(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Compute silhouette scores over the full history, to measure cluster cohesion and separation."""
    model = read_model(spark, data_dir, model_name)
    return diagnostics.compute_silhouettes(
        read_scored_history(spark, data_dir, model), model, PLC.features
    )
