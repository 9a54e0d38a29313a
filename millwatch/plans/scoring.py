"""Batch jobs that score historical readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from millwatch.functions.vectors import standardize_features
from millwatch.model import DEFAULT_RULE, Rule
from millwatch.operators import baselines, scoring
from millwatch.operators.changes import compute_changeset
from millwatch.operators.faults import cluster_fault_types
from millwatch.operators.label_centers import match_nearest_label_center
from millwatch.operators.machine_models import find_per_machine_outliers
from millwatch.operators.machines import top_n_anomalies
from millwatch.operators.nearest import ranked_center_distances
from millwatch.operators.neighbours import find_nearest_neighbours
from millwatch.operators.parsing import is_usable, parse_readings
from millwatch.operators.sequences import find_rolling_baseline_anomalies
from millwatch.plans.history import read_scored_history, read_usable_history
from millwatch.runtime import new_run_folder, spread
from millwatch.sensors import PI, PLC, Sensor
from millwatch.settings import CANDIDATE_MODEL, FINE_MODEL, LIVE_MODEL, PI_MODEL
from millwatch.sources.sinks import write_result
from millwatch.sources.tables import (
    Data,
    read_landed_readings,
    read_all_models,
    read_model,
    read_models,
    read_table,
    stored_anomaly_table,
)


def score_readings(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    multiplier: float = DEFAULT_RULE.multiplier,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the landed PLC readings with the streaming job's rule and return each with its anomaly flag.

    Rows that cannot be scored are quarantined in the ``unscorable_readings`` table, along with the reason.
    """
    return _score_landed(spark, data_dir, PLC, model_name, Rule(multiplier), output_dir)


def score_pi_readings(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = PI_MODEL,
    multiplier: float = DEFAULT_RULE.multiplier,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the landed sensor-board readings with their own model, using the same logic as for PLC readings."""
    return _score_landed(spark, data_dir, PI, model_name, Rule(multiplier), output_dir)


def center_distances(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Return the distance from each reading to each of a model's cluster centres, ranked nearest first."""
    model = read_model(spark, data_dir, model_name)
    model.require_features(PLC.features)
    scaled_features = standardize_features(PLC.features, model.scaling)
    ranked = ranked_center_distances(
        read_landed_readings(spark, data_dir, PLC), model.centers, scaled_features
    )
    return ranked.select("reading_id", "cluster_no", "distance", "nearness_rank")


def nearest_center(
    spark: SparkSession, data_dir: Data, *, model_name: str = FINE_MODEL
) -> DataFrame:
    """Predict each landed reading's cluster and distance; both are null for unscorable readings."""
    model = read_model(spark, data_dir, model_name)
    assignments = scoring.assign_clusters(
        read_landed_readings(spark, data_dir, PLC), model, PLC.features
    )
    return assignments.select("reading_id", "machine_id", "cluster_no", "distance")


def score_own_cluster(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Detect anomalies using the assigned cluster's threshold, marking those that cluster 0's threshold also flags."""
    model = read_model(spark, data_dir, model_name)
    anomalies = read_scored_history(
        spark, data_dir, model, Rule(scope="assigned")
    ).filter("is_anomaly")
    also_by_cluster0 = scoring.exceeds_threshold(model, DEFAULT_RULE).alias(
        "also_by_cluster0"
    )
    return anomalies.select(
        "reading_id",
        "machine_id",
        "cluster_no",
        "distance",
        "threshold",
        also_by_cluster0,
    )


def score_all_models(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Count readings and anomalies per cluster for every saved PLC model, in a single scan of the history."""
    models = [
        model
        for model in read_all_models(spark, data_dir).values()
        if model.n_features == len(PLC.features)
    ]
    return scoring.summarize_model_scores(
        read_landed_readings(spark, data_dir, PLC), models, PLC.features
    )


def anomaly_preview(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL, n: int = 20
) -> DataFrame:
    """Return the top ``n`` historical anomalies by distance, for operator review."""
    top_anomalies = top_n_anomalies(
        read_scored_history(spark, data_dir, model_name).filter("is_anomaly"), n
    )
    features = array(*PLC.features).alias("features")
    return top_anomalies.select(
        "anomaly_rank",
        "reading_id",
        "machine_id",
        "read_at",
        features,
        "cluster_no",
        "distance",
    )


def anomaly_feature_attribution(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Attribute each anomaly to the feature that contributes most to its distance."""
    model = read_model(spark, data_dir, model_name)
    anomalies = scoring.without_replays(
        read_scored_history(spark, data_dir, model).filter("is_anomaly")
    )
    return scoring.with_attribution(anomalies, model, PLC.features).select(
        "reading_id",
        "machine_id",
        "cluster_no",
        "distance",
        "deviations",
        "top_feature",
        "top_share",
    )


def anomaly_fault_types(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL, k: int = 6
) -> DataFrame:
    """Cluster historical anomalies into recurring fault types by their direction from the assigned centre."""
    model = read_model(spark, data_dir, model_name)
    anomalies = scoring.without_replays(
        read_scored_history(spark, data_dir, model).filter("is_anomaly")
    )
    return cluster_fault_types(
        scoring.with_attribution(anomalies, model, PLC.features), len(PLC.features), k
    )


def similar_past_anomalies(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL, n: int = 3
) -> DataFrame:
    """For each anomaly on the PLC topic, return the ``n`` nearest historical anomalies with machine and timestamp."""
    model = read_model(spark, data_dir, model_name)
    messages = spread(read_table(spark, data_dir, "plc_messages")).select(
        "message_id", "payload"
    )
    new_anomalies = scoring.score(
        parse_readings(messages, PLC).filter(is_usable()), model, PLC.features
    ).filter("is_anomaly")
    past_anomalies = scoring.without_replays(
        read_scored_history(spark, data_dir, model).filter("is_anomaly")
    )
    return find_nearest_neighbours(
        new_anomalies.select("message_id", "item_no", *PLC.features),
        past_anomalies.select("reading_id", "machine_id", "read_at", *PLC.features),
        PLC.features,
        n,
    )


def machine_baseline_anomalies(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Detect anomalies against each machine's mean distance, so the threshold adapts to its noise level."""
    return baselines.find_machine_baseline_outliers(
        read_scored_history(spark, data_dir, model_name)
    )


def machine_model_anomalies(
    spark: SparkSession, data_dir: Data, *, k: int = 3
) -> DataFrame:
    """Detect anomalies with per-machine models, catching operating modes that are normal only for other machines."""
    return find_per_machine_outliers(
        read_landed_readings(spark, data_dir, PLC), PLC.features, k
    )


def rolling_baseline_anomalies(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Detect sudden deviations from each machine's previous 20 readings, a baseline that adapts to gradual drift."""
    return find_rolling_baseline_anomalies(
        read_scored_history(spark, data_dir, model_name),
        unscored=read_usable_history(spark, data_dir),
    )


def score_spread_scaled(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Standardize features per cluster to detect faults in small-range sensors that unscaled distances miss."""
    return baselines.find_cluster_spread_outliers(
        read_scored_history(spark, data_dir, model_name), PLC.features
    )


def wide_vector_nearest_center(
    spark: SparkSession, data_dir: Data, *, width: int = 64
) -> DataFrame:
    """Apply nearest-centre scoring to high-dimensional vectors in an array column, with one centre per label."""
    return match_nearest_label_center(read_table(spark, data_dir, "embeddings"), width)


def rescore_history_merge(
    spark: SparkSession,
    data_dir: Data,
    *,
    live_name: str = LIVE_MODEL,
    candidate_name: str = CANDIDATE_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Rescore the history with the candidate model, merge into the anomaly table and return a change report.

    If the table does not exist, it is seeded with the live model's anomalies. Only changed rows are
    merged, so the job is idempotent and can be interrupted and rerun at any point.
    """
    output_dir = output_dir or new_run_folder(spark, "rescoring")
    live, candidate = read_models(spark, data_dir, live_name, candidate_name)
    model_scores = scoring.score_live_and_candidate(
        read_usable_history(spark, data_dir), live, candidate, PLC.features
    )
    anomalies = model_scores.filter("live_anomaly OR candidate_anomaly").drop(
        "read_at", *PLC.features
    )
    rescored = write_result(scoring.without_replays(anomalies), output_dir, "rescored")

    def get_scores(role: str) -> DataFrame:
        return rescored.withColumnsRenamed(
            {f"{role}_cluster": "cluster_no", f"{role}_distance": "distance"}
        )

    table = stored_anomaly_table(spark, f"{output_dir}/anomalies")
    table.seed(get_scores("live").filter("live_anomaly"))
    changes = compute_changeset(
        table.read(),
        get_scores("candidate").filter("candidate_anomaly"),
        ["reading_id"],
    )
    table.write(changes, table.next_batch_id())

    change_kind = (
        when(~col("live_anomaly"), "insert")
        .when(~col("candidate_anomaly"), "delete")
        .otherwise("update")
    )
    report = get_scores("candidate").withColumns(
        {"change_kind": change_kind, "old_distance": col("live_distance")}
    )
    return report.select(
        "reading_id",
        "machine_id",
        "change_kind",
        "old_distance",
        "cluster_no",
        "distance",
    )


def _score_landed(
    spark: SparkSession,
    data_dir: Data,
    sensor: Sensor,
    model_name: str,
    rule: Rule,
    output_dir: str | None,
) -> DataFrame:
    readings = read_landed_readings(spark, data_dir, sensor)
    features = sensor.features
    model = read_model(spark, data_dir, model_name)
    scored = scoring.score(
        scoring.filter_scorable(readings, features), model, features, rule
    )
    unscorable = scoring.filter_unscorable(readings, features)
    write_result(
        unscorable,
        output_dir or new_run_folder(spark, "scoring"),
        "unscorable_readings",
    )
    feature_array = array(*features).alias("features")
    return scored.select(
        "reading_id",
        "machine_id",
        feature_array,
        "cluster_no",
        "distance",
        "threshold",
        "is_anomaly",
    )
