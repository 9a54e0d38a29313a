"""Model training jobs. Jobs that save a model publish it to the ``models`` registry in their output directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwatch.functions.clock import timestamp
from millwatch.model import Model, Scaling
from millwatch.operators import kmeans, seeding, training
from millwatch.operators.kmeans import CLUSTER_SCHEMA, Clustering, CenterSet
from millwatch.operators.machine_models import fit_per_machine
from millwatch.operators.scoring import filter_scorable, score
from millwatch.plans.history import read_usable_history
from millwatch.release import TRIAL_SCHEMA, retrain_and_release
from millwatch.runtime import cached, new_run_folder, create_small_dataframe
from millwatch.sensors import PI, PLC, Sensor
from millwatch.settings import FINE_MODEL, LIVE_MODEL, PI_MODEL, TrainingSettings
from millwatch.sources.registry import Registry
from millwatch.sources.sinks import write_result
from millwatch.sources.tables import (
    Data,
    read_landed_readings,
    read_model,
    get_or_init_registry,
    read_training_files,
)
from millwatch.trainer import TRAINED_SCHEMA, document_readings, train_from_documents


def train_plc_model(
    spark: SparkSession,
    data_dir: Data,
    *,
    input_dir: str | None = None,
    k: int = 6,
    max_rounds: int | None = None,
    registry_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the PLC model from JSON files, and save its centres and per-cluster mean distances."""
    output_dir = output_dir or new_run_folder(spark, "training")
    settings = TrainingSettings(
        registry_dir or f"{output_dir}/models", output_dir, k=k, max_rounds=max_rounds
    )
    return train_from_documents(
        read_training_files(spark, data_dir, input_dir), settings
    )


def retrain_and_replace_model(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    input_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain a model on the training files with a warm start, replace it and return the full registry table."""
    output_dir = output_dir or new_run_folder(spark, "retraining")
    registry = get_or_init_registry(spark, data_dir, f"{output_dir}/models")
    model = registry.load(model_name)
    model.require_features(PLC.features)
    with document_readings(
        read_training_files(spark, data_dir, input_dir), PLC, output_dir
    ) as readings:
        fitted, _ = kmeans.run_lloyd(
            training.training_points(readings, PLC.features, model.scaling),
            model.centers,
        )
    registry.publish(fitted.to_model(model_name, model.scaling))
    return registry.table().select("model_name", "cluster_no", "center", "threshold")


def kmeans_from_fixed_start(
    spark: SparkSession, data_dir: Data, *, k: int = 6, output_dir: str | None = None
) -> DataFrame:
    """Train a deterministic model on the history, using its first ``k`` distinct vectors as initial centres."""
    initial_centers = seeding.first_distinct_vectors(
        read_usable_history(spark, data_dir), PLC.features, k
    )
    fitted, n_rounds = kmeans.run_lloyd(
        _read_training_points(spark, data_dir), initial_centers
    )
    _publish_model(spark, output_dir, "plc_fixed_start", fitted)
    return create_small_dataframe(
        spark,
        [(*cluster, n_rounds) for cluster in fitted.clusters],
        f"{CLUSTER_SCHEMA}, n_rounds int",
    )


def kmeans_convergence_trace(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = FINE_MODEL,
    n_rounds: int = 10,
) -> DataFrame:
    """Return per-iteration convergence metrics for retraining a model, to help choose the number of iterations."""
    model = read_model(spark, data_dir, model_name)
    steps = kmeans.trace_iterations(
        _read_points_for_model(spark, data_dir, model), model.centers, n_rounds
    )
    rows = [
        (i, step.cost, sum(step.counts("n_moved")), step.max_shift)
        for i, step in enumerate(steps, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "round_no int, cost double, n_reassigned bigint, max_shift double"
    )


def farthest_first_centers(
    spark: SparkSession, data_dir: Data, *, k: int = 8
) -> DataFrame:
    """Select initial centres by deterministic farthest-first traversal and count the readings assigned to each."""
    with cached(
        read_usable_history(spark, data_dir).select("reading_id", *PLC.features)
    ) as readings:
        seeds = seeding.farthest_first(readings, PLC.features, k)
        counts = kmeans.evaluate_centers(
            readings.drop("reading_id"), [seed.center for seed in seeds]
        ).counts()
    return create_small_dataframe(
        spark,
        [
            (cluster_no, *seed, counts[cluster_no])
            for cluster_no, seed in enumerate(seeds)
        ],
        "cluster_no int, reading_id bigint, center array<double>, gap double, n_points bigint",
    )


def trimmed_retrain(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    n_rounds: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain on history that contains faults using trimmed k-means, which excludes anomalies from each update."""
    model = read_model(spark, data_dir, model_name)
    fitted = kmeans.run_trimmed_lloyd(
        _read_points_for_model(spark, data_dir, model), model.centers, n_rounds
    )
    _publish_model(spark, output_dir, f"{model_name}_trimmed", fitted, model.scaling)
    rows = [
        (
            cluster.cluster_no,
            cluster.center,
            cluster.n_points,
            n_inliers,
            cluster.threshold,
        )
        for cluster, n_inliers in zip(fitted.clusters, fitted.counts("n_kept"))
    ]
    schema = "cluster_no int, center array<double>, n_points bigint, n_kept bigint, threshold double"
    return create_small_dataframe(spark, rows, schema)


def per_machine_kmeans(
    spark: SparkSession, data_dir: Data, *, k: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Train a small model with its own thresholds for every machine, and save them as one table."""
    models = fit_per_machine(
        read_landed_readings(spark, data_dir, PLC), PLC.features, k
    )
    return write_result(
        models, output_dir or new_run_folder(spark, "training"), "machine_models"
    )


def choose_cluster_count(
    spark: SparkSession,
    data_dir: Data,
    *,
    min_k: int = 2,
    max_k: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a model for each ``k`` and save the one with the fewest clusters whose cost is within 25% of the lowest."""
    k_values = range(min_k, max_k + 1)
    fits = training.fit_many(_read_training_points(spark, data_dir), k_values)
    selected = training.select_smallest_adequate_fit(fits)
    _publish_model(spark, output_dir, "plc_chosen_count", selected)
    return create_small_dataframe(
        spark,
        [
            (
                k,
                cluster.cluster_no,
                cluster.center,
                cluster.n_points,
                fitted.cost,
                fitted is selected,
                fitted.n_points,
            )
            for k, fitted in zip(k_values, fits)
            for cluster in fitted.clusters
        ],
        "k int, cluster_no int, center array<double>, n_points bigint, model_cost double, is_chosen boolean, "
        "n_trained bigint",
    )


def train_best_of_starts(
    spark: SparkSession,
    data_dir: Data,
    *,
    k: int = 6,
    n_starts: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Train with several random initializations, save the lowest-cost model and report how anomaly counts vary."""
    points = _read_training_points(spark, data_dir)
    fits = training.fit_many(points, [k] * n_starts)
    anomaly_counts = kmeans.count_anomalies(points, fits)
    best_fit = min(fits, key=lambda fitted: fitted.cost)
    _publish_model(spark, output_dir, "plc_best_start", best_fit)
    return create_small_dataframe(
        spark,
        [
            (
                i + 1,
                *cluster,
                anomaly_counts[i][cluster.cluster_no],
                fitted.cost,
                fitted is best_fit,
                fitted.n_points,
            )
            for i, fitted in enumerate(fits)
            for cluster in fitted.clusters
        ],
        f"start_no int, {CLUSTER_SCHEMA}, n_anomalies bigint, model_cost double, is_best boolean, n_trained bigint",
    )


def train_standardized_model(
    spark: SparkSession, data_dir: Data, *, k: int = 6, output_dir: str | None = None
) -> DataFrame:
    """Train on standardized features, so that speed and viscosity do not dominate features with smaller ranges."""
    scaling = training.fit_scaling(_read_training_points(spark, data_dir))
    points = _read_training_points(spark, data_dir, scaling=scaling)
    fitted = training.fit(points, k)
    (anomaly_counts,) = kmeans.count_anomalies(points, [fitted])
    _publish_model(spark, output_dir, "plc_standardized", fitted, scaling)
    return create_small_dataframe(
        spark,
        [
            (*cluster, n, scaling.means, scaling.stddevs, fitted.n_points)
            for cluster, n in zip(fitted.clusters, anomaly_counts)
        ],
        f"{CLUSTER_SCHEMA}, n_anomalies bigint, feature_means array<double>, feature_stddevs array<double>, "
        "n_trained bigint",
    )


def train_pi_model(
    spark: SparkSession, data_dir: Data, *, k: int = 4, output_dir: str | None = None
) -> DataFrame:
    """Train an anomaly detection model on the landed sensor-board readings."""
    fitted = training.fit(_read_training_points(spark, data_dir, PI), k)
    _publish_model(spark, output_dir, PI_MODEL, fitted)
    return create_small_dataframe(
        spark,
        [(*cluster, fitted.n_points) for cluster in fitted.clusters],
        TRAINED_SCHEMA,
    )


def train_on_sample(
    spark: SparkSession,
    data_dir: Data,
    *,
    k: int = 6,
    fraction: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit centres on a random sample to speed up training on a large history; compute thresholds on all readings."""
    fitted, n_sampled = training.fit_on_sample(
        _read_training_points(spark, data_dir), k, fraction
    )
    _publish_model(spark, output_dir, "plc_sampled", fitted)
    rows = [(*cluster, n_sampled, fitted.n_points) for cluster in fitted.clusters]
    return create_small_dataframe(
        spark, rows, f"{CLUSTER_SCHEMA}, n_sampled bigint, n_readings bigint"
    )


def holdout_validation(
    spark: SparkSession,
    data_dir: Data,
    *,
    k: int = 6,
    test_from: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Train on readings before ``test_from`` and score the rest, to compare train and test anomaly rates."""
    history = read_usable_history(spark, data_dir)
    is_train = col("read_at") < timestamp(test_from)
    train_points, test_points = (
        history.filter(condition).select(*PLC.features)
        for condition in (is_train, ~is_train)
    )
    fitted = training.fit(train_points, k)
    (train_anomalies,) = kmeans.count_anomalies(train_points, [fitted])
    test_eval, threshold_eval = kmeans.evaluate_center_sets(
        test_points, [CenterSet(fitted.centers), fitted.alert_probe()]
    )
    test_anomalies = threshold_eval.counts_beyond_limits
    return create_small_dataframe(
        spark,
        [
            (
                *train,
                train_anomalies[i],
                test.n_points,
                test.threshold,
                test_anomalies[i],
                fitted.n_points,
                test_eval.n_points,
            )
            for i, (train, test) in enumerate(zip(fitted.clusters, test_eval.clusters))
        ],
        "cluster_no int, center array<double>, n_train bigint, threshold double, n_train_anomalies bigint, "
        "n_test bigint, test_mean_distance double, n_test_anomalies bigint, total_train bigint, total_test bigint",
    )


def retrain_validate_release(
    spark: SparkSession,
    data_dir: Data,
    *,
    test_from: datetime = datetime(2025, 3, 24),
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain both live models, promote only candidates that do better on holdout data, and rescore the history."""
    output_dir = output_dir or new_run_folder(spark, "release")
    registry = get_or_init_registry(spark, data_dir, f"{output_dir}/models")
    live_models = [
        (sensor, registry.load(name))
        for sensor, name in ((PLC, LIVE_MODEL), (PI, PI_MODEL))
    ]
    evaluations = []
    for sensor, model in live_models:
        readings = filter_scorable(
            read_landed_readings(spark, data_dir, sensor), sensor.features
        ).filter("read_at IS NOT NULL")
        evaluations += retrain_and_release(
            registry,
            model,
            readings,
            sensor.features,
            col("read_at") >= timestamp(test_from),
        )
        anomalies = score(readings, registry.load(model.name), sensor.features).filter(
            "is_anomaly"
        )
        write_result(
            anomalies.drop("is_anomaly"), output_dir, f"{sensor.name}_anomalies"
        )
    return create_small_dataframe(spark, evaluations, TRIAL_SCHEMA)


def _read_training_points(
    spark: SparkSession,
    data_dir: Data,
    sensor: Sensor = PLC,
    scaling: Scaling | None = None,
) -> DataFrame:
    return training.training_points(
        read_landed_readings(spark, data_dir, sensor), sensor.features, scaling
    )


def _read_points_for_model(
    spark: SparkSession, data_dir: Data, model: Model
) -> DataFrame:
    """Read the landed PLC feature vectors and apply the model's scaling, if any."""
    model.require_features(PLC.features)
    return _read_training_points(spark, data_dir, scaling=model.scaling)


def _publish_model(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    fitted: Clustering,
    scaling: Scaling | None = None,
) -> None:
    """Publish ``fitted`` to the registry as ``name``, unless it has no centres (empty training data)."""
    if len(fitted.centers):
        registry_dir = f"{output_dir or new_run_folder(spark, 'training')}/models"
        Registry(spark, registry_dir).publish(fitted.to_model(name, scaling))
