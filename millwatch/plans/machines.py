"""Jobs that produce machine reports for maintenance teams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwatch.operators import machines, sequences
from millwatch.operators.scoring import filter_scorable, score
from millwatch.plans.history import read_scored_history, read_usable_history
from millwatch.sensors import PI, PLC
from millwatch.settings import LIVE_MODEL
from millwatch.sources.tables import Data, read_landed_readings, read_model


def machine_anomaly_rates(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Report the rate and severity of anomalies for each machine."""
    model = read_model(spark, data_dir, model_name)
    return machines.compute_anomaly_rates(
        score(read_landed_readings(spark, data_dir, PLC), model, PLC.features)
    )


def top_anomalies_per_machine(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL, n: int = 5
) -> DataFrame:
    """Return each machine's top ``n`` anomalies by distance, for inspection."""
    ranked = machines.top_n_anomalies_per_machine(
        read_scored_history(spark, data_dir, model_name).filter("is_anomaly"), n
    )
    return ranked.select(
        "machine_id", "anomaly_rank", "reading_id", "read_at", "cluster_no", "distance"
    )


def anomaly_episodes(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Group each machine's consecutive anomalies into episodes, with length, peak distance and recovery time."""
    return sequences.find_anomaly_episodes(
        read_scored_history(spark, data_dir, model_name),
        read_usable_history(spark, data_dir),
    )


def anomalies_with_pi_context(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """As-of join each PLC anomaly to the machine's latest sensor-board reading in the preceding ten minutes."""
    anomaly_columns = ["reading_id", "machine_id", "read_at", "distance"]
    anomalies = (
        read_scored_history(spark, data_dir, model_name)
        .filter("is_anomaly")
        .select(*anomaly_columns)
    )
    pi_readings = filter_scorable(
        read_landed_readings(spark, data_dir, PI), PI.features
    )
    return sequences.with_latest_context(
        anomalies, pi_readings, timedelta(minutes=10)
    ).select(
        *anomaly_columns,
        col("context.reading_id").alias("pi_reading_id"),
        col("context.read_at").alias("pi_read_at"),
        "context.vibration_detected",
        "context.carbon_monoxide_detected",
        col("context.temperature").alias("pi_temperature"),
        col("context.humidity").alias("pi_humidity"),
    )


def machine_wear_trend(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Detect machines that gradually drift from normal behaviour, before their readings exceed the anomaly limit."""
    return machines.compute_wear_trends(
        read_scored_history(spark, data_dir, model_name)
    )


def cluster_transitions(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Count machine transitions between clusters, to reveal unusual changes of operating mode."""
    return sequences.count_cluster_transitions(
        read_scored_history(spark, data_dir, model_name),
        read_usable_history(spark, data_dir),
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: Data, *, min_length: int = 5
) -> DataFrame:
    """Find sensors stuck at a constant value, which distance scoring misses if the value is in the normal range."""
    return sequences.find_stuck_runs(
        read_landed_readings(spark, data_dir, PLC), PLC.features, min_length
    )


def machine_silence_gaps(
    spark: SparkSession, data_dir: Data, *, hours: float = 24.0
) -> DataFrame:
    """Find each machine's reporting gaps longer than ``hours``, during which anomalies could not be detected."""
    return sequences.find_reporting_gaps(
        read_landed_readings(spark, data_dir, PLC), timedelta(hours=hours)
    )


def pi_hourly_conditions(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Summarize landed sensor-board readings by machine and hour."""
    return machines.aggregate_hourly_conditions(
        read_landed_readings(spark, data_dir, PI)
    )


def approx_machine_sensor_ranges(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate the normal operating range of every sensor on every machine."""
    return machines.estimate_sensor_ranges(
        read_landed_readings(spark, data_dir, PLC), PLC.features
    )


def approx_affected_machines(
    spark: SparkSession, data_dir: Data, *, model_name: str = LIVE_MODEL
) -> DataFrame:
    """Estimate how many machines report and how many raise anomalies, per day and over the trailing week."""
    return machines.estimate_affected_machines(
        read_scored_history(spark, data_dir, model_name)
    )
