"""Maintenance reports on machine anomaly rates, severity and trends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    regr_slope,
    row_number,
    sequence,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
    window,
)

from millwatch.functions.clock import epoch_micros, interval
from millwatch.functions.numbers import zero_if_negligible, finite_or_null
from millwatch.functions.records import explode_records, make_struct
from millwatch.operators.scoring import without_replays
from millwatch.operators.sequences import filter_with_machine_and_time
from millwatch.sensors import PI

_MICROS_PER_DAY = timedelta(days=1) / timedelta(microseconds=1)

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14


def compute_anomaly_rates(scored: DataFrame) -> DataFrame:
    """Return each machine's total, scored and anomaly counts, anomaly rate, maximum distance and last anomaly time."""
    n_scored = count("distance")
    n_anomalies = count_if("is_anomaly")
    return scored.groupBy("machine_id").agg(
        count("*").alias("n_readings"),
        n_scored.alias("n_scored"),
        n_anomalies.alias("n_anomalies"),
        try_divide(n_anomalies, n_scored).alias("anomaly_rate"),
        F.max("distance").alias("max_distance"),
        F.max(when(col("is_anomaly"), col("read_at"))).alias("last_anomaly_at"),
    )


def top_n_anomalies(anomalies: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` readings by distance, with a 1-based ``anomaly_rank``. Each task emits only its top ``n``."""
    sort_keys = [-col("distance"), col("reading_id")]
    entry = struct(*sort_keys, struct(*anomalies.columns).alias("reading"))
    return (
        without_replays(anomalies)
        .orderBy(*sort_keys)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries.reading").alias("place", "reading"))
        .select((col("place") + 1).alias("anomaly_rank"), "reading.*")
    )


def top_n_anomalies_per_machine(anomalies: DataFrame, n: int) -> DataFrame:
    """Return each machine's top ``n`` readings by distance. Each task keeps only ``n`` per machine before the shuffle."""
    rank_window = Window.partitionBy("machine_id").orderBy(
        desc("distance"), "reading_id"
    )
    return (
        without_replays(anomalies.filter("machine_id IS NOT NULL"))
        .withColumn("anomaly_rank", row_number().over(rank_window))
        .filter(col("anomaly_rank") <= n)
    )


def compute_wear_trends(
    assigned: DataFrame, min_span: timedelta = timedelta(days=1)
) -> DataFrame:
    """Compute each machine's least-squares slope of distance over time; null if its readings span under ``min_span``."""
    slope = zero_if_negligible(regr_slope("distance", "day"))
    return (
        without_replays(filter_with_machine_and_time(assigned))
        .withColumn("day", epoch_micros("read_at") / _MICROS_PER_DAY)
        .groupBy("machine_id")
        .agg(
            count("*").alias("n_readings"),
            avg("distance").alias("mean_distance"),
            when(
                F.max("read_at") - F.min("read_at") >= interval(min_span), slope
            ).alias("slope_per_day"),
        )
    )


def estimate_sensor_ranges(
    readings: DataFrame, features: Sequence[str], accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate 5th, 50th and 95th percentiles of the finite values per machine and feature."""

    def summarize_feature(name: str) -> Column:
        quantiles = percentile_approx(name, [0.05, 0.5, 0.95], accuracy)
        low, median, high = (quantiles[i] for i in range(3))
        return make_struct(
            feature=name,
            n_values=count(name),
            low_value=low,
            median_value=median,
            high_value=high,
        )

    return (
        readings.filter("machine_id IS NOT NULL")
        .withColumns({name: finite_or_null(name) for name in features})
        .groupBy("machine_id")
        .agg(*(summarize_feature(name).alias(name) for name in features))
        .select("machine_id", explode_records(features))
        .filter("n_values > 0")
    )


def estimate_affected_machines(scored: DataFrame) -> DataFrame:
    """Estimate distinct machines per date with readings, with anomalies, and with anomalies in the trailing week.

    The weekly count merges seven daily HyperLogLog sketches, so the readings are scanned only once.
    """

    def current_day_value(value: Column) -> Column:
        return F.max(when(col("age") == 0, value))

    daily = (
        filter_with_machine_and_time(scored)
        .groupBy(to_date("read_at").alias("day"))
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_estimate(hll_sketch_agg("machine_id", _SKETCH_LOG_SIZE)).alias(
                "n_machines"
            ),
            hll_sketch_agg(
                when(col("is_anomaly"), col("machine_id")), _SKETCH_LOG_SIZE
            ).alias("affected"),
        )
    )
    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "age").alias("read_date"))
        .agg(
            current_day_value(col("n_readings")).alias("n_readings"),
            current_day_value(col("n_machines")).alias("n_machines"),
            current_day_value(hll_sketch_estimate("affected")).alias("n_affected"),
            hll_sketch_estimate(hll_union_agg("affected")).alias("n_affected_week"),
        )
        .filter("n_readings IS NOT NULL")
    )


def aggregate_hourly_conditions(pi_readings: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity, and vibration and carbon monoxide detections per machine and clock hour."""
    return (
        without_replays(filter_with_machine_and_time(pi_readings))
        .withColumns({name: finite_or_null(name) for name in PI.features})
        .groupBy("machine_id", window("read_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("n_readings"),
            avg("temperature").alias("mean_temperature"),
            avg("humidity").alias("mean_humidity"),
            F.max("carbon_monoxide_detected").alias("max_carbon_monoxide"),
            count_if(col("vibration_detected") > 0).alias("n_vibration"),
            count_if(col("carbon_monoxide_detected") > 0).alias("n_carbon_monoxide"),
        )
    )
