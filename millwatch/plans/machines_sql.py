"""DuckDB reference queries for the jobs in :mod:`millwatch.plans.machines`."""

from millwatch.plans.history_sql import (
    MACHINE_WINDOW_SPEC,
    HAS_MACHINE_AND_TIME,
    SCORED_DEDUPLICATED,
    unpivot_features_sql,
)

MACHINE_ANOMALY_RATES = f"""
SELECT r.machine_id, count(*) AS n_readings, count(distance) AS n_scored,
    count(*) FILTER (is_anomaly) AS n_anomalies, avg(is_anomaly::INTEGER) AS anomaly_rate,
    max(distance) AS max_distance, max(r.read_at) FILTER (is_anomaly) AS last_anomaly_at
FROM plc_readings r LEFT JOIN {SCORED_DEDUPLICATED} USING (reading_id)
GROUP BY ALL
"""

TOP_ANOMALIES_PER_MACHINE = f"""
SELECT machine_id,
    row_number() OVER (PARTITION BY machine_id ORDER BY distance DESC, reading_id)::INTEGER AS anomaly_rank,
    reading_id, read_at, cluster_no, distance
FROM {SCORED_DEDUPLICATED}
WHERE is_anomaly AND machine_id IS NOT NULL
QUALIFY anomaly_rank <= 5
"""

ANOMALY_EPISODES = f"""
WITH ordered AS (
    SELECT *, count(*) FILTER (NOT is_anomaly) OVER ({MACHINE_WINDOW_SPEC}) AS episode, lead(read_at) OVER ({MACHINE_WINDOW_SPEC}) AS next_at
    FROM {SCORED_DEDUPLICATED}
    WHERE {HAS_MACHINE_AND_TIME}
)
SELECT machine_id, first(reading_id ORDER BY read_at, reading_id) AS first_reading_id,
    min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS n_readings, max(distance) AS peak_distance,
    last(next_at ORDER BY read_at, reading_id) AS recovered_at
FROM ordered
WHERE is_anomaly
GROUP BY machine_id, episode
"""

ANOMALIES_WITH_PI_CONTEXT = f"""
WITH board AS (
    SELECT * FROM pi_readings
    WHERE isfinite(humidity) AND isfinite(temperature)
        AND isfinite(carbon_monoxide_detected) AND isfinite(vibration_detected)
)
SELECT a.reading_id, a.machine_id, a.read_at, distance, b.reading_id AS pi_reading_id, b.read_at AS pi_read_at,
    vibration_detected, carbon_monoxide_detected, b.temperature AS pi_temperature, b.humidity AS pi_humidity
FROM {SCORED_DEDUPLICATED} a
LEFT JOIN board b ON a.machine_id = b.machine_id AND b.read_at BETWEEN a.read_at - INTERVAL 10 MINUTE AND a.read_at
WHERE is_anomaly
QUALIFY row_number() OVER (PARTITION BY a.reading_id ORDER BY b.read_at DESC, b.reading_id DESC) = 1
"""

MACHINE_WEAR_TREND = f"""
WITH trends AS (
    SELECT machine_id, count(*) AS n_readings, avg(distance) AS mean_distance,
        regr_slope(distance, epoch_us(read_at) / 86400e6) AS slope,
        max(read_at) >= min(read_at) + INTERVAL 1 DAY AS spans_a_day
    FROM {SCORED_DEDUPLICATED}
    WHERE {HAS_MACHINE_AND_TIME}
    GROUP BY ALL
)
SELECT machine_id, n_readings, mean_distance,
    CASE WHEN NOT spans_a_day THEN NULL WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope_per_day
FROM trends
"""

CLUSTER_TRANSITIONS = f"""
WITH steps AS (
    SELECT machine_id, lag(cluster_no) OVER ({MACHINE_WINDOW_SPEC}) AS from_cluster, cluster_no AS to_cluster
    FROM {SCORED_DEDUPLICATED}
    WHERE {HAS_MACHINE_AND_TIME}
)
SELECT from_cluster, to_cluster, count(*) AS n_transitions, count(DISTINCT machine_id) AS n_machines,
    count(*) / sum(count(*)) OVER (PARTITION BY from_cluster) AS from_share
FROM steps
WHERE from_cluster IS NOT NULL
GROUP BY from_cluster, to_cluster
"""

STUCK_SENSOR_RUNS = f"""
WITH readings AS (SELECT DISTINCT * FROM plc_readings WHERE {HAS_MACHINE_AND_TIME}),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY machine_id, feature ORDER BY read_at, reading_id)
        - row_number() OVER (PARTITION BY machine_id, feature, value ORDER BY read_at, reading_id) AS run
    FROM {unpivot_features_sql("readings")}
)
SELECT machine_id, feature, first(reading_id ORDER BY read_at, reading_id) AS first_reading_id, value AS stuck_value,
    min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS n_readings
FROM runs
WHERE isfinite(value) AND value != 0
GROUP BY machine_id, feature, value, run
HAVING count(*) >= 5
"""

MACHINE_SILENCE_GAPS = f"""
WITH times AS (SELECT DISTINCT machine_id, read_at FROM plc_readings WHERE {HAS_MACHINE_AND_TIME}),
pauses AS (
    SELECT machine_id, read_at AS silent_from,
        lead(read_at) OVER (PARTITION BY machine_id ORDER BY read_at) AS resumed_at, max(read_at) OVER () AS end_of_data
    FROM times
),
gaps AS (SELECT *, epoch_us(coalesce(resumed_at, end_of_data)) - epoch_us(silent_from) AS micros FROM pauses)
SELECT machine_id, silent_from, resumed_at, micros // 1000000 AS gap_seconds FROM gaps WHERE micros > 86400000000
"""

PI_HOURLY_CONDITIONS = f"""
SELECT machine_id, date_trunc('hour', read_at) AS hour_start, count(*) AS n_readings,
    avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature,
    avg(humidity) FILTER (isfinite(humidity)) AS mean_humidity,
    max(carbon_monoxide_detected) FILTER (isfinite(carbon_monoxide_detected)) AS max_carbon_monoxide,
    count(*) FILTER (isfinite(vibration_detected) AND vibration_detected > 0) AS n_vibration,
    count(*) FILTER (isfinite(carbon_monoxide_detected) AND carbon_monoxide_detected > 0) AS n_carbon_monoxide
FROM (SELECT DISTINCT * FROM pi_readings WHERE {HAS_MACHINE_AND_TIME})
GROUP BY ALL
"""
