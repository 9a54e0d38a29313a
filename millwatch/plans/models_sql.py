"""DuckDB reference queries for the jobs in :mod:`millwatch.plans.models`."""

from millwatch.plans.history_sql import (
    CENTERS,
    SCORED,
    unpivot_features_sql,
    distance,
    scored_readings_sql,
)
from millwatch.sensors import PLC

REGISTRY_LOAD = f"""
SELECT model_name, cluster_no, center, count(*) OVER (PARTITION BY model_name)::INTEGER AS n_centers,
    own_threshold AS threshold, 3 * threshold0 AS anomaly_limit
FROM {CENTERS}
"""

REGISTRY_AUDIT = """
SELECT model_name, count(center)::INTEGER AS n_centers, max(len(center))::INTEGER AS n_features,
    count(threshold)::INTEGER AS n_thresholds,
    (count(*) - count(threshold))::INTEGER AS n_missing, (count(*) - count(center))::INTEGER AS n_orphans,
    CASE
        WHEN count(center) = 0 THEN 'no_centers'
        WHEN count(threshold) = 0 THEN 'no_thresholds'
        WHEN count(center) < count(*) THEN 'stale_thresholds'
        WHEN coalesce(max(threshold) FILTER (cluster_no = 0), 0) = 0 THEN 'zero_limit'
        ELSE 'ok'
    END AS status
FROM model_centers FULL JOIN model_thresholds USING (model_name, cluster_no)
GROUP BY model_name
"""

CLUSTER_THRESHOLDS = f"""
SELECT cluster_no, count(*) AS n_points, avg(distance) AS threshold FROM {SCORED} GROUP BY ALL
"""

PERCENTILE_THRESHOLDS = f"""
SELECT cluster_no, n_points,
    sorted[(50 * n_points + 99) // 100] AS p50_distance,
    sorted[(95 * n_points + 99) // 100] AS p95_distance,
    sorted[(99 * n_points + 99) // 100] AS p99_distance,
    sorted[n_points] AS max_distance
FROM (SELECT cluster_no, count(*) AS n_points, list(distance ORDER BY distance) AS sorted FROM {SCORED} GROUP BY ALL)
"""

THRESHOLD_CLIPPING = f"""
WITH RECURSIVE readings AS MATERIALIZED {SCORED},
steps AS (
    SELECT cluster_no, count(*) AS n_points, avg(distance) AS raw_threshold,
        count(*) AS n_kept, avg(distance) AS threshold, 0 AS n_rounds
    FROM readings
    GROUP BY cluster_no
    UNION ALL
    SELECT s.cluster_no, n_points, raw_threshold, count(*), avg(distance), n_rounds + 1
    FROM steps s JOIN readings r ON r.cluster_no = s.cluster_no AND distance <= 3 * threshold
    GROUP BY s.cluster_no, n_points, raw_threshold, n_kept, n_rounds
    HAVING count(*) < n_kept
)
SELECT * FROM steps QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY cluster_no)
"""

MULTIPLIER_SWEEP = f"""
WITH rules AS (
    SELECT threshold_scope, unnest([1, 1.5, 2, 2.5, 3, 4, 5, 8]::DOUBLE[]) AS multiplier
    FROM (VALUES ('cluster0'), ('assigned')) scopes (threshold_scope)
),
flags AS (
    SELECT *, distance > multiplier * if(threshold_scope = 'cluster0', threshold0, own_threshold) AS is_flagged
    FROM rules LEFT JOIN {SCORED} ON true
)
SELECT threshold_scope, multiplier, count(distance) AS n_scored,
    count(*) FILTER (is_flagged) AS n_anomalies, count(DISTINCT machine_id) FILTER (is_flagged) AS n_machines
FROM flags
GROUP BY ALL
"""

MODEL_COMPARISON = f"""
WITH live AS MATERIALIZED {SCORED}, candidate AS MATERIALIZED {scored_readings_sql("plc_candidate", once=True)}
SELECT live.cluster_no AS live_cluster, candidate.cluster_no AS candidate_cluster, count(*) AS n_readings,
    count(*) / sum(count(*)) OVER (PARTITION BY live.cluster_no) AS live_share,
    count(*) FILTER (live.is_anomaly AND candidate.is_anomaly) AS n_both,
    count(*) FILTER (live.is_anomaly AND NOT candidate.is_anomaly) AS n_live_only,
    count(*) FILTER (candidate.is_anomaly AND NOT live.is_anomaly) AS n_candidate_only
FROM live JOIN candidate USING (reading_id)
GROUP BY live.cluster_no, candidate.cluster_no
"""

CLUSTER_DRIFT_DAILY = f"""
SELECT read_date, cluster_no, count(*) AS n_points, count(*) FILTER (is_anomaly) AS n_anomalies,
    count(*) / sum(count(*)) OVER (PARTITION BY read_date) AS day_share,
    avg(distance) AS mean_distance, avg(distance) / nullif(max(own_threshold), 0) AS drift_ratio
FROM (SELECT *, read_at::DATE AS read_date FROM {SCORED} WHERE read_at IS NOT NULL)
GROUP BY read_date, cluster_no
"""

CLUSTER_FEATURE_PROFILES = f"""
WITH readings AS {SCORED}
SELECT cluster_no, feature, count(*) AS n_points, max(center[axis]) AS center_value, avg(value) AS mean_value,
    if(min(value) = max(value), 0, stddev_pop(value)) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_features_sql("readings")}
GROUP BY cluster_no, feature
"""

CLUSTER_SILHOUETTE = f"""
WITH readings AS {SCORED},
clusters AS (
    SELECT cluster_no AS other, count(*) AS n, [{", ".join(f"avg({name})" for name in PLC.features)}] AS mean,
        {" + ".join(f"var_pop({name})" for name in PLC.features)} AS variance
    FROM readings
    GROUP BY cluster_no
),
sides AS (
    SELECT reading_id,
        max((pow({distance("mean")}, 2) + variance) * n / nullif(n - 1, 0)) FILTER (other = cluster_no) AS a,
        min(pow({distance("mean")}, 2) + variance) FILTER (other != cluster_no) AS b
    FROM readings JOIN clusters ON true
    GROUP BY reading_id
)
SELECT cluster_no, count(*) AS n_points, sum(distance * distance) AS cost,
    avg(CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END) AS silhouette
FROM readings JOIN sides USING (reading_id)
GROUP BY cluster_no
"""
