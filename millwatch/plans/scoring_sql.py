"""DuckDB SQL equivalents of the jobs in :mod:`millwatch.plans.scoring`."""

from millwatch.plans.history_sql import (
    CENTERS,
    FEATURES,
    MACHINE_WINDOW_SPEC,
    HAS_MACHINE_AND_TIME,
    IS_USABLE,
    SCORED,
    SCORED_DEDUPLICATED,
    unpivot_features_sql,
    distance,
    nearest_center_sql,
    scored_readings_sql,
)
from millwatch.sensors import PI

SCORE_READINGS = f"""
SELECT reading_id, machine_id, [{FEATURES}] AS features, cluster_no, distance, threshold0 AS threshold, is_anomaly
FROM {SCORED}
"""

SCORE_PI_READINGS = f"""
SELECT reading_id, machine_id, [{", ".join(PI.features)}] AS features, cluster_no, distance,
    threshold0 AS threshold, is_anomaly
FROM {scored_readings_sql("pi_live", sensor=PI)}
"""

CENTER_DISTANCES = f"""
SELECT reading_id, cluster_no, distance,
    dense_rank() OVER (PARTITION BY reading_id ORDER BY distance, cluster_no)::INTEGER AS nearness_rank
FROM (
    SELECT reading_id, cluster_no, {distance()} AS distance
    FROM plc_readings JOIN model_centers ON model_name = 'plc_live'
    WHERE {IS_USABLE}
)
"""

NEAREST_CENTER = f"""
SELECT reading_id, r.machine_id, cluster_no, distance
FROM plc_readings r LEFT JOIN {scored_readings_sql("plc_fine", once=True)} USING (reading_id)
"""

SCORE_OWN_CLUSTER = f"""
SELECT reading_id, machine_id, cluster_no, distance, own_threshold AS threshold, is_anomaly AS also_by_cluster0
FROM {SCORED}
WHERE distance > 3 * own_threshold
"""

SCORE_ALL_MODELS = f"""
WITH centers AS (SELECT * FROM {CENTERS} WHERE len(center) = 6),
usable AS (SELECT *, count(*) AS copies FROM plc_readings WHERE {IS_USABLE} GROUP BY ALL),
nearest AS (
    SELECT model_name, copies, unnest({nearest_center_sql()})
    FROM usable JOIN model_centers ON len(center) = 6
    GROUP BY reading_id, copies, model_name
)
SELECT model_name, cluster_no,
    coalesce(sum(copies), 0)::BIGINT AS n_points,
    coalesce(sum(copies) FILTER (distance > 3 * threshold0), 0)::BIGINT AS n_anomalies,
    coalesce(sum(copies) FILTER (distance > 3 * own_threshold), 0)::BIGINT AS n_own_anomalies
FROM centers LEFT JOIN nearest USING (model_name, cluster_no)
GROUP BY ALL
"""

ANOMALY_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY distance DESC, reading_id)::INTEGER AS anomaly_rank,
    reading_id, machine_id, read_at, [{FEATURES}] AS features, cluster_no, distance
FROM {SCORED_DEDUPLICATED}
WHERE is_anomaly
QUALIFY anomaly_rank <= 20
"""

ANOMALY_FEATURE_ATTRIBUTION = f"""
WITH flagged AS (SELECT * FROM {SCORED_DEDUPLICATED} WHERE is_anomaly)
SELECT reading_id, machine_id, cluster_no, distance,
    list(value - center[axis] ORDER BY axis) AS deviations,
    first(feature ORDER BY abs(value - center[axis]) DESC, axis) AS top_feature,
    max(pow(value - center[axis], 2)) / pow(distance, 2) AS top_share
FROM {unpivot_features_sql("flagged")}
GROUP BY reading_id, machine_id, cluster_no, distance
"""

MACHINE_BASELINE_ANOMALIES = f"""
SELECT reading_id, machine_id, cluster_no, distance,
    avg(distance) OVER peers AS baseline, count(*) OVER peers AS n_baseline
FROM {SCORED_DEDUPLICATED}
WHERE machine_id IS NOT NULL
WINDOW peers AS (PARTITION BY machine_id, cluster_no)
QUALIFY distance > 3 * baseline
"""

ROLLING_BASELINE_ANOMALIES = f"""
SELECT reading_id, machine_id, read_at, distance, avg(distance) OVER recent AS baseline
FROM {SCORED_DEDUPLICATED}
WHERE {HAS_MACHINE_AND_TIME}
WINDOW recent AS ({MACHINE_WINDOW_SPEC} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND distance > 3 * baseline
"""

SCORE_SPREAD_SCALED = f"""
WITH readings AS {SCORED_DEDUPLICATED},
scores AS (
    SELECT reading_id, machine_id, cluster_no,
        CASE WHEN min(value) OVER peers = max(value) OVER peers THEN 0
            ELSE (value - avg(value) OVER peers) / stddev_pop(value) OVER peers END AS z
    FROM {unpivot_features_sql("readings")}
    WINDOW peers AS (PARTITION BY cluster_no, feature)
),
lengths AS (SELECT reading_id, machine_id, cluster_no, sqrt(sum(z * z)) AS scaled_distance FROM scores GROUP BY ALL)
SELECT *, avg(scaled_distance) OVER (PARTITION BY cluster_no) AS scaled_threshold
FROM lengths
QUALIFY scaled_distance > 3 * scaled_threshold
"""

WIDE_VECTOR_NEAREST_CENTER = """
WITH cells AS (
    SELECT vec_id, label, unnest(embedding)::DOUBLE AS value, generate_subscripts(embedding, 1) AS axis
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centers AS (SELECT label AS nearest_label, axis, avg(value) AS mean FROM cells WHERE label IS NOT NULL GROUP BY ALL),
gaps AS (
    SELECT vec_id, nearest_label, sqrt(sum(pow(value - mean, 2))) AS gap
    FROM cells JOIN centers USING (axis)
    GROUP BY ALL
),
nearest AS (
    SELECT vec_id, nearest_label, CASE WHEN gap < 1e-9 THEN 0 ELSE gap END AS distance
    FROM gaps
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, nearest_label) = 1
)
SELECT *, avg(distance) OVER (PARTITION BY nearest_label) AS mean_distance FROM nearest
"""

RESCORE_HISTORY_MERGE = f"""
WITH live AS MATERIALIZED {SCORED_DEDUPLICATED}, candidate AS MATERIALIZED {scored_readings_sql("plc_candidate", once=True)}
SELECT reading_id, live.machine_id,
    CASE WHEN NOT live.is_anomaly THEN 'insert' WHEN NOT candidate.is_anomaly THEN 'delete' ELSE 'update' END
        AS change_kind,
    live.distance AS old_distance, candidate.cluster_no, candidate.distance
FROM live JOIN candidate USING (reading_id)
WHERE live.is_anomaly OR candidate.is_anomaly
"""
