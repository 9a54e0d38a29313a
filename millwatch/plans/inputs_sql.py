"""DuckDB reference queries for the jobs in :mod:`millwatch.plans.inputs`.

Jobs that parse JSON have no reference query, because DuckDB's parser does not accept the same inputs.
"""

from millwatch.plans.history_sql import unpivot_features_sql
from millwatch.sensors import PI, PLC

FEATURE_PROFILE = f"""
WITH names AS (
    SELECT 'plc' AS source, unnest({list(PLC.features)}) AS feature
    UNION ALL
    SELECT 'pi', unnest({list(PI.features)})
),
cells AS (
    SELECT 'plc' AS source, feature, reading_id, value FROM {unpivot_features_sql("plc_readings")}
    UNION ALL
    SELECT 'pi', feature, reading_id, value FROM {unpivot_features_sql("pi_readings", PI.features)}
)
SELECT source, feature, count(reading_id) - count(value) AS n_null, count(value) - count(finite) AS n_non_finite,
    count(finite) AS n_finite, min(finite) AS min_value, max(finite) AS max_value,
    avg(finite) AS mean_value, stddev_pop(finite) AS stddev_value,
    var_pop(finite) / nullif(sum(var_pop(finite)) OVER (PARTITION BY source), 0) AS variance_share
FROM names LEFT JOIN (SELECT *, if(isfinite(value), value, NULL) AS finite FROM cells) USING (source, feature)
GROUP BY source, feature
"""

LANDED_TABLE_COMPACTION = """
SELECT source, read_at::DATE AS read_date, count(*) AS n_before,
    count(DISTINCT reading_id) AS n_after, count(DISTINCT machine_id) AS n_machines
FROM (
    SELECT 'plc' AS source, reading_id, machine_id, read_at FROM plc_readings
    UNION ALL
    SELECT 'pi', reading_id, machine_id, read_at FROM pi_readings
)
GROUP BY ALL
"""
