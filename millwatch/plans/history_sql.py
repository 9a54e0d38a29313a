"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define DuckDB reference queries for the corresponding jobs, written for clarity rather
than scale. Tables are referenced by name. The tests compare each job's output with its reference query.
"""

from __future__ import annotations

from millwatch.sensors import PLC, Sensor

FEATURES = ", ".join(PLC.features)
IS_USABLE = " AND ".join(f"isfinite({name})" for name in PLC.features)

# Each centre joined to its own threshold and its model's cluster 0 threshold. Missing thresholds default to 0.
CENTERS = """(
    SELECT c.*, coalesce(own.threshold, 0) AS own_threshold, coalesce(zero.threshold, 0) AS threshold0
    FROM model_centers c
    LEFT JOIN model_thresholds own ON own.model_name = c.model_name AND own.cluster_no = c.cluster_no
    LEFT JOIN model_thresholds zero ON zero.model_name = c.model_name AND zero.cluster_no = 0
)"""


def distance(center: str = "center", sensor: Sensor = PLC) -> str:
    """Build a SQL expression for the Euclidean distance from a reading to the list column ``center``."""
    diffs = (
        f"({name} - {center}[{axis}])"
        for axis, name in enumerate(sensor.features, start=1)
    )
    return f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def nearest_center_sql(sensor: Sensor = PLC) -> str:
    """Build an aggregate for the nearest centre's ``distance`` and ``cluster_no``; ties use the lowest number."""
    return f"min(struct_pack(distance := {distance(sensor=sensor)}, cluster_no := cluster_no))"


def scored_readings_sql(
    model_name: str = "plc_live", once: bool = False, sensor: Sensor = PLC
) -> str:
    """Build a subquery of usable readings with their cluster, distance, thresholds and anomaly flag.

    If ``once`` is set, replayed rows are deduplicated.
    """
    is_usable = " AND ".join(f"isfinite({name})" for name in sensor.features)
    return f"""(
        WITH usable AS (SELECT {"DISTINCT" if once else ""} * FROM {sensor.name}_readings WHERE {is_usable}),
        centers AS (SELECT * FROM {CENTERS} WHERE model_name = '{model_name}'),
        nearest AS (
            SELECT reading_id, unnest({nearest_center_sql(sensor)})
            FROM usable JOIN model_centers ON model_name = '{model_name}'
            GROUP BY reading_id
        )
        SELECT *, distance > 3 * threshold0 AS is_anomaly
        FROM usable JOIN nearest USING (reading_id) JOIN centers USING (cluster_no)
    )"""


def unpivot_features_sql(source: str, features: tuple[str, ...] = PLC.features) -> str:
    """Build a subquery that unpivots ``source`` into rows of ``feature`` name, 1-based ``axis`` and ``value``."""
    selects = (
        f"SELECT *, '{name}' AS feature, {axis} AS axis, {name} AS value FROM {source}"
        for axis, name in enumerate(features, start=1)
    )
    return f"({' UNION ALL '.join(selects)})"


SCORED = scored_readings_sql()
SCORED_DEDUPLICATED = scored_readings_sql(once=True)
HAS_MACHINE_AND_TIME = "machine_id IS NOT NULL AND read_at IS NOT NULL"
MACHINE_WINDOW_SPEC = "PARTITION BY machine_id ORDER BY read_at, reading_id"
