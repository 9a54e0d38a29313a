"""Check that approximate jobs stay within their stated error bounds."""

from __future__ import annotations

import math
from datetime import timedelta

from millwatch.plans import machines, models
from tests import brute_force as plain


def score_history(plant):
    rows = plain.landed_vectors(plant.rows("plc_readings"))
    for row in rows:
        row.is_usable = True
    return plain.score_usable_readings(rows, plant.model("plc_live"))


def is_near_quantile(estimate, values, quantile, rank_error) -> bool:
    ordered, n = sorted(values), len(values)
    low = math.floor((quantile - rank_error) * n)
    high = math.ceil((quantile + rank_error) * n) + 1
    return ordered[max(low, 1) - 1] <= estimate <= ordered[min(high, n) - 1]


def test_distance_quantiles(spark, plant):
    timestamped_rows = (row for row in score_history(plant) if row.read_at)
    groups = plain.group_by(
        timestamped_rows, lambda row: (row.read_at.date(), row.cluster_no)
    )
    rows = models.approx_distance_quantiles(spark, plant.dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, level) for key in groups for level in (500, 900, 990)
    )
    for row in rows:
        distances = [reading.distance for reading in groups[row[:2]]]
        assert row.n_points == len(distances)
        assert is_near_quantile(
            row.quantile_distance, distances, row.per_mille / 1000, 0.002
        )


def test_sensor_ranges(spark, plant):
    samples = [
        (row.machine_id, name, vars(row)[name])
        for row in plant.rows("plc_readings")
        for name in plain.PLC_NAMES
    ]
    valid_samples = [
        sample
        for sample in samples
        if sample[0] is not None and plain.is_finite(sample[2])
    ]
    groups = plain.group_by(valid_samples, lambda sample: sample[:2])
    rows = machines.approx_machine_sensor_ranges(spark, plant.dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for row in rows:
        values = [value for _, _, value in groups[row[:2]]]
        assert all(
            is_near_quantile(row[3 + i], values, q, 0.01)
            for i, q in enumerate((0.05, 0.5, 0.95))
        )


def test_affected_machines(spark, plant):
    valid_rows = (
        row
        for row in score_history(plant)
        if row.read_at and row.machine_id is not None
    )
    rows_by_day = plain.group_by(valid_rows, lambda row: row.read_at.date())
    affected = {
        day: {row.machine_id for row in rows if row.is_anomaly}
        for day, rows in rows_by_day.items()
    }
    rows = machines.approx_affected_machines(spark, plant.dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(readings)) for day, readings in rows_by_day.items()
    )
    for day, _, *estimates in rows:
        affected_7d = set().union(
            *(affected.get(day - timedelta(days=offset), ()) for offset in range(7))
        )
        for estimate, exact in zip(
            estimates,
            ({row.machine_id for row in rows_by_day[day]}, affected[day], affected_7d),
        ):
            assert abs(estimate - len(exact)) <= (
                max(2, 0.05 * len(exact)) if exact else 0
            )
