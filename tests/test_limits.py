"""Hand-computed boundary cases at and just beyond each job's limit. All readings are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

from millwatch.plans import machines, models, scoring
from tests.compare import assert_same_rows
from tests.plants import Plant

NOON = datetime(2025, 3, 8, 12)
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)


def at_distance(distance: float) -> list[float]:
    """Return a vector at ``distance`` from the live model's centre 0, whose anomaly limit is 6."""
    return [10.0 + distance] + [10.0] * 5


def make_machine_readings(machine_id: int, vectors: list[list[float]]) -> list[tuple]:
    return [
        (100 * machine_id + i, machine_id, NOON + i * MINUTE, *vector)
        for i, vector in enumerate(vectors)
    ]


def test_reading_at_limit_is_normal_and_ends_episode(spark, tmp_path):
    plant = Plant.build(
        tmp_path,
        plc_readings=make_machine_readings(
            1, list(map(at_distance, [6, 6.5, 8, 6, 7]))
        ),
    )
    assert_same_rows(
        machines.anomaly_episodes(spark, plant.dir),
        [
            (1, 101, NOON + MINUTE, NOON + 2 * MINUTE, 2, 8.0, NOON + 3 * MINUTE),
            (1, 104, NOON + 4 * MINUTE, NOON + 4 * MINUTE, 1, 7.0, None),
        ],
    )


def test_pi_context_ten_minute_lookback_includes_both_bounds(spark, tmp_path):
    ages = [-TICK, timedelta(0), 10 * MINUTE, 10 * MINUTE + TICK]
    plant = Plant.build(
        tmp_path,
        plc_readings=[(i, i, NOON, *at_distance(7)) for i in range(4)],
        pi_readings=[
            (50 + i, i, NOON - age, 0.0, 20.0, 0.0, 40.0) for i, age in enumerate(ages)
        ],
    )
    result = machines.anomalies_with_pi_context(spark, plant.dir).select(
        "reading_id", "pi_reading_id"
    )
    assert_same_rows(result, [(0, None), (1, 51), (2, 52), (3, None)])


def test_gap_of_exactly_24_hours_is_not_reported(spark, tmp_path):
    end = NOON + timedelta(hours=24)
    times = [
        (1, NOON),
        (1, end),
        (2, NOON - TICK),
        (2, end),
        (3, NOON),
        (4, NOON - TICK),
    ]
    plant = Plant.build(
        tmp_path,
        plc_readings=[(i, *row, *at_distance(0)) for i, row in enumerate(times)],
    )
    expected = [(2, NOON - TICK, end, 86_400), (4, NOON - TICK, None, 86_400)]
    assert_same_rows(machines.machine_silence_gaps(spark, plant.dir), expected)


def test_stuck_sensor_requires_five_equal_values(spark, tmp_path):
    vectors = [[3.5] + [float(i)] * 5 for i in range(5)]
    short_run = make_machine_readings(1, vectors[:4])
    plant = Plant.build(
        tmp_path,
        plc_readings=[*short_run, short_run[0], *make_machine_readings(2, vectors)],
    )
    expected = [(2, "humidity", 200, 3.5, NOON, NOON + 4 * MINUTE, 5)]
    assert_same_rows(machines.stuck_sensor_runs(spark, plant.dir), expected)


def test_rolling_baseline_anomaly_requires_20_prior_readings_and_over_3x_mean(
    spark, tmp_path
):
    distances = {
        1: [1] * 19 + [4],
        2: [1] * 20 + [4],
        3: [1] * 20 + [3],
        4: [9] + [1] * 20 + [3.5],
    }
    rows = [
        row
        for machine, values in distances.items()
        for row in make_machine_readings(machine, list(map(at_distance, values)))
    ]
    result = scoring.rolling_baseline_anomalies(
        spark, Plant.build(tmp_path, plc_readings=rows).dir
    )
    assert_same_rows(
        result.select("reading_id", "distance", "baseline"),
        [(220, 4.0, 1.0), (421, 3.5, 1.0)],
    )


def test_thresholds_are_mean_distances_saved_as_one_file(spark, tmp_path):
    plant = Plant.build(
        tmp_path / "plant",
        plc_readings=make_machine_readings(
            1, [at_distance(1), at_distance(4), [20.0] * 6]
        ),
    )
    assert_same_rows(
        models.cluster_thresholds(spark, plant.dir, output_dir=str(tmp_path)),
        [(0, 2, 2.5), (1, 1, 0.0)],
    )
    assert len(list((tmp_path / "thresholds").glob("*.parquet"))) == 1
