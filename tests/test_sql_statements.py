"""Test that each job with a SQL equivalent matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from millwatch.plans import (
    inputs_sql,
    machines_sql,
    models_sql,
    scoring_sql,
    streams_sql,
)
from millwatch.plans.catalog import JOBS
from tests.compare import assert_same_rows

SQL_JOBS = {
    name.lower(): (JOBS[name.lower()], statement)
    for module in (inputs_sql, scoring_sql, machines_sql, models_sql, streams_sql)
    for name, statement in vars(module).items()
    if name.lower() in JOBS
}

ORDERED_JOBS = [
    "anomaly_episodes",
    "anomalies_with_pi_context",
    "cluster_transitions",
    "rolling_baseline_anomalies",
    "stuck_sensor_runs",
]


def assert_sql_matches_job(spark, plant, name) -> int:
    job, statement = SQL_JOBS[name]
    result = job(spark, plant.dir)
    expected = plant.sql(statement)
    expected_rows = expected.fetchall()
    assert result.columns == expected.columns
    assert_same_rows(result, expected_rows)
    return len(expected_rows)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql(spark, plant, name):
    assert assert_sql_matches_job(spark, plant, name) > 0


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_on_empty_input(spark, idle_plant, name):
    assert_sql_matches_job(spark, idle_plant, name)


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_job_matches_sql_when_skewed_machines_are_split(
    spark, plant, tiny_slices, name
):
    assert_sql_matches_job(spark, plant, name)
