"""Scalability tests: query plans stay efficient, and skewed machine keys are split across tasks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, spark_partition_id

from millwatch import PLC
from millwatch.operators import seeding
from millwatch.operators.machine_models import find_per_machine_outliers
from millwatch.operators.skew import join_skewed_groups
from millwatch.operators.timeline import MIN_SLICE_ROWS_SETTING, Timeline
from millwatch.plans import machines, scoring, training
from millwatch.runtime import cached
from millwatch.sources.tables import read_landed_readings
from tests.compare import assert_same_rows

N_ROWS = 60_000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def cluster(spark):
    """Return a session configured to treat small inputs like large ones."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "500")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_max_group_size(df, *group_columns) -> int:
    return df.groupBy(*group_columns).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "job", [scoring.score_readings, scoring.score_own_cluster, scoring.center_distances]
)
def test_scoring_uses_single_jvm_only_scan(spark, sample_plant, plan_of, job):
    plan = plan_of(job(spark, sample_plant.dir))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "read_at" not in read_schema
    assert not re.search("Exchange|Join|Python", plan)


def test_large_model_scoring_avoids_shuffle(spark, sample_plant, plan_of):
    plan = plan_of(scoring.nearest_center(spark, sample_plant.dir))
    assert "ArrowEvalPython" in plan and not re.search("Exchange|Join", plan)


def test_top_anomalies_per_machine_are_limited_before_shuffle(
    spark, sample_plant, plan_of
):
    plan = plan_of(machines.top_anomalies_per_machine(spark, sample_plant.dir))
    assert "row_number(), 5, Partial" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(machine_id\)", plan)


@pytest.mark.parametrize("busy_machine", ["7", "NULL"])
@pytest.mark.parametrize("clock", ["id", "0"], ids=["running clock", "stuck clock"])
def test_skewed_machine_key_is_split_into_balanced_slices(cluster, busy_machine, clock):
    df = cluster.range(N_ROWS).selectExpr(
        f"IF(id % 2 = 0, {busy_machine}, 100 + id % 1000) AS machine_id",
        f"TIMESTAMP_NTZ '2025-03-09 02:00:00' + {clock} * INTERVAL 1 microsecond AS read_at",
        "id AS reading_id",
    )
    timeline = Timeline(df, lookback=3)
    sliced_df = timeline.look_back(
        {"step": col("reading_id") - lag("reading_id", 3).over(timeline.window)}
    )
    assert get_max_group_size(sliced_df, "machine_id", "slice_no") < N_ROWS / 20
    assert dict(sliced_df.groupBy("step").count().collect()) == {
        6: N_ROWS / 2 - 3,
        3000: N_ROWS / 2 - 1500,
        None: 1503,
    }


def test_skewed_join_key_is_spread_across_partitions(cluster):
    df = cluster.range(0, N_ROWS, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id % 1000) AS machine_id"
    )
    joined_df = join_skewed_groups(
        df, df.groupBy("machine_id").agg(count("*").alias("n")), ["machine_id"], "n"
    )
    assert (
        get_max_group_size(joined_df.select(spark_partition_id().alias("task")), "task")
        < N_ROWS / 8
    )
    assert dict(joined_df.groupBy("n").count().collect()) == {
        N_ROWS / 2: N_ROWS / 2,
        N_ROWS / 1000: N_ROWS / 2,
    }


def test_few_groups_use_single_pass_broadcast_join(cluster, plan_of):
    df = cluster.range(1000).selectExpr(
        "CASE WHEN id > 2 THEN 0 WHEN id > 0 THEN id END AS machine_id"
    )
    joined_df = join_skewed_groups(
        df, df.groupBy("machine_id").agg(count("*").alias("n")), ["machine_id"], "n"
    )
    assert re.findall(r"\(\d+\) (Range|Exchange|\w*Join)", plan_of(joined_df)) == [
        "Range",
        "BroadcastHashJoin",
    ]
    assert_same_rows(joined_df, [(0, 997)] * 997 + [(1, 1), (2, 1)])


@pytest.mark.parametrize(
    "job",
    [
        machines.anomaly_episodes,
        machines.cluster_transitions,
        scoring.rolling_baseline_anomalies,
    ],
)
def test_timeline_sampling_skips_scoring(
    spark, sample_plant, plan_of, monkeypatch, job
):
    plans = []
    monkeypatch.setattr(
        "millwatch.operators.timeline.cached",
        lambda df: plans.append(plan_of(df)) or cached(df),
    )
    job(spark, sample_plant.dir)
    (plan,) = plans
    assert "Sample" in plan and not re.search("Generate|SQRT", plan)


def test_low_volume_machines_are_fitted_and_scored_with_one_scan_and_one_shuffle(
    spark, sample_plant, plan_of
):
    plan = plan_of(scoring.machine_model_anomalies(spark, sample_plant.dir))
    assert re.findall(r"\(\d+\) (Scan|Exchange|\w*Join)", plan) == ["Scan", "Exchange"]


@pytest.mark.parametrize("max_broadcast_machines", [0, 10])
def test_distributed_outliers_match_single_task_outliers(
    spark, awkward_plant, max_broadcast_machines
):
    readings_df = read_landed_readings(spark, awkward_plant.dir, PLC)
    limits = {"max_task_rows": 200, "max_broadcast_machines": max_broadcast_machines}
    expected = (
        find_per_machine_outliers(readings_df, PLC.features, n_rounds=1)
        .filter("machine_id = 7")
        .collect()
    )
    assert expected
    assert_same_rows(
        find_per_machine_outliers(
            readings_df, PLC.features, n_rounds=1, **limits
        ).filter("machine_id = 7"),
        expected,
    )


def test_machine_baselines_do_not_rescore_history(spark, sample_plant, plan_of):
    assert not re.search(
        "Scan parquet|SQRT",
        plan_of(scoring.machine_baseline_anomalies(spark, sample_plant.dir)),
    )


def test_farthest_first_iterations_read_from_cache(
    spark, sample_plant, plan_of, monkeypatch
):
    plans = []
    original_farthest_row = seeding.farthest_row
    monkeypatch.setattr(
        seeding,
        "farthest_row",
        lambda df, *args: plans.append(plan_of(df)) or original_farthest_row(df, *args),
    )
    training.farthest_first_centers(spark, sample_plant.dir, k=3)
    assert ["InMemoryTableScan" in plan for plan in plans] == [True, True]
