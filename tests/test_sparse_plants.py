"""Test training and streaming jobs on an empty plant and on one with nearly constant readings."""

from __future__ import annotations

from datetime import datetime

import pytest

from millwatch.plans import inputs, scoring, streams, training
from millwatch.plans.catalog import JOBS
from tests.compare import assert_same_rows
from tests.plants import MODEL_CENTERS, Plant, make_plc_payload
from tests.test_sql_statements import SQL_JOBS

COMMON, RARE = [0.1] * 6, [0.1] * 5 + [0.7]
N_COMMON = 2999

# On empty input, these jobs still return rows describing the saved models or features. All others return no rows.
MODEL_DERIVED_ROW_COUNTS = {
    inputs.feature_shift_since_training: 6,
    training.retrain_validate_release: 4,
    training.retrain_and_replace_model: sum(map(len, MODEL_CENTERS.values())) + 1,
    training.kmeans_convergence_trace: 10,
    training.trimmed_retrain: len(MODEL_CENTERS["plc_live"]),
    streams.stream_threshold_refresh: len(MODEL_CENTERS["plc_live"]),
    streams.stream_center_updates: len(MODEL_CENTERS["plc_live"]),
}


@pytest.fixture(scope="module")
def monotonous_plant(tmp_path_factory) -> Plant:
    vectors = list(enumerate([COMMON] * N_COMMON + [RARE]))
    return Plant.build(
        tmp_path_factory.mktemp("monotonous"),
        plc_readings=[(i, 1, datetime(2025, 3, 3), *vector) for i, vector in vectors],
        plc_documents=[
            (i, f"{i}.json", make_plc_payload(1, vector)) for i, vector in vectors
        ],
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_JOBS])
def test_job_handles_empty_input(spark, idle_plant, name):
    assert JOBS[name](spark, idle_plant.dir).count() == MODEL_DERIVED_ROW_COUNTS.get(
        JOBS[name], 0
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_plc_model,
        training.kmeans_from_fixed_start,
        training.farthest_first_centers,
        training.per_machine_kmeans,
        training.train_on_sample,
    ],
)
def test_center_count_is_capped_at_distinct_vector_count(spark, monotonous_plant, job):
    result = job(spark, monotonous_plant.dir).select("cluster_no", "center", "n_points")
    assert_same_rows(result, [(0, COMMON, N_COMMON), (1, RARE, 1)])


def test_rare_vector_gets_own_cluster_for_every_k(spark, monotonous_plant):
    result = training.choose_cluster_count(spark, monotonous_plant.dir, max_k=3).select(
        "k", "n_points"
    )
    assert_same_rows(
        result, [(k, n_points) for k in (2, 3) for n_points in (N_COMMON, 1)]
    )


def test_constant_features_are_standardized_to_zero(spark, monotonous_plant):
    rows = training.train_standardized_model(spark, monotonous_plant.dir).collect()
    assert [(row.center[:5], row.feature_stddevs[:5]) for row in rows] == [
        ([0.0] * 5, [0.0] * 5)
    ] * 2
    assert [
        row.reading_id
        for row in scoring.score_spread_scaled(spark, monotonous_plant.dir).collect()
    ] == [N_COMMON]
