"""Test nearest-centre assignment and the anomaly rule on synthetic readings."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from millwatch import Model, ModelError, Rule, Scaling
from millwatch.operators import kernels
from millwatch.operators.label_centers import match_nearest_label_center
from millwatch.operators.nearest import ranked_center_distances, with_nearest_center
from millwatch.operators.scoring import score, summarize_model_scores, filter_unscorable
from millwatch.operators.thresholds import exact_percentiles
from millwatch.plans import scoring, scoring_sql
from millwatch.runtime import create_small_dataframe
from millwatch.sources.tables import read_table, stored_anomaly_table
from tests import brute_force as plain
from tests.compare import assert_same_rows

FEATURE_COLUMNS = ("x", "y")
MODEL = Model("two modes", [[0.0, 0.0], [10.0, 0.0]], {0: 1.0, 1: 0.5})


def make_points_df(spark, *rows):
    return create_small_dataframe(spark, rows, "x double, y double")


def get_anomaly_flags(spark, model, rule, *rows):
    return [
        row.is_anomaly
        for row in score(
            make_points_df(spark, *rows), model, FEATURE_COLUMNS, rule
        ).collect()
    ]


def test_reading_at_limit_is_normal(spark):
    assert get_anomaly_flags(
        spark, MODEL, Rule(), (0, 3), (0, math.nextafter(3, 4))
    ) == [False, True]


def test_rule_scope_selects_threshold(spark):
    assert get_anomaly_flags(spark, MODEL, Rule(scope="cluster0"), (10, 2)) == [False]
    assert get_anomaly_flags(spark, MODEL, Rule(scope="assigned"), (10, 2)) == [True]


def test_missing_threshold_defaults_to_zero(spark):
    model = Model("unfinished", MODEL.centers, {1: 5.0})
    assert get_anomaly_flags(spark, model, Rule(), (10, 0), (10, 0.001)) == [
        False,
        True,
    ]


def test_unscorable_readings_are_never_flagged(spark):
    rows = [(None, 1), (math.nan, 1), (math.inf, 1), (math.nan, None)]
    assert get_anomaly_flags(spark, MODEL, Rule(), *rows) == [None] * 4
    reasons = [
        row.reason
        for row in filter_unscorable(
            make_points_df(spark, (1, 1), *rows), FEATURE_COLUMNS
        ).collect()
    ]
    assert reasons == ["missing_field", "non_finite", "non_finite", "missing_field"]


def test_rejects_invalid_models_and_rules(spark, idle_plant):
    with pytest.raises(ModelError, match="2 features"):
        score(make_points_df(spark), MODEL, ["x"])
    with pytest.raises(ModelError, match="plc_retired"):
        scoring.score_readings(spark, idle_plant.dir, model_name="plc_retired")
    with pytest.raises(ValueError, match="scope"):
        Rule(scope="nearest")


@pytest.mark.parametrize("n_centers", [1, 9, 400])
def test_distances_are_exact_for_small_and_large_models(spark, n_centers):
    rng = np.random.default_rng(3)
    centers = (1e6 + rng.integers(0, 12, (n_centers, 2)) / 10).tolist()
    rows = (1e6 + rng.integers(0, 24, (300, 2)) / 20).tolist()
    actual = with_nearest_center(
        make_points_df(spark, *rows, (None, 0)), centers, FEATURE_COLUMNS
    ).collect()
    assert [row[2:] for row in actual] == [
        *zip(*plain.nearest(rows, centers)),
        (None, None),
    ]

    ranked = ranked_center_distances(
        make_points_df(spark, rows[0], (math.nan, 0)), centers, FEATURE_COLUMNS
    ).collect()
    by_distance = sorted(
        (plain.nearest(rows[:1], [center])[1][0], i) for i, center in enumerate(centers)
    )
    assert [row[2:] for row in ranked] == [
        (i, dist, rank) for rank, (dist, i) in enumerate(by_distance, start=1)
    ]


@settings(database=None, deadline=None)
@given(
    arrays(float, (12, 3), elements=st.floats(-1e12, 1e12)),
    arrays(
        float,
        st.tuples(st.integers(1, 40), st.just(3)),
        elements=st.floats(-1e12, 1e12),
    ),
)
def test_nearest_center_kernel_matches_brute_force(points, centers):
    labels, squared_distances = kernels.find_nearest_centers(points, centers)
    expected_labels, distances = plain.nearest(points, centers)
    assert (
        labels.tolist() == expected_labels.tolist()
        and np.sqrt(squared_distances).tolist() == distances.tolist()
    )


def test_scaled_and_unscaled_models_share_a_scan(spark):
    scaled_model = Model(
        "scaled", [[0.0, 0.0], [1.0, 0.0]], {0: 0.01}, Scaling([0.0, 7.0], [10.0, 0.0])
    )
    summary = summarize_model_scores(
        make_points_df(spark, (1, 0), (10, 2), (10, 4)),
        [scaled_model, MODEL],
        FEATURE_COLUMNS,
    )
    expected = [
        ("scaled", 0, 1, 1, 1),
        ("scaled", 1, 2, 0, 0),
        ("two modes", 0, 1, 0, 0),
        ("two modes", 1, 2, 1, 2),
    ]
    assert_same_rows(summary, expected)


def test_exact_percentiles_for_narrow_and_wide_distance_ranges(spark):
    clusters = [
        [0.0] * 50,
        [1 + i * 1e-15 for i in range(999)],
        [0.0, 1e-300, 5.0, 5.0, 1e300],
        [2.0],
    ]
    rows = [
        (i, distance) for i, distances in enumerate(clusters) for distance in distances
    ]
    result = exact_percentiles(
        create_small_dataframe(spark, rows, "cluster_no int, distance double"),
        [1, 50, 99],
    )
    expected = [
        (
            i,
            len(values),
            *(
                sorted(values)[math.ceil(percent * len(values) / 100) - 1]
                for percent in (1, 50, 99)
            ),
        )
        for i, values in enumerate(clusters)
    ]
    assert list(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("rows_per_batch", [1, 3, 10_000])
def test_label_centers_exceeding_broadcast_limit(spark, awkward_plant, rows_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    result = match_nearest_label_center(
        read_table(session, awkward_plant.dir, "embeddings"), 64, max_sent_values=3 * 64
    )
    assert_same_rows(
        result, awkward_plant.sql(scoring_sql.WIDE_VECTOR_NEAREST_CENTER).fetchall()
    )


@pytest.mark.parametrize("max_sent_values", [0, 100])
def test_ties_resolve_to_lowest_label_and_unlabelled_input_returns_no_rows(
    spark, max_sent_values
):
    rows = [(1, 9, [0.0, 0.0]), (2, 4, [6.0, 8.0]), (3, None, [3.0, 4.0])]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id bigint, label int, embedding array<float>"
    )
    expected = [(1, 9, 0.0, 0.0), (2, 4, 0.0, 2.5), (3, 4, 5.0, 2.5)]
    assert_same_rows(
        match_nearest_label_center(embeddings_df, 2, max_sent_values), expected
    )
    assert match_nearest_label_center(
        embeddings_df.filter("label IS NULL"), 2, max_sent_values
    ).isEmpty()


def test_every_landed_row_is_scored_or_quarantined(spark, awkward_plant, tmp_path):
    scored_df = scoring.score_readings(
        spark, awkward_plant.dir, output_dir=str(tmp_path)
    ).select("reading_id")
    unscorable_df = spark.read.parquet(str(tmp_path / "unscorable_readings")).select(
        "reading_id"
    )
    assert_same_rows(
        scored_df.union(unscorable_df),
        [(row.reading_id,) for row in awkward_plant.rows("plc_readings")],
    )


def test_rescore_merge_stores_candidate_anomalies_idempotently(
    spark, awkward_plant, tmp_path
):
    for _ in range(2):
        report_df = scoring.rescore_history_merge(
            spark, awkward_plant.dir, output_dir=str(tmp_path)
        )
        table = stored_anomaly_table(spark, str(tmp_path / "anomalies"))
        assert_same_rows(
            table.read(),
            report_df.filter("change_kind != 'delete'").select(*table.columns),
        )
