"""Check fault types, similar anomalies and distribution shift against a Python reference implementation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from millwatch.operators.neighbours import find_nearest_neighbours
from millwatch.plans import inputs, scoring
from millwatch.runtime import create_small_dataframe
from tests import brute_force as plain
from tests.compare import assert_same_rows


def get_historical_anomalies(plant) -> list:
    model = plant.model("plc_live")
    rows = list(
        {
            row.reading_id: row
            for row in plain.landed_vectors(plant.rows("plc_readings"))
        }.values()
    )
    for row, label, distance in zip(
        rows, *plain.nearest(plain.to_matrix(rows), model.centers)
    ):
        row.distance, row.deviations = float(distance), np.subtract(
            row.vector, model.centers[label]
        )
    return [row for row in rows if row.distance > 3 * model.thresholds[0]]


def find_three_nearest_neighbors(
    vector, candidates: np.ndarray
) -> list[tuple[int, int, float]]:
    """Return (rank, row index, distance) for the three candidates nearest to ``vector``."""
    distances = plain.nearest(candidates, [vector])[1]
    return [
        (rank, int(idx), float(distances[idx]))
        for rank, idx in enumerate(distances.argsort(kind="stable")[:3], 1)
    ]


def test_fault_types(spark, plant):
    rows = scoring.anomaly_fault_types(spark, plant.dir).collect()
    history = get_historical_anomalies(plant)
    expected = [
        (
            row.reading_id,
            row.machine_id,
            row.distance,
            list(row.deviations / row.distance),
        )
        for row in history
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    centers = [
        center
        for _, center in sorted(
            {(row.fault_type, tuple(row.type_center)) for row in rows}
        )
    ]
    signatures = np.array([row.signature for row in rows])
    sizes = Counter(row.fault_type for row in rows)
    assert len(centers) == 6
    assert [row.fault_type for row in rows] == plain.nearest(signatures, centers)[
        0
    ].tolist()
    assert all(row.n_in_type == sizes[row.fault_type] for row in rows)
    assert plain.cost(
        signatures, plain.update_centers(signatures, centers)
    ) >= 0.98 * plain.cost(signatures, centers)


def test_similar_past_anomalies(spark, plant):
    history = get_historical_anomalies(plant)
    expected = [
        (
            query.message_id,
            query.item_no,
            rank,
            history[i].reading_id,
            history[i].machine_id,
            history[i].read_at,
            distance,
        )
        for query in plain.score_usable_readings(
            plain.parse_topic_readings(plant.rows("plc_messages")),
            plant.model("plc_live"),
        )
        if query.is_anomaly
        for rank, i, distance in find_three_nearest_neighbors(
            query.vector, plain.to_matrix(history)
        )
    ]
    assert expected
    assert_same_rows(scoring.similar_past_anomalies(spark, plant.dir), expected)


@pytest.mark.parametrize("n_known", [2, 900])
def test_nearest_neighbours_are_exact_with_small_cells_and_tiles(spark, n_known):
    rng = np.random.default_rng(1)
    known, queries = (rng.integers(-6, 7, (n, 3)).astype(float) for n in (n_known, 150))
    known[::3], queries[::3], queries[1] = known[0], queries[0], 1e4
    dfs = (
        create_small_dataframe(
            spark,
            [(i, *xyz) for i, xyz in enumerate(points)],
            f"{key} long, x double, y double, z double",
        )
        for key, points in (("query_id", queries), ("reading_id", known))
    )
    expected = [
        (i, *match)
        for i, query in enumerate(queries)
        for match in find_three_nearest_neighbors(query, known)
    ]
    assert_same_rows(
        find_nearest_neighbours(*dfs, ["x", "y", "z"], 3, cell_rows=16, tile_rows=8),
        expected,
    )


def test_feature_shift(spark, plant):
    live = plain.to_matrix(
        reading
        for reading in plain.parse_topic_readings(plant.rows("plc_messages"))
        if reading.is_usable
    )
    expected = []
    for name, old, new in zip(
        plain.PLC_NAMES,
        np.sort(plain.document_vectors(plant.rows("plc_documents")).T),
        live.T,
    ):
        old_cdf, new_cdf = (
            np.sort(sample).searchsorted([*old, *new], "right") / len(sample)
            for sample in (old, new)
        )
        n_out_of_range = int(((new < old[0]) | (new > old[-1])).sum())
        ks_statistic = abs(old_cdf - new_cdf).max()
        expected.append(
            (
                name,
                len(old),
                len(new),
                old.mean(),
                new.mean(),
                n_out_of_range,
                ks_statistic,
            )
        )
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    assert_same_rows(
        inputs.feature_shift_since_training(no_coalesce_session, plant.dir), expected
    )
