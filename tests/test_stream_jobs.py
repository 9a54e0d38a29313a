"""Test streaming jobs against Python reference implementations, in a single run and across restarts."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from millwatch.plans import streams
from millwatch.sources import topics
from millwatch.sources.registry import Registry
from millwatch.sources.sinks import KeyedTable
from millwatch.streaming import recovery
from tests import brute_force as plain
from tests.compare import assert_same_rows
from tests.plants import Plant, make_edge_case_tables

FIVE_MINUTES = timedelta(minutes=5)


def floor_timestamp(timestamp, interval):
    return timestamp - (timestamp - datetime(1970, 1, 1)) % interval


def score_readings(plant, topic="plc", model_name=None):
    readings = plain.parse_topic_readings(plant.rows(f"{topic}_messages"), topic)
    return plain.score_usable_readings(
        readings, plant.model(model_name or f"{topic}_live")
    )


def filter_with_time_and_machine(readings):
    return [
        reading
        for reading in readings
        if reading.sent_at and reading.machine_id is not None
    ]


def plc_anomalies(plant):
    anomalies = [reading for reading in score_readings(plant) if reading.is_anomaly]
    return [
        (r.message_id, r.item_no, r.machine_id, r.vector, r.cluster_no, r.distance)
        for r in anomalies
    ]


def pi_anomalies(plant):
    anomalies = [
        reading for reading in score_readings(plant, "pi") if reading.is_anomaly
    ]
    return [
        (r.message_id, r.item_no, r.message_key, r.vector, r.cluster_no, r.distance)
        for r in anomalies
    ]


def pi_table(plant):
    return [
        (
            message.message_id,
            item_no,
            *(
                plain.parse_number(plain.as_dict(item).get(name))
                for name in plain.PI_NAMES
            ),
        )
        for message in plant.rows("pi_messages")
        for item_no, item in enumerate(plain.parse_items(message.payload) or [])
    ]


def volumes(plant):
    tables = {
        topic: plain.parse_topic_readings(plant.rows(f"{topic}_messages"), topic)
        for topic in ("plc", "pi")
    }
    tables["anomalies"] = [
        reading for reading in score_readings(plant) if reading.is_anomaly
    ]
    return [
        (sink, day, len(rows), len({row.message_id for row in rows}))
        for sink, table in tables.items()
        for day, rows in plain.group_by(
            table, lambda row: row.arrived_at.date()
        ).items()
    ]


def latest_readings(plant):
    history = plain.landed_vectors(plant.rows("plc_readings"))
    landed = [(r.machine_id, r.read_at, 0, r.reading_id, 0, r.vector) for r in history]
    streamed = [
        (r.machine_id, r.sent_at, 1, r.message_id, r.item_no, r.vector)
        for r in score_readings(plant)
    ]
    candidates = [row for row in landed + streamed if None not in row[:2]]
    latest = map(max, plain.group_by(candidates, lambda row: row[0]).values())
    return [
        (machine, ts, ("landed", "stream")[rank], row_id, *vector)
        for machine, ts, rank, row_id, _, vector in latest
    ]


def traffic(plant):
    intervals = plain.group_by(
        plant.rows("plc_messages"),
        lambda m: floor_timestamp(m.arrived_at, timedelta(seconds=2)),
    )
    for start, messages in intervals.items():
        is_usable = [
            reading.is_usable for reading in plain.parse_topic_readings(messages)
        ]
        yield start, len(messages), sum(
            not plain.parse_items(m.payload) for m in messages
        ), len(is_usable), sum(is_usable)


def lags(plant):
    for topic in ("plc", "pi"):
        by_hour = plain.group_by(
            plant.rows(f"{topic}_messages"),
            lambda m: floor_timestamp(m.arrived_at, timedelta(hours=1)),
        )
        for hour, messages in by_hour.items():
            lags_us = [
                (m.arrived_at - m.sent_at) // timedelta(microseconds=1)
                for m in messages
                if m.sent_at
            ]
            n_ahead = sum(lag < 0 for lag in lags_us)
            n_late = sum(lag > 600e6 for lag in lags_us)
            yield topic, hour, len(messages), len(messages) - len(
                lags_us
            ), n_ahead, n_late, max(lags_us, default=None)


def windows(plant):
    keyed_readings = [
        (
            (
                reading.machine_id,
                floor_timestamp(reading.sent_at, FIVE_MINUTES) - offset * FIVE_MINUTES,
            ),
            reading,
        )
        for reading in filter_with_time_and_machine(score_readings(plant))
        for offset in (0, 1)
    ]
    for window, group in plain.group_by(keyed_readings, lambda pair: pair[0]).items():
        yield *window, len(group), sum(r.is_anomaly for _, r in group), max(
            r.distance for _, r in group
        )


def confirmations(plant):
    def count_per_window(readings):
        valid_readings = [
            reading
            for reading in readings
            if reading.sent_at and reading.message_key is not None
        ]
        return Counter(
            (reading.message_key, floor_timestamp(reading.sent_at, FIVE_MINUTES))
            for reading in valid_readings
        )

    pi_readings = plain.parse_topic_readings(plant.rows("pi_messages"), "pi")
    detections = count_per_window(
        r for r in pi_readings if plain.is_finite(r.vector[3]) and r.vector[3] > 0
    )
    anomalies = count_per_window(r for r in score_readings(plant) if r.is_anomaly)
    return [
        (*window, anomalies[window], detections[window])
        for window in anomalies.keys() & detections.keys()
    ]


def incidents(plant):
    sessions = []
    for r in sorted(
        (
            r
            for r in filter_with_time_and_machine(score_readings(plant))
            if r.is_anomaly
        ),
        key=lambda r: (r.machine_id, r.sent_at),
    ):
        previous = sessions[-1][-1] if sessions else None
        if (
            previous is None
            or previous.machine_id != r.machine_id
            or r.sent_at - previous.sent_at > FIVE_MINUTES
        ):
            sessions.append([])
        sessions[-1].append(r)
    return [
        (
            s[0].machine_id,
            s[0].sent_at,
            s[-1].sent_at,
            len(s),
            max(r.distance for r in s),
        )
        for s in sessions
    ]


def run_alerts(plant):
    run_lengths = Counter()
    for r in sorted(
        score_readings(plant), key=lambda r: (r.arrived_at, r.message_id, r.item_no)
    ):
        run_lengths[r.machine_id] = run_lengths[r.machine_id] + 1 if r.is_anomaly else 0
        if run_lengths[r.machine_id] == 3 and r.machine_id is not None:
            yield r.message_id, r.item_no, r.machine_id, r.arrived_at, r.distance


def live_thresholds(plant):
    model = plant.model("plc_live")
    for cluster_no, _, n_points, mean in plain.clusters(
        plain.to_matrix(score_readings(plant)), model.centers
    ):
        yield cluster_no, n_points, model.thresholds.get(cluster_no), (
            mean if n_points else model.thresholds.get(cluster_no)
        )


def daily_centers(plant):
    centers = np.array(plant.model("plc_live").centers)
    weights, counts = [0.0] * len(centers), [0] * len(centers)
    for _, readings in sorted(
        plain.group_by(
            score_readings(plant), lambda reading: reading.arrived_at.date()
        ).items()
    ):
        points, weights = plain.to_matrix(readings), [weight / 2 for weight in weights]
        labels, _ = plain.nearest(points, centers)
        for label in set(labels):
            group = points[labels == label]
            centers[label] = (weights[label] * centers[label] + group.sum(axis=0)) / (
                weights[label] + len(group)
            )
            weights[label] += len(group)
            counts[label] += len(group)
    return zip(range(len(centers)), centers.tolist(), weights, counts)


def plc_table(plant):
    readings = plain.parse_topic_readings(plant.rows("plc_messages"))
    return [(r.message_id, r.item_no, r.machine_id, *r.vector) for r in readings]


def anomalies_across_the_switch(plant):
    return [
        (r.message_id, r.item_no, r.machine_id, name, r.cluster_no, r.distance)
        for name in ("plc_live", "plc_candidate")
        for r in score_readings(plant, model_name=name)
        if r.is_anomaly
        and (r.arrived_at < datetime(2025, 4, 3, 12)) == (name == "plc_live")
    ]


RESUMABLE_JOBS = {
    streams.stream_plc_land_restart: plc_table,
    streams.stream_model_reload: anomalies_across_the_switch,
    streams.stream_plc_land_and_score: plc_anomalies,
    streams.stream_pi_score: pi_anomalies,
    streams.stream_pi_land: pi_table,
    streams.stream_both_topics: volumes,
    streams.stream_latest_reading_upsert: latest_readings,
    streams.stream_batch_counts: traffic,
    streams.stream_delivery_lag: lags,
    streams.stream_anomaly_windows: windows,
    streams.stream_confirmed_anomalies: confirmations,
    streams.stream_anomaly_incidents: incidents,
    streams.stream_consecutive_alerts: run_alerts,
    streams.stream_threshold_refresh: live_thresholds,
    streams.stream_center_updates: daily_centers,
}
parametrize_resumable_jobs = pytest.mark.parametrize(
    "job", RESUMABLE_JOBS, ids=lambda job: job.__name__
)


def run_incrementally(spark, job, base_dir, n_parts=2, in_arrival_order=False):
    """Add the edge-case messages in chunks, resuming ``job`` after each. Return the plant and the final result.

    Each file is backdated to 30 days before the previous one, as if it had been restored from a backup.
    """
    tables = make_edge_case_tables()
    topic_messages = {
        name: tables.pop(name) for name in ("plc_messages", "pi_messages")
    }
    plant = Plant.build(base_dir / "plant", **tables)
    for part in range(n_parts):
        for name, messages in topic_messages.items():
            messages = (
                sorted(messages, key=lambda row: (row[3], row[0]))
                if in_arrival_order
                else messages
            )
            chunk = messages[
                len(messages) * part // n_parts : len(messages) * (part + 1) // n_parts
            ]
            plant.add_file(name, chunk, age=timedelta(days=30 * part))
        result = job(spark, plant.dir, output_dir=str(base_dir / "out"))
    return plant, result


def delete_second_batch_commit(output_dir):
    """Delete the second batch's checkpoint commit to force a replay, simulating a crash after its writes."""
    commit_files = list((output_dir / "progress").glob("*/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@parametrize_resumable_jobs
def test_job_matches_reference_in_single_run(spark, sample_plant, job):
    expected = list(RESUMABLE_JOBS[job](sample_plant))
    assert expected
    assert_same_rows(job(spark, sample_plant.dir), expected)


@parametrize_resumable_jobs
def test_job_matches_reference_after_resume_and_replay(spark, tmp_path, job):
    plant, result = run_incrementally(spark, job, tmp_path)
    expected = list(RESUMABLE_JOBS[job](plant))
    assert expected
    assert_same_rows(result, expected)

    delete_second_batch_commit(tmp_path / "out")
    assert_same_rows(job(spark, plant.dir, output_dir=str(tmp_path / "out")), expected)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_anomaly_windows,
        streams.stream_anomaly_incidents,
        streams.stream_latest_reading_upsert,
    ],
)
def test_job_matches_reference_after_table_compaction(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    plant = Plant.build(tmp_path / "plant", n_files=9, **make_edge_case_tables())
    assert_same_rows(
        job(spark, plant.dir, output_dir=str(tmp_path / "out")),
        RESUMABLE_JOBS[job](plant),
    )
    assert list((tmp_path / "out").glob("*/versions-0-7"))


ORDERED_JOBS = [streams.stream_consecutive_alerts, streams.stream_center_updates]


@pytest.mark.parametrize("job", ORDERED_JOBS)
def test_handles_dates_and_anomaly_runs_spanning_batches(spark, tmp_path, caplog, job):
    plant, result = run_incrementally(
        spark, job, tmp_path, n_parts=3, in_arrival_order=True
    )
    assert_same_rows(result, RESUMABLE_JOBS[job](plant))
    assert "out of order" not in caplog.text


class Stop(Exception):
    """Raised by tests to simulate a job crash."""


@pytest.mark.parametrize("job", ORDERED_JOBS)
def test_recovers_from_crash_between_commits_with_out_of_order_batches(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    plant = Plant.build(tmp_path / "plant")
    messages = make_edge_case_tables()["plc_messages"]
    original_write = KeyedTable.write
    written_tables = []

    def crash_on_second_write(table, rows, batch_id):
        if written_tables:
            raise Stop
        original_write(table, rows, batch_id)
        written_tables.append(table)

    for part in range(9):
        plant.add_file("plc_messages", messages[part::9])
        if part == 4:
            with monkeypatch.context() as patches, pytest.raises(Stop):
                patches.setattr(KeyedTable, "write", crash_on_second_write)
                job(spark, plant.dir, output_dir=str(tmp_path / "out"))
            committed_df = written_tables[0].read()
            assert committed_df.count() > 0
            assert (
                "arrival_date" not in committed_df.columns
                or committed_df.select("arrival_date").distinct().count() == 1
            )
    assert_same_rows(
        job(spark, plant.dir, output_dir=str(tmp_path / "out")),
        RESUMABLE_JOBS[job](plant),
    )
    assert list((tmp_path / "out").glob("progress/*/commits/9"))


def assert_one_message_per_delivery(plant, result):
    def get_dedup_key(message):
        return (
            message.message_key,
            message.sent_at or message.message_id,
            message.payload,
        )

    deduplicated = result.collect()
    messages = plant.rows("plc_messages")
    assert Counter(map(get_dedup_key, deduplicated)) == Counter(
        set(map(get_dedup_key, messages))
    )
    assert set(map(tuple, deduplicated)) <= {
        (m.message_id, m.message_key, m.sent_at, m.payload) for m in messages
    }
    assert len(deduplicated) < len(messages)


def test_retries_are_deduplicated(spark, sample_plant):
    assert_one_message_per_delivery(
        sample_plant, streams.stream_retry_dedup(spark, sample_plant.dir)
    )


def test_retries_are_deduplicated_across_restarts(spark, tmp_path):
    assert_one_message_per_delivery(
        *run_incrementally(spark, streams.stream_retry_dedup, tmp_path)
    )


@pytest.mark.parametrize(
    "n_files",
    [None, 1, 4],
    ids=["a file", "a folder with one file", "a file per batch"],
)
def test_recovery_job_restarts_mid_stream_for_any_file_layout(
    spark, sample_plant, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    plant = (
        Plant.build(tmp_path / "plant", n_files, **make_edge_case_tables())
        if n_files
        else sample_plant
    )
    original_start_ingest = recovery.start_ingest
    row_counts_at_start = []

    def spy_start_ingest(messages, tables, run, store):
        row_counts_at_start.append(tables.landed.read().count())
        return original_start_ingest(messages, tables, run, store=store)

    monkeypatch.setattr(recovery, "start_ingest", spy_start_ingest)
    assert_same_rows(
        streams.stream_plc_land_restart(spark, plant.dir), plc_table(plant)
    )
    assert 0 == row_counts_at_start[0] < row_counts_at_start[1] < row_counts_at_start[2]


def test_candidate_model_is_deployed_once_at_cutover_time(spark, tmp_path):
    plant = Plant.build(tmp_path / "plant")
    messages = make_edge_case_tables()["plc_messages"]
    registry = Registry(spark, str(tmp_path / "models"))
    deployments_per_run = []
    for before_cutover in (True, False, None):
        plant.add_file(
            "plc_messages",
            [
                row
                for row in messages
                if (row[3] < datetime(2025, 4, 3, 12)) == before_cutover
            ],
        )
        result = streams.stream_model_reload(spark, plant.dir, output_dir=str(tmp_path))
        deployments_per_run.append(
            [deployment.model.name for deployment in registry.deployments("plc")]
        )
    assert deployments_per_run == [
        ["plc_live"],
        ["plc_live", "plc_candidate"],
        ["plc_live", "plc_candidate"],
    ]
    assert {row.model_name for row in result.collect()} == {"plc_live", "plc_candidate"}
    assert_same_rows(result, anomalies_across_the_switch(plant))


def test_stream_is_scored_with_newly_trained_model(spark, plant):
    rows = streams.train_then_score_stream(spark, plant.dir).collect()
    train_points = plain.document_vectors(plant.rows("plc_documents"))
    stream_points = plain.to_matrix(score_readings(plant))
    centers = [row.center for row in rows]
    clusters = plain.clusters(train_points, centers)
    cutoff = 3 * clusters[0][3]
    expected = [
        (
            cluster_no,
            center,
            threshold,
            len(distances),
            int((distances > cutoff).sum()),
            len(train_points),
            len(stream_points),
        )
        for (cluster_no, center, _, threshold), distances in zip(
            clusters, plain.cluster_distances(stream_points, centers)
        )
    ]
    assert len(rows) == 6
    assert_same_rows(rows, expected)
    assert plain.cost(
        train_points, plain.update_centers(train_points, centers)
    ) >= 0.98 * plain.cost(train_points, centers)
