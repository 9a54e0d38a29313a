"""Test streaming ingestion into the history table, and jobs that read history or models written by other jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import udf

from millwatch import PI, PLC, ModelError
from millwatch.cli import main
from millwatch.plans import machines, scoring, streams, training
from millwatch.runtime import create_small_dataframe
from millwatch.sources.folders import Folder
from millwatch.sources.history import HistoryTable
from millwatch.sources.registry import Registry
from millwatch.sources.tables import SCHEMAS, PlantData, read_landed_readings
from millwatch.streaming.ingest import TopicTables
from tests import brute_force as plain
from tests.compare import assert_same_rows
from tests.plants import Plant, make_edge_case_tables, make_plc_payload
from tests.test_stream_jobs import Stop, delete_second_batch_commit


def assert_complete_history(plant, rows) -> None:
    landed = {row.reading_id: row for row in plant.rows("plc_readings")}
    expected = [
        (
            row.machine_id,
            row.read_at,
            *(getattr(row, name) for name in plain.PLC_NAMES),
            "landed",
            reading_id,
            0,
        )
        for reading_id, row in landed.items()
    ]
    streamed = plain.parse_topic_readings(plant.rows("plc_messages"))
    expected += [
        (r.machine_id, r.sent_at, *r.vector, "stream", r.message_id, r.item_no)
        for r in streamed
    ]
    assert_same_rows([row[1:] for row in rows], expected)
    assert len({row.reading_id for row in rows} - {None}) == len(rows)
    assert all(
        row.reading_id == row.source_id for row in rows if row.origin == "landed"
    )


def test_reports_run_on_streamed_history(spark, sample_plant, tmp_path):
    rows = streams.stream_into_history(
        spark, sample_plant.dir, output_dir=str(tmp_path)
    ).collect()
    assert_complete_history(sample_plant, rows)
    partitions = {
        f"read_date={row.read_at.date() if row.read_at else '__HIVE_DEFAULT_PARTITION__'}"
        for row in rows
    }
    assert {
        path.name for path in (tmp_path / "history").glob("read_date=*")
    } == partitions

    reference_path = (
        Plant.build(tmp_path / "plain", plc_readings=[row[:9] for row in rows]).path
        / "plc_readings.parquet"
    )
    actual, expected = (
        machines.machine_anomaly_rates(
            spark, PlantData(sample_plant.dir, history_dir=str(table_path))
        )
        for table_path in (tmp_path / "history", reference_path)
    )
    assert_same_rows(actual, expected)
    assert actual.groupBy().sum("n_readings").first()[0] > len(
        sample_plant.rows("plc_readings")
    )


def test_exactly_once_with_stable_ids_across_crashes_late_files_and_reruns(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_tables()
    messages = tables.pop("plc_messages")
    plant = Plant.build(tmp_path / "plant", plc_messages=messages[::2], **tables)
    original_move = Folder.move_to

    def run_stream():
        return streams.stream_into_history(
            spark, plant.dir, output_dir=str(tmp_path)
        ).collect()

    def crash_after_first_partition(folder, target):
        original_move(folder, target)
        if "read_date=" in target.path:
            raise Stop

    initial_ids = {(row.reading_id, *row[-3:]) for row in run_stream()}
    plant.add_file("plc_messages", messages[1::2], age=timedelta(days=30))
    with monkeypatch.context() as patches, pytest.raises(Stop):
        patches.setattr(Folder, "move_to", crash_after_first_partition)
        run_stream()
    delete_second_batch_commit(tmp_path)
    rows = run_stream()
    assert_complete_history(plant, rows)
    assert initial_ids < {(row.reading_id, *row[-3:]) for row in rows}
    assert_same_rows(run_stream(), rows)


def test_allocates_new_ids_when_max_id_is_in_use(spark, tmp_path):
    readings = [
        (reading_id, 1, None, *[1.0] * 6) for reading_id in (-(2**63), 0, 2**63 - 1)
    ]
    messages = [
        (i, None, None, datetime(2025, 4, 1), make_plc_payload(1, [2.0] * 6))
        for i in range(3)
    ]
    plant = Plant.build(tmp_path, plc_readings=readings, plc_messages=messages)
    assert_complete_history(
        plant, streams.stream_into_history(spark, plant.dir).collect()
    )


def with_read_counter(df, read_counter):
    """Return ``df`` instrumented to increment the ``read_counter`` accumulator each time a row is read."""
    return df.filter(
        udf(lambda: read_counter.add(1) or True, "boolean").asNondeterministic()()
    )


def make_history_and_batches(spark, base_dir, batches):
    """Create a history table containing only id 99, and a landing table with one file per message id list in ``batches``."""
    history = HistoryTable(spark, str(base_dir / "history"))
    landed = TopicTables(spark, str(base_dir), PLC).landed
    history.seed(
        create_small_dataframe(spark, [(99, *[None] * 8)], SCHEMAS["plc_readings"])
    )
    for batch_id, message_ids in enumerate(batches):
        rows = [(message_id, 0, *[None] * 10) for message_id in message_ids]
        landed.write(
            create_small_dataframe(spark, rows, landed.schema).coalesce(1), batch_id
        )
    return history, landed


def test_ingestion_scans_batches_once_to_count_and_once_to_copy(
    spark, tmp_path, monkeypatch
):
    history, landed = make_history_and_batches(
        spark, tmp_path, [range(97), [97], [98, 99]]
    )
    read_counter = spark.sparkContext.accumulator(0)
    original_read = landed.read_batches
    monkeypatch.setattr(
        landed,
        "read_batches",
        lambda batch_ids: with_read_counter(original_read(batch_ids), read_counter),
    )
    history.take_in(landed)
    assert read_counter.value == 2 * 100


@pytest.mark.parametrize(
    "batches",
    [[[]], [[5, None, 5], [], [None, 1]], [[7] * 40, [], [None], [3, 3], [2], [1]]],
    ids=["no rows", "few files", "a large file among many"],
)
def test_new_ids_follow_file_and_row_order_regardless_of_content(
    spark, tmp_path, batches
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    history, landed = make_history_and_batches(session, tmp_path, batches)
    history.take_in(landed)
    landed.write(
        create_small_dataframe(session, [(8, 0, *[None] * 10)], landed.schema),
        len(batches),
    )
    history.take_in(landed)
    source_ids = [99, *(message_id for batch in batches for message_id in batch), 8]
    assert_same_rows(
        history.read().select("reading_id", "source_id"),
        enumerate(source_ids, start=99),
    )


def make_landed_readings(spark, base_dir, ids):
    plant = Plant.build(
        base_dir / "plant",
        plc_readings=[(reading_id, *[None] * 8) for reading_id in ids],
    )
    return read_landed_readings(spark, plant.dir, PLC)


def test_seed_scans_readings_once(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"))
    read_counter = spark.sparkContext.accumulator(0)
    history.seed(
        with_read_counter(
            make_landed_readings(spark, tmp_path, range(100)), read_counter
        )
    )
    assert read_counter.value == history.read().count() == 100


@pytest.mark.parametrize(
    "ids, next_id, last_id",
    [
        ([], 0, 2**63 - 1),
        ([-9, -4, -4], -3, 2**63 - 1),
        ([5, 2**63 - 2**56 - 2], 2**63 - 2**56 - 1, 2**63 - 1),
        ([5, 2**63 - 2**56 - 1], 6, 2**63 - 2**56 - 2),
    ],
    ids=[
        "no readings",
        "repeated ids",
        "just enough room above",
        "too little room above",
    ],
)
def test_seed_records_unused_id_range(spark, tmp_path, ids, next_id, last_id):
    history = HistoryTable(spark, str(tmp_path / "history"))
    history.seed(make_landed_readings(spark, tmp_path, ids))
    assert Folder(spark, f"{tmp_path}/history/_folds").names() == [
        f"batches=0,next_id={next_id},last_id={last_id}"
    ]
    assert_same_rows(history.read().select("reading_id"), zip(set(ids)))


def test_seed_rejects_null_reading_ids(spark, tmp_path):
    with pytest.raises(TypeError):
        HistoryTable(spark, str(tmp_path / "history")).seed(
            make_landed_readings(spark, tmp_path, [1, None, None])
        )
    assert (
        Folder(spark, f"{tmp_path}/history/_folds").names()
        == Folder(spark, f"{tmp_path}/history").names()
        == []
    )


def test_trained_pi_model_scores_history_and_stream(spark, awkward_plant, tmp_path):
    training.train_pi_model(spark, awkward_plant.dir, output_dir=str(tmp_path))
    data = PlantData(awkward_plant.dir, registry_dir=str(tmp_path / "models"))
    model = Registry(spark, data.registry_dir).load("pi_live")
    assert model != awkward_plant.model("pi_live")

    landed = plain.landed_vectors(awkward_plant.rows("pi_readings"), PI.features)
    expected = zip(
        (row.reading_id for row in landed),
        plain.nearest(plain.to_matrix(landed), model.centers)[1].tolist(),
    )
    assert_same_rows(
        scoring.score_pi_readings(spark, data).select("reading_id", "distance"),
        expected,
    )
    streamed = plain.score_usable_readings(
        plain.parse_topic_readings(awkward_plant.rows("pi_messages"), "pi"), model
    )
    anomalies = [
        (reading.message_id, reading.distance)
        for reading in streamed
        if reading.is_anomaly
    ]
    assert_same_rows(
        streams.stream_pi_score(spark, data).select("message_id", "distance"), anomalies
    )


@pytest.mark.parametrize(
    "job, name",
    [
        (training.trimmed_retrain, "plc_live_trimmed"),
        (training.train_standardized_model, "plc_standardized"),
    ],
)
def test_compares_retrained_model_with_live_model(
    spark, awkward_plant, tmp_path, job, name
):
    trained_df = job(spark, awkward_plant.dir, output_dir=str(tmp_path))
    options = [
        "--models-from",
        str(tmp_path / "models"),
        "--candidate-name",
        name,
        "--save",
        str(tmp_path / "out"),
    ]
    main(["run", "model_comparison", awkward_plant.dir, *options])
    cluster_sizes_df = (
        spark.read.parquet(str(tmp_path / "out"))
        .groupBy("candidate_cluster")
        .sum("n_readings")
    )
    assert_same_rows(
        cluster_sizes_df,
        trained_df.filter("n_points > 0").select("cluster_no", "n_points"),
    )


def test_missing_registry_raises_model_error(spark, awkward_plant, tmp_path):
    with pytest.raises(ModelError, match="holds no models"):
        scoring.score_readings(
            spark, PlantData(awkward_plant.dir, registry_dir=str(tmp_path / "absent"))
        )
