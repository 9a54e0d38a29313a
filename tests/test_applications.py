"""Tests for the CLI, settings files and streaming queries. All hosts, readings and malformed payloads are synthetic."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.clustering import KMeans
from pyspark.mllib.clustering import KMeansModel

from millwatch import PI, PLC, Model, ModelError
from millwatch.cli import main
from millwatch.plans import streams
from millwatch.runtime import create_small_dataframe
from millwatch.settings import Feed, StreamSettings, TrainingSettings
from millwatch.sources.registry import Registry
from millwatch.sources.sinks import ConnectorTable
from millwatch.sources.tables import (
    read_landed_readings,
    get_or_init_registry,
    table_path,
)
from millwatch.sources.topics import RECORD_SCHEMA, FileTopic, messages_from_records
from millwatch.streaming import alerts, deliveries, monitors
from millwatch.streaming.application import Application
from millwatch.streaming.ingest import TopicTables, start_ingest
from millwatch.streaming.rollout import (
    DriftPolicy,
    SelfRetrainingScorer,
    start_deployed_scoring,
)
from millwatch.streaming.runner import StreamRun, running
from tests import brute_force as plain
from tests.compare import assert_same_rows
from tests.plants import Plant, make_plc_payload

NOON = datetime(2025, 4, 1, 12)
NORMAL = make_plc_payload(1, [10.0] * 6)
FAULTY = make_plc_payload(1, [99.0] * 6)


@pytest.fixture
def live_plant(tmp_path) -> Plant:
    return Plant.build(tmp_path / "plant")


def write_plc_messages(
    plant, *payloads, sent_at=NOON, arrived_at=None, age=timedelta(0)
):
    first_id = len(plant.rows("plc_messages"))
    rows = [
        (first_id + i, "machine-1", sent_at, arrived_at or sent_at, payload)
        for i, payload in enumerate(payloads)
    ]
    plant.add_file("plc_messages", rows, age)


def topic(plant, sensor=PLC) -> FileTopic:
    return FileTopic(table_path(plant.dir, f"{sensor.name}_messages"))


def make_catch_up_run(tmp_path, checkpoint_name="progress") -> StreamRun:
    return StreamRun(str(tmp_path / checkpoint_name), interval=None)


def test_cli_trains_and_streams(spark, live_plant, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    lines = [
        make_plc_payload(1, [center + noise] * 6)
        for center in (10, 20)
        for noise in (-0.5, 0, 0.5)
    ]
    (tmp_path / "in" / "readings.json").write_text("\n".join(lines))
    settings_path = tmp_path / "plant.toml"
    settings_path.write_text(f"""
        registry_dir = "{tmp_path}/models"
        training = {{ output_dir = "{tmp_path}/training", model_name = "press", k = 2 }}
        [streaming]
        output_dir = "{tmp_path}/tables"
        checkpoint_dir = "{tmp_path}/progress"
        print_anomalies = true
        [streaming.feeds.plc]
        model_name = "press"
        files = {{ path = "{topic(live_plant).path}" }}
        connector = {{ format = "json", options = {{ path = "{tmp_path}/store" }} }}
    """)
    write_plc_messages(live_plant, NORMAL, FAULTY, "not JSON")

    main(["train", str(settings_path), str(tmp_path / "in"), "--by-line"])
    main(["stream", str(settings_path), "--once"])

    tables = TopicTables(spark, str(tmp_path / "tables"), PLC)
    assert sorted(Registry(spark, str(tmp_path / "models")).load("press").centers) == [
        [10.0] * 6,
        [20.0] * 6,
    ]
    assert_same_rows(
        spark.read.json(str(tmp_path / "store")).select("message_id", "speed"),
        [(0, 10.0), (1, 99.0)],
    )
    assert_same_rows(
        tables.anomalies.read().select("message_id", "model_name"), [(1, "press")]
    )
    assert_same_rows(
        tables.quarantine.read().select("reason", "payload"),
        [("malformed", "not JSON")],
    )
    assert "[99.0, 99.0," in capsys.readouterr().out


def test_cli_imports_mllib_models_with_their_thresholds(spark, tmp_path):
    models_dir, thresholds_dir, registry_dir = (
        str(tmp_path / name) for name in ("models", "thresholds", "registry")
    )
    KMeansModel([[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]]).save(
        spark.sparkContext, f"{models_dir}/press"
    )
    fitted_model = KMeans(k=2, seed=1).fit(
        spark.range(2).selectExpr("array(double(id)) AS features")
    )
    fitted_model.save(f"{models_dir}/lathe")
    for name, rows in (("press", [(0, 0.5), (2, 1.5)]), ("lathe", [(1, 2.5)])):
        with pytest.raises(SystemExit, match="is incomplete"):
            main(["import", models_dir, thresholds_dir, registry_dir])
        create_small_dataframe(
            spark, rows, "cluster int, threshold double"
        ).write.parquet(f"{thresholds_dir}/{name}")
    assert Registry(spark, registry_dir).names() == []

    main(["import", models_dir, thresholds_dir, registry_dir])
    assert Registry(spark, registry_dir).load_all() == {
        "press": Model("press", [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]], {0: 0.5, 2: 1.5}),
        "lathe": Model(
            "lathe",
            [list(center) for center in fitted_model.clusterCenters()],
            {1: 2.5},
        ),
    }


def test_cli_passes_options_as_job_parameters(spark, awkward_plant, tmp_path):
    main(
        [
            "run",
            "multiplier_sweep",
            awkward_plant.dir,
            "--multipliers",
            "2",
            "2.5",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert sorted(
        row.multiplier for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ) == [2, 2, 2.5, 2.5]
    with pytest.raises(SystemExit, match="no centres are saved for model 'absent'"):
        main(["run", "anomaly_preview", awkward_plant.dir, "--model-name", "absent"])


def test_example_settings_are_valid():
    path = str(Path(__file__).parents[1] / "examples" / "plant.toml")
    settings = StreamSettings.from_file(path)
    plc, pi = settings.feeds
    assert settings.registry_dir == TrainingSettings.from_file(path).registry_dir
    assert (
        plc.topic.reader_options()["kafka.group.id"]
        != pi.topic.reader_options()["kafka.group.id"]
    )
    assert (plc.store, pi.model_name) == (
        ConnectorTable.cassandra("plant", "plc_readings"),
        None,
    )


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("", "no such table"),
        ("[streaming", "plant.toml"),
        ("[streaming.feeds.plc]", "either files or kafka"),
        ("[streaming.feeds.lathe.files]\npath = 'in'", "unknown sensor"),
        (
            "[streaming]\noutput_dir = 'out'\ncheckpoint_dir = 'progress'\nintervall = '1 second'",
            "intervall",
        ),
    ],
)
def test_invalid_settings_exit_with_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "plant.toml").write_text(text)
    with pytest.raises(SystemExit, match=complaint):
        main(["stream", str(tmp_path / "plant.toml")])


def test_converts_kafka_records_to_messages(spark):
    timestamp = NOON.replace(tzinfo=UTC)
    headers = [("other", b"x"), ("sent_at", b"2025-03-09T02:30:00.000001")]
    records = [
        (b"machine-1", b"{}", "plc", 0, 5, timestamp, 1, headers),
        (None, None, "plc", 1, 5, timestamp, 0, None),
        (None, b"\xff", "plc", 1, 6, timestamp, 1, [("sent_at", b"soon")]),
    ]
    assert_same_rows(
        messages_from_records(create_small_dataframe(spark, records, RECORD_SCHEMA)),
        [
            (5, "machine-1", datetime(2025, 3, 9, 2, 30, 0, 1), NOON, "{}"),
            (2**48 + 5, None, NOON, NOON, None),
            (2**48 + 6, None, None, NOON, "\N{REPLACEMENT CHARACTER}"),
        ],
    )


@pytest.mark.parametrize("model_name", ["absent", "plc_live"])
def test_no_stream_starts_if_any_model_is_missing_or_incompatible(
    spark, live_plant, tmp_path, model_name
):
    get_or_init_registry(spark, live_plant.dir, str(tmp_path / "models"))
    feeds = [
        Feed(PLC, topic(live_plant), "plc_live"),
        Feed(PI, topic(live_plant, PI), model_name),
    ]
    dirs = (str(tmp_path / name) for name in ("out", "progress", "models"))
    with pytest.raises(ModelError):
        Application(spark, StreamSettings(feeds, *dirs)).start()
    assert not spark.streams.active


def test_batch_without_readings_writes_nothing(spark, live_plant, tmp_path):
    write_plc_messages(live_plant, None, " ", "[]")
    tables = TopicTables(spark, str(tmp_path / "out"), PLC)
    model = live_plant.model("plc_live")
    start_ingest(
        topic(live_plant).read(spark), tables, make_catch_up_run(tmp_path), model
    ).awaitTermination()
    assert not (tmp_path / "out").exists()


def test_strict_stream_fails_on_invalid_batch_without_data_loss(
    spark, live_plant, tmp_path
):
    write_plc_messages(live_plant, NORMAL, NORMAL[:-1])
    messages = topic(live_plant).read(spark)
    tables = TopicTables(spark, str(tmp_path / "out"), PLC)
    with pytest.raises(StreamingQueryException, match="unusable input"):
        start_ingest(
            messages, tables, make_catch_up_run(tmp_path), strict=True
        ).awaitTermination()
    assert tables.landed.read().count() == 0
    start_ingest(messages, tables, make_catch_up_run(tmp_path)).awaitTermination()
    assert (tables.landed.read().count(), tables.quarantine.read().count()) == (1, 1)
    with pytest.raises(ValueError, match="records no progress"):
        start_ingest(messages, tables, make_catch_up_run(tmp_path, "other progress"))


def test_watermark_bounds_window_state(spark, live_plant, tmp_path):
    table = monitors.window_table(spark, str(tmp_path / "windows"))
    model = live_plant.model("plc_live")
    write_plc_messages(
        live_plant, FAULTY, sent_at=NOON + timedelta(days=400), arrived_at=NOON
    )
    skew_limit = monitors.ClockSkewLimit(
        timedelta(hours=1),
        monitors.clock_skew_table(spark, str(tmp_path / "off clock")),
    )
    event_times = [NOON + timedelta(days=day) for day in range(3)]
    for event_time in event_times:
        write_plc_messages(live_plant, NORMAL, FAULTY, sent_at=event_time)
        messages = topic(live_plant).read(spark)
        run = make_catch_up_run(tmp_path)
        query = monitors.start_anomaly_windows(
            messages, model, table, run, horizon=skew_limit
        )
        query.awaitTermination()
    expected = [
        (1, event_time - timedelta(minutes=offset), 2, 1)
        for event_time in event_times
        for offset in (0, 5)
    ]
    assert_same_rows(table.read().drop("max_distance"), expected)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert_same_rows(
        skew_limit.quarantine.read(), [(0, NOON + timedelta(days=400), NOON)]
    )


def test_watermark_bounds_deduplication_state(spark, live_plant, tmp_path):
    table = deliveries.deduplicated_message_table(spark, str(tmp_path / "passed"))
    for minutes, payload in [(0, NORMAL), (30, NORMAL), (600, FAULTY), (601, NORMAL)]:
        write_plc_messages(
            live_plant, payload, arrived_at=NOON + timedelta(minutes=minutes)
        )
        messages = topic(live_plant).read(spark)
        deliveries.start_message_deduplication(
            messages, table, make_catch_up_run(tmp_path), timedelta(hours=1)
        ).awaitTermination()
    assert sorted(row.message_id for row in table.read().collect()) == [0, 2, 3]


def test_deployments_take_effect_within_a_batch_and_across_restarts(
    spark, live_plant, tmp_path
):
    get_or_init_registry(spark, live_plant.dir, str(tmp_path / "models"))
    tables = TopicTables(spark, str(tmp_path / "out"), PLC)
    hour = timedelta(hours=1)
    for deployment in [
        ("plc_live", None),
        ("plc_candidate", NOON),
        ("plc_live", NOON + hour),
    ]:
        for arrival_time in (NOON - hour, NOON, NOON + hour):
            write_plc_messages(live_plant, FAULTY, arrived_at=arrival_time)
        registry = Registry(spark, str(tmp_path / "models"))
        registry.deploy("plc", *deployment)
        messages = topic(live_plant).read(spark)
        start_deployed_scoring(
            messages, registry, tables, make_catch_up_run(tmp_path)
        ).awaitTermination()
    expected = [
        (i, "plc_candidate" if i in (4, 5, 7) else "plc_live") for i in range(9)
    ]
    assert_same_rows(
        tables.anomalies.read().select("message_id", "model_name"), expected
    )


def test_stream_job_accepts_custom_directories(spark, live_plant, tmp_path):
    write_plc_messages(live_plant, NORMAL, FAULTY)
    dirs = {
        name: str(tmp_path / name)
        for name in ("registry_dir", "output_dir", "checkpoint_dir")
    }
    get_or_init_registry(spark, live_plant.dir, dirs["registry_dir"])
    result = streams.stream_plc_land_and_score(
        spark, "unused", topic_dir=topic(live_plant).path, **dirs
    )
    assert [row.message_id for row in result.collect()] == [1]
    assert (tmp_path / "checkpoint_dir" / "commits" / "0").exists()


def test_model_retrained_on_drift_survives_restarts_and_failed_retraining(
    spark, live_plant, tmp_path
):
    registry = get_or_init_registry(spark, live_plant.dir, str(tmp_path / "models"))
    history = read_landed_readings(spark, live_plant.dir, PLC)
    tables = TopicTables(spark, str(tmp_path), PLC)
    policy = DriftPolicy(min_readings=10, lookback=timedelta(hours=1))
    for day, mean in enumerate([10.0, 14.0, 14.0, 1e200]):
        payloads = [
            make_plc_payload(1, [mean + noise] * 6) for noise in (-0.5, 0.5)
        ] * 5
        write_plc_messages(live_plant, *payloads, sent_at=NOON + timedelta(days=day))
        scorer = SelfRetrainingScorer(
            spark, registry, "plc_live", history, tables, str(tmp_path / "log"), policy
        )
        scorer.start(
            topic(live_plant).read(spark), make_catch_up_run(tmp_path)
        ).awaitTermination()

    log = scorer.log().select(
        "batch_no", "model_version", "n_anomalies", "n_retrained", "next_version"
    )
    assert_same_rows(
        log, [(0, 1, 0, 0, 1), (1, 1, 10, 10, 2), (2, 2, 0, 0, 2), (3, 2, 10, 0, 2)]
    )
    assert registry.load("plc_live").centers[0] == [14.0] * 6


@pytest.mark.parametrize("n_in_cluster_0", [0, 1, 20])
def test_retraining_keeps_threshold_if_cluster_0_has_no_variance(
    spark, live_plant, tmp_path, n_in_cluster_0
):
    payloads = [make_plc_payload(1, [20.0 + noise] * 6) for noise in (-1, 1)] * 100 + [
        NORMAL
    ] * n_in_cluster_0
    for day in range(3):
        write_plc_messages(
            live_plant,
            *payloads,
            sent_at=NOON + timedelta(days=day),
            age=timedelta(days=30 * day),
        )
        log = streams.stream_drift_retraining(
            spark, live_plant.dir, output_dir=str(tmp_path / "out")
        )
    expected = [(batch_no, len(payloads), 0, 2) for batch_no in range(3)]
    assert_same_rows(
        log.select("batch_no", "n_scored", "n_anomalies", "next_version"), expected
    )
    assert (
        Registry(spark, str(tmp_path / "out" / "models")).load("plc_live").thresholds[0]
        == 2.0
    )


def test_drift_retraining_on_out_of_order_messages_is_independent_of_batching(
    spark, live_plant, tmp_path, monkeypatch
):
    rng = random.Random(1)
    daily_means = [
        (NOON + timedelta(days=day), mean)
        for day, mean in enumerate([10.0, 14.0, 14.0])
    ] * 120
    rows = [
        (
            i,
            "machine-1",
            timestamp,
            timestamp,
            make_plc_payload(1, [rng.gauss(mean, 0.5)] * 6),
        )
        for i, (timestamp, mean) in enumerate(daily_means)
    ]
    rng.shuffle(rows)
    for file_index in range(3):
        live_plant.add_file("plc_messages", rows[file_index::3])
    single_batch_log = streams.stream_drift_retraining(
        spark, live_plant.dir, output_dir=str(tmp_path / "whole")
    )
    monkeypatch.setattr(
        FileTopic, "of_archive", lambda spark, path: FileTopic(path, files_per_batch=1)
    )
    multi_batch_log = streams.stream_drift_retraining(
        spark, live_plant.dir, output_dir=str(tmp_path / "split")
    )

    assert_same_rows(
        single_batch_log.select("batch_no", "n_scored", "next_version"),
        [(0, 120, 1), (0, 120, 2), (0, 120, 2)],
    )
    assert_same_rows(
        multi_batch_log.drop("batch_no"), single_batch_log.drop("batch_no")
    )
    assert all(entry.batch_no >= 2 for entry in multi_batch_log.collect())
    assert_same_rows(
        *(
            Registry(spark, str(tmp_path / name / "models")).table()
            for name in ("split", "whole")
        )
    )


def test_late_readings_trigger_and_roll_back_retraining(spark, live_plant, tmp_path):
    registry = get_or_init_registry(spark, live_plant.dir, str(tmp_path / "models"))
    history = read_landed_readings(spark, live_plant.dir, PLC)
    tables = TopicTables(spark, str(tmp_path), PLC)
    policy = DriftPolicy(min_readings=10, lookback=timedelta(hours=1))
    write_plc_messages(
        live_plant, make_plc_payload(1, [14.0] * 6), sent_at=NOON + timedelta(days=1)
    )
    drifted_payloads = [
        make_plc_payload(1, [14.0 + noise] * 6) for noise in (-0.5, 0.5)
    ] * 3
    steps = [
        (drifted_payloads, [(6, 6, 0), (1, 1, 0)], range(7), 10.0),
        (drifted_payloads, [(12, 12, 12), (1, 0, 0)], range(1, 13), 14.0),
        ([NORMAL] * 200, [(212, 12, 0), (1, 1, 0)], range(13), 10.0),
    ]
    for payloads, expected_log, expected_anomaly_ids, expected_center in steps:
        write_plc_messages(live_plant, *payloads)
        scorer = SelfRetrainingScorer(
            spark, registry, "plc_live", history, tables, str(tmp_path / "log"), policy
        )
        scorer.start(
            topic(live_plant).read(spark), make_catch_up_run(tmp_path)
        ).awaitTermination()
        assert_same_rows(
            scorer.log().select("n_scored", "n_anomalies", "n_retrained"), expected_log
        )
        assert sorted(
            row.message_id for row in scorer.anomalies.read().collect()
        ) == list(expected_anomaly_ids)
        assert registry.load("plc_live").centers[0] == [expected_center] * 6


def wait_until(condition) -> None:
    deadline = monotonic() + 120
    while not condition():
        assert monotonic() < deadline
        sleep(0.5)


def test_application_ingests_new_files_every_two_seconds_until_stopped(
    spark, live_plant, tmp_path
):
    get_or_init_registry(spark, live_plant.dir, str(tmp_path / "models"))
    feeds = [Feed(PLC, topic(live_plant), "plc_live"), Feed(PI, topic(live_plant, PI))]
    settings = StreamSettings(
        feeds, *(str(tmp_path / name) for name in ("out", "progress", "models"))
    )
    application = Application(spark, settings)
    application.start()
    try:
        wait_until(lambda: all(query.lastProgress for query in application.queries))
        write_plc_messages(live_plant, NORMAL, FAULTY)
        live_plant.add_file(
            "pi_messages", [(0, "machine-1", NOON, NOON, '{"humidity": 40}')]
        )
        wait_until(
            lambda: [
                tables.landed.read().count() for tables in application.tables.values()
            ]
            == [2, 1]
        )
        assert settings.interval == "2 seconds" and len(spark.streams.active) == 2
    finally:
        application.stop()
    assert application.tables["plc"].anomalies.read().count() == 1
    assert not spark.streams.active


@pytest.mark.parametrize(
    "job, options, sign_of_rows",
    [
        (streams.stream_plc_land_and_score, {}, "plc_landed/batch_id=1"),
        (streams.stream_pi_land, {}, "pi_landed/batch_id=1"),
        (
            streams.stream_into_history,
            {"compaction_seconds": 1.0},
            "history/read_date=2025-04-01",
        ),
    ],
)
def test_job_with_trigger_interval_runs_until_stopped(
    spark, live_plant, tmp_path, job, options, sign_of_rows
):
    dirs = {"topic_dir": topic(live_plant).path, "output_dir": str(tmp_path)}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job, spark, live_plant.dir, interval="2 seconds", **dirs, **options
        )
        wait_until(lambda: future.done() or spark.streams.active)
        with running(spark.streams.active[0]) as query:
            query.processAllAvailable()
            write_plc_messages(live_plant, FAULTY)
            wait_until((tmp_path / sign_of_rows).exists)
            query.processAllAvailable()
            assert not future.done()
    assert future.result().count() == 1


def test_running_stream_alerts_immediately_and_retracts_alerts_invalidated_by_late_data(
    spark, live_plant, tmp_path
):
    tables = alerts.ConsecutiveAnomalyAlerts(spark, str(tmp_path))
    options = {"output_dir": str(tmp_path), "interval": "1 second"}
    steps = [(0, [FAULTY] * 2, []), (2, [FAULTY] * 3, [2]), (1, [NORMAL], [4])]
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.stream_consecutive_alerts, spark, live_plant.dir, **options
        )
        wait_until(lambda: future.done() or spark.streams.active)
        with running(spark.streams.active[0]) as query:
            query.processAllAvailable()
            for batch_id, (minute, payloads, expected_ids) in enumerate(steps, start=1):
                write_plc_messages(
                    live_plant, *payloads, sent_at=NOON + timedelta(minutes=minute)
                )
                wait_until(
                    lambda: tables.runs.read()
                    .filter(f"through_batch = {batch_id}")
                    .count()
                )
                assert [
                    row.message_id for row in tables.alerts.read().collect()
                ] == expected_ids
    assert future.result().count() == 1


def test_drift_log_accounts_for_every_reading(spark, plant):
    readings = plain.score_usable_readings(
        plain.parse_topic_readings(plant.rows("plc_messages")), plant.model("plc_live")
    )
    daily_readings = [
        rows
        for _, rows in sorted(
            plain.group_by(readings, lambda reading: reading.arrived_at.date()).items()
        )
    ]
    log = (
        streams.stream_drift_retraining(spark, plant.dir)
        .orderBy("batch_no", "arrival_date")
        .collect()
    )
    assert [entry.n_scored for entry in log] == list(map(len, daily_readings))
    assert log[0].n_anomalies == sum(
        reading.is_anomaly for reading in daily_readings[0]
    )
    assert [entry.model_version for entry in log] == [
        1,
        *(entry.next_version for entry in log[:-1]),
    ]
    assert all(
        (entry.next_version > entry.model_version) == ((entry.drift_ratio or 0) > 1.2)
        for entry in log
    )
