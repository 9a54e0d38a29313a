"""Jobs that run streaming queries over a plant's archived topics and return their output tables.

Each job processes the available messages and stops. Checkpoints are stored in ``output_dir``, so rerunning
a job with the same directory processes only the files added to the archive since the last run, regardless
of their dates. With a trigger ``interval``, such as "2 seconds", a job runs until it is stopped.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.model import Model
from millwatch.operators.scoring import assign_clusters, filter_scorable
from millwatch.runtime import new_run_folder, create_small_dataframe
from millwatch.sensors import PI, PLC, SENSORS, Sensor
from millwatch.settings import (
    CANDIDATE_MODEL,
    LIVE_MODEL,
    PI_MODEL,
    Feed,
    StreamSettings,
    TrainingSettings,
)
from millwatch.sources.history import HistoryTable
from millwatch.sources.registry import Registry
from millwatch.sources.tables import (
    Data,
    read_landed_readings,
    read_model,
    get_or_init_registry,
    table_path,
    read_training_files,
)
from millwatch.sources.topics import FileTopic
from millwatch.streaming import (
    alerts,
    deliveries,
    learning,
    monitors,
    recovery,
    rollout,
)
from millwatch.streaming.application import Application, daily_volumes
from millwatch.streaming.ingest import TopicTables, start_ingest
from millwatch.streaming.runner import StreamRun, running
from millwatch.trainer import train_from_documents


def stream_plc_land_and_score(
    spark: SparkSession,
    data_dir: Data,
    *,
    topic_dir: str | None = None,
    model_name: str = LIVE_MODEL,
    registry_dir: str | None = None,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the PLC topic, score it with a saved model and return the anomaly table.

    ``topic_dir`` and ``registry_dir`` override the messages and models in the data directory.
    """
    model = (
        Registry(spark, registry_dir).load(model_name)
        if registry_dir
        else read_model(spark, data_dir, model_name)
    )
    tables = _ingest(
        _messages(spark, data_dir, PLC, topic_dir),
        PLC,
        model,
        output_dir,
        checkpoint_dir,
        interval,
    )
    return tables.anomalies.read().select(
        "message_id", "item_no", "machine_id", "features", "cluster_no", "distance"
    )


def stream_pi_land(
    spark: SparkSession,
    data_dir: Data,
    *,
    topic_dir: str | None = None,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the sensor-board topic with normalized column names and return the landing table."""
    tables = _ingest(
        _messages(spark, data_dir, PI, topic_dir),
        PI,
        None,
        output_dir,
        checkpoint_dir,
        interval,
    )
    return tables.landed.read().select("message_id", "item_no", *PI.columns)


def stream_pi_score(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = PI_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the sensor-board topic, score it with its own model and return the anomaly table."""
    tables = _ingest(
        _messages(spark, data_dir, PI),
        PI,
        read_model(spark, data_dir, model_name),
        output_dir,
    )
    return tables.anomalies.read().select(
        "message_id", "item_no", "message_key", "features", "cluster_no", "distance"
    )


def stream_both_topics(
    spark: SparkSession, data_dir: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Run the full application on both topics and return daily row counts for its tables."""
    output_dir = output_dir or new_run_folder(spark, "application")
    get_or_init_registry(spark, data_dir, f"{output_dir}/models")
    feeds = [
        Feed(PLC, _open_archive_topic(spark, data_dir, PLC), LIVE_MODEL),
        Feed(PI, _open_archive_topic(spark, data_dir, PI)),
    ]
    settings = StreamSettings(
        feeds, output_dir, f"{output_dir}/progress", f"{output_dir}/models"
    )
    application = Application(spark, settings.until_caught_up())
    application.run()
    landed_by_topic = {
        name: tables.landed.read() for name, tables in application.tables.items()
    }
    return daily_volumes(landed_by_topic, application.tables[PLC.name].anomalies.read())


def train_then_score_stream(
    spark: SparkSession,
    data_dir: Data,
    *,
    k: int = 6,
    input_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a model from files, reload it by name, score the PLC topic and return a per-cluster summary."""
    output_dir = output_dir or new_run_folder(spark, "train-and-score")
    settings = TrainingSettings(f"{output_dir}/models", output_dir, k=k)
    cluster_rows = train_from_documents(
        read_training_files(spark, data_dir, input_dir), settings
    ).collect()
    n_scored, n_anomalies = Counter(), Counter()
    if cluster_rows:
        model = Registry(spark, settings.registry_dir).load(settings.model_name)
        tables = _ingest(_messages(spark, data_dir, PLC), PLC, model, output_dir)
        n_scored = _count_rows_per_cluster(
            assign_clusters(
                filter_scorable(tables.landed.read(), PLC.features), model, PLC.features
            )
        )
        n_anomalies = _count_rows_per_cluster(tables.anomalies.read())
    return create_small_dataframe(
        spark,
        [
            (
                cluster_no,
                center,
                threshold,
                n_scored[cluster_no],
                n_anomalies[cluster_no],
                n_trained,
                n_scored.total(),
            )
            for cluster_no, center, _, threshold, n_trained in cluster_rows
        ],
        "cluster_no int, center array<double>, threshold double, n_scored bigint, n_anomalies bigint, "
        "n_trained bigint, n_streamed bigint",
    )


def stream_plc_land_restart(
    spark: SparkSession, data_dir: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the PLC topic, restarting once during the first batch and once after it, and return the landing table.

    This exercises failure recovery: the table must match the output of an uninterrupted run.
    """
    output_dir, run = _prepare_stream_run(spark, "restart", output_dir)
    tables = TopicTables(spark, output_dir, PLC)
    recovery.ingest_with_restarts(_messages(spark, data_dir, PLC), tables, run)
    return tables.landed.read().select("message_id", "item_no", *PLC.columns)


def stream_into_history(
    spark: SparkSession,
    data_dir: Data,
    *,
    topic_dir: str | None = None,
    output_dir: str | None = None,
    interval: str | None = None,
    compaction_seconds: float = 600.0,
) -> DataFrame:
    """Ingest the PLC topic and compact it, with previously landed readings, into a date-partitioned history table.

    Returns the table, which is stored as ``history`` in the output directory. Batch jobs read it via ``history_dir``.
    """
    output_dir, run = _prepare_stream_run(
        spark, "history", output_dir, interval=interval
    )
    tables = TopicTables(spark, output_dir, PLC)
    history = HistoryTable(spark, f"{output_dir}/history")
    history.seed(read_landed_readings(spark, data_dir, PLC))
    ingest_query = start_ingest(_messages(spark, data_dir, PLC, topic_dir), tables, run)
    run.follow(ingest_query, lambda: history.take_in(tables.landed), compaction_seconds)
    return history.read()


def stream_latest_reading_upsert(
    spark: SparkSession, data_dir: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each machine's latest usable reading from the topic into a table seeded from the history."""
    output_dir, run = _prepare_stream_run(spark, "latest", output_dir)
    table = deliveries.latest_reading_table(spark, f"{output_dir}/latest_readings")
    history = read_landed_readings(spark, data_dir, PLC)
    deliveries.start_latest_readings(
        _messages(spark, data_dir, PLC), history, table, run
    ).awaitTermination()
    return table.read()


def stream_retry_dedup(
    spark: SparkSession, data_dir: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate producer retries on the PLC topic, so a reading is ingested and alerted on only once."""
    output_dir, run = _prepare_stream_run(spark, "retries", output_dir)
    table = deliveries.deduplicated_message_table(
        spark, f"{output_dir}/passed_messages"
    )
    deliveries.start_message_deduplication(
        _messages(spark, data_dir, PLC), table, run
    ).awaitTermination()
    return table.read().drop("arrived_at")


def stream_batch_counts(
    spark: SparkSession, data_dir: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Count messages, readings and unusable input per 2-second interval of the PLC topic."""
    output_dir, run = _prepare_stream_run(spark, "traffic", output_dir)
    table = monitors.traffic_table(spark, f"{output_dir}/traffic")
    monitors.start_traffic_counts(
        _messages(spark, data_dir, PLC), PLC, table, run
    ).awaitTermination()
    return table.read()


def stream_delivery_lag(
    spark: SparkSession, data_dir: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly metrics on late messages and producer clock skew for both topics."""
    output_dir, run = _prepare_stream_run(spark, "lag", output_dir)
    table = monitors.lag_table(spark, f"{output_dir}/lag")
    topics = {
        name: FileTopic(table_path(data_dir, f"{name}_messages")).read(spark)
        for name in SENSORS
    }
    monitors.start_lag_monitor(topics, table, run).awaitTermination()
    return table.read()


def stream_anomaly_windows(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Count anomalies per machine over sliding ten-minute event-time windows."""
    output_dir, run = _prepare_stream_run(spark, "windows", output_dir)
    model = read_model(spark, data_dir, model_name)
    table = monitors.window_table(spark, f"{output_dir}/windows")
    monitors.start_anomaly_windows(
        _messages(spark, data_dir, PLC), model, table, run
    ).awaitTermination()
    return table.read()


def stream_confirmed_anomalies(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Find five-minute windows in which a machine's PLC anomalies are confirmed by sensor-board vibration."""
    output_dir, run = _prepare_stream_run(spark, "confirmations", output_dir)
    model = read_model(spark, data_dir, model_name)
    table = monitors.confirmation_table(spark, f"{output_dir}/confirmed")
    plc_messages = _messages(spark, data_dir, PLC)
    pi_messages = _messages(spark, data_dir, PI)
    monitors.start_confirmations(
        plc_messages, pi_messages, model, table, run
    ).awaitTermination()
    return table.read()


def stream_anomaly_incidents(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize each machine's anomalies into incidents, using a five-minute inactivity gap."""
    output_dir, run = _prepare_stream_run(spark, "incidents", output_dir)
    model = read_model(spark, data_dir, model_name)
    table = alerts.incident_table(spark, f"{output_dir}/incidents")
    alerts.start_incidents(
        _messages(spark, data_dir, PLC), model, table, run
    ).awaitTermination()
    return table.read()


def stream_consecutive_alerts(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert only after three consecutive anomalous readings from a machine, to suppress isolated spikes."""
    output_dir, run = _prepare_stream_run(
        spark, "alerts", output_dir, interval=interval
    )
    model = read_model(spark, data_dir, model_name)
    alerter = alerts.ConsecutiveAnomalyAlerts(spark, output_dir)
    run.follow(
        alerter.start(_messages(spark, data_dir, PLC), model, run), alerter.settle
    )
    return alerter.alerts.read()


def stream_threshold_refresh(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update a copy of a model's thresholds (mean distances) from the PLC topic."""
    output_dir, run = _prepare_stream_run(spark, "thresholds", output_dir)
    model = read_model(spark, data_dir, model_name)
    table = learning.live_threshold_table(spark, f"{output_dir}/thresholds")
    learning.start_threshold_refresh(
        _messages(spark, data_dir, PLC), PLC, model, table, run
    ).awaitTermination()
    return table.read()


def stream_center_updates(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update a model's centres from the PLC topic with one k-means step per day, decaying the weight of older days."""
    output_dir, run = _prepare_stream_run(
        spark, "centers", output_dir, interval=interval
    )
    centers = learning.DailyCenters(
        spark, output_dir, PLC, read_model(spark, data_dir, model_name)
    )
    run.follow(centers.start(_messages(spark, data_dir, PLC), run), centers.settle)
    return centers.current()


def stream_model_reload(
    spark: SparkSession,
    data_dir: Data,
    *,
    live_name: str = LIVE_MODEL,
    candidate_name: str = CANDIDATE_MODEL,
    switch_at: datetime = datetime(2025, 4, 3, 12),
    output_dir: str | None = None,
) -> DataFrame:
    """Score the PLC topic with the live model, switching the running stream to the candidate at ``switch_at``."""
    output_dir, run = _prepare_stream_run(spark, "reload", output_dir)
    registry = get_or_init_registry(spark, data_dir, f"{output_dir}/models")
    tables = TopicTables(spark, output_dir, PLC)
    if not registry.deployments(PLC.name):
        registry.deploy(PLC.name, live_name)
    messages = _messages(spark, data_dir, PLC)
    releases = [(candidate_name, switch_at)]
    rollout.start_deployed_scoring(
        messages, registry, tables, run, releases=releases
    ).awaitTermination()
    return tables.anomalies.read().select(
        "message_id", "item_no", "machine_id", "model_name", "cluster_no", "distance"
    )


def stream_drift_retraining(
    spark: SparkSession,
    data_dir: Data,
    *,
    model_name: str = LIVE_MODEL,
    max_ratio: float = rollout.DEFAULT_POLICY.max_ratio,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest and score the PLC topic, retraining the model after each day with drift, and return the drift log."""
    output_dir, run = _prepare_stream_run(spark, "drift", output_dir)
    scorer = rollout.SelfRetrainingScorer(
        spark,
        get_or_init_registry(spark, data_dir, f"{output_dir}/models"),
        model_name,
        read_landed_readings(spark, data_dir, PLC),
        TopicTables(spark, output_dir, PLC),
        f"{output_dir}/drift_log",
        rollout.DriftPolicy(max_ratio),
    )
    run.follow(
        scorer.start_landing(_messages(spark, data_dir, PLC), run), scorer.settle
    )
    return scorer.log()


def _prepare_stream_run(
    spark: SparkSession,
    job: str,
    output_dir: str | None,
    checkpoint_dir: str | None = None,
    interval: str | None = None,
) -> tuple[str, StreamRun]:
    output_dir = output_dir or new_run_folder(spark, job)
    return output_dir, StreamRun(
        checkpoint_dir or f"{output_dir}/progress/{job}", interval
    )


def _open_archive_topic(
    spark: SparkSession, data_dir: Data, sensor: Sensor, topic_dir: str | None = None
) -> FileTopic:
    return FileTopic.of_archive(
        spark, topic_dir or table_path(data_dir, f"{sensor.name}_messages")
    )


def _messages(
    spark: SparkSession, data_dir: Data, sensor: Sensor, topic_dir: str | None = None
) -> DataFrame:
    return _open_archive_topic(spark, data_dir, sensor, topic_dir).read(spark)


def _ingest(
    messages: DataFrame,
    sensor: Sensor,
    model: Model | None,
    output_dir: str | None,
    checkpoint_dir: str | None = None,
    interval: str | None = None,
) -> TopicTables:
    output_dir, run = _prepare_stream_run(
        messages.sparkSession, sensor.name, output_dir, checkpoint_dir, interval
    )
    tables = TopicTables(messages.sparkSession, output_dir, sensor)
    with running(start_ingest(messages, tables, run, model)) as query:
        query.awaitTermination()
    return tables


def _count_rows_per_cluster(assignments: DataFrame) -> Counter[int]:
    return Counter(dict(assignments.groupBy("cluster_no").count().collect()))
