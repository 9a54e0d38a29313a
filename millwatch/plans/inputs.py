"""Jobs that read, validate and clean the input data: messages, training files and landed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, count_if, to_date, when

from millwatch.operators import quality
from millwatch.operators.parsing import (
    is_reading,
    is_reject,
    is_usable,
    parse_readings,
    require_no_rejects,
    split_lines,
)
from millwatch.operators.scoring import without_replays
from millwatch.operators.shift import compute_distribution_shift
from millwatch.runtime import union_with_label, new_run_folder, spread
from millwatch.sensors import PI, PLC, SENSORS, Sensor
from millwatch.sources.sinks import write_result
from millwatch.sources.tables import (
    Data,
    read_landed_readings,
    read_table,
    read_training_files,
)
from millwatch.trainer import document_readings


def plc_flatten(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Flatten archived PLC messages into readings for batch backfills, matching the streaming output."""
    return (
        _parse_topic(spark, data_dir, PLC)
        .filter(is_reading())
        .select("message_id", "item_no", *PLC.columns)
    )


def pi_rename(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Parse archived sensor-board messages into readings with normalized column names, for batch backfills."""
    return (
        _parse_topic(spark, data_dir, PI)
        .filter(is_reading())
        .select("message_id", "item_no", *PI.columns)
    )


def plc_rejected_readings(
    spark: SparkSession,
    data_dir: Data,
    *,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine every PLC payload and reading that cannot be scored, with its rejection reason and raw text.

    If ``strict`` is set, the job fails on the first rejected record instead.
    """
    parsed = _parse_topic(spark, data_dir, PLC)
    if strict:
        require_no_rejects(parsed, "message_id")
    quarantined = parsed.filter(is_reject()).select(
        "message_id", "item_no", "reason", "bad_field", "payload"
    )
    return write_result(
        quarantined, output_dir or new_run_folder(spark, "rejects"), "quarantine"
    )


def plc_quoted_number_recovery(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Recover the PLC topic's readings that are rejected only because numbers were sent as strings."""
    # Pre-filter to the few payloads that have a string value, since only those can contain quoted numbers.
    with_strings = read_table(spark, data_dir, "plc_messages").filter(
        col("payload").rlike(r':\s*"')
    )
    parsed = parse_readings(
        with_strings.select("message_id", "payload"), PLC, quoted_numbers=True
    )
    recovered = parsed.filter(is_usable() & (col("n_quoted") > 0))
    return recovered.select("message_id", "item_no", *PLC.columns, "n_quoted")


def document_feature_vectors(
    spark: SparkSession,
    data_dir: Data,
    *,
    input_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert whole-file JSON documents into feature vectors, and quarantine the unusable ones.

    Files are read from ``input_dir`` if it is given, otherwise from the documents table.
    """
    output_dir = output_dir or new_run_folder(spark, "vectors")
    with document_readings(
        read_training_files(spark, data_dir, input_dir), PLC, output_dir
    ) as readings:
        vectors = readings.select(
            "file_id", "item_no", "machine_id", array(*PLC.features).alias("features")
        )
        return write_result(vectors, output_dir, "vectors")


def document_lines_scan(
    spark: SparkSession, data_dir: Data, *, input_dir: str | None = None
) -> DataFrame:
    """Parse the training files line by line, so that no readings are dropped from JSON Lines files."""
    lines = split_lines(
        read_training_files(spark, data_dir, input_dir).drop("file_path"), "content"
    )
    # A line needs both braces to contain a reading, so this skips the lines of pretty-printed files.
    candidates = lines.filter(
        col("content").contains("{") & col("content").contains("}")
    )
    parsed = parse_readings(candidates, PLC, "content", quoted_numbers=True)
    return parsed.filter(is_usable()).select(
        "file_id", "line_no", "item_no", *PLC.columns
    )


def document_loss_audit(
    spark: SparkSession, data_dir: Data, *, input_dir: str | None = None
) -> DataFrame:
    """Report for each training file whether a whole-file read parses it completely, and what is dropped."""
    return quality.audit_whole_file_reads(
        read_training_files(spark, data_dir, input_dir)
    )


def document_schema_inference(
    spark: SparkSession, data_dir: Data, *, input_dir: str | None = None
) -> DataFrame:
    """Infer the schema of the training files from their full content."""
    return quality.infer_fields(read_training_files(spark, data_dir, input_dir), PLC)


def topic_unknown_fields(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Find message fields that are dropped because they are not in the fixed schemas."""
    return _union_sensor_reports(
        "topic",
        lambda sensor: quality.find_unknown_fields(
            read_table(spark, data_dir, f"{sensor.name}_messages"), sensor
        ),
    )


def sender_message_quality(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Summarize the quality of all messages on both topics by sender, to find faulty devices."""
    return _union_sensor_reports(
        "topic",
        lambda sensor: quality.summarize_sender_quality(
            _messages(spark, data_dir, sensor), sensor
        ),
    )


def feature_profile(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Profile every landed feature: missing values, range, standard deviation and weight in unscaled distances."""
    return _union_sensor_reports(
        "source",
        lambda sensor: quality.profile_features(
            read_landed_readings(spark, data_dir, sensor), sensor.features
        ),
    )


def feature_shift_since_training(
    spark: SparkSession, data_dir: Data, *, input_dir: str | None = None
) -> DataFrame:
    """Measure each feature's distribution shift from the training files to the PLC topic, to detect data drift."""
    files = read_training_files(spark, data_dir, input_dir).select("content")
    baseline = parse_readings(files, PLC, "content", quoted_numbers=True).filter(
        is_usable()
    )
    return compute_distribution_shift(
        baseline, _parse_topic(spark, data_dir, PLC).filter(is_usable()), PLC.features
    )


def landed_table_compaction(
    spark: SparkSession, data_dir: Data, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate both landed tables, write them partitioned by date, and count daily rows before and after."""
    output_dir = output_dir or new_run_folder(spark, "compaction")

    def compact(sensor: Sensor) -> DataFrame:
        before = read_landed_readings(spark, data_dir, sensor).withColumn(
            "read_date", to_date("read_at")
        )
        # Rebalance to write few files per date while still splitting partitions too large for one task.
        deduplicated = without_replays(before).hint("rebalance", "read_date")
        after = write_result(
            deduplicated,
            output_dir,
            f"{sensor.name}_readings_by_day",
            partition_by=["read_date"],
        )
        return union_with_label({"before": before, "after": after}, "stage").select(
            "stage", "read_date", "machine_id"
        )

    is_after = col("stage") == "after"
    return (
        _union_sensor_reports("source", compact)
        .groupBy("source", "read_date")
        .agg(
            count_if(~is_after).alias("n_before"),
            count_if(is_after).alias("n_after"),
            count_distinct(when(is_after, col("machine_id"))).alias("n_machines"),
        )
    )


def _messages(spark: SparkSession, data_dir: Data, sensor: Sensor) -> DataFrame:
    return spread(read_table(spark, data_dir, f"{sensor.name}_messages"))


def _parse_topic(spark: SparkSession, data_dir: Data, sensor: Sensor) -> DataFrame:
    return parse_readings(
        _messages(spark, data_dir, sensor).select("message_id", "payload"), sensor
    )


def _union_sensor_reports(
    label: str, build_report: Callable[[Sensor], DataFrame]
) -> DataFrame:
    return union_with_label(
        {name: build_report(sensor) for name, sensor in SENSORS.items()}, label
    )
