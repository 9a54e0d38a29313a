"""Live metrics, computed as streaming aggregations and upserted into keyed tables.

Every query aggregates partially before the shuffle, so a high-volume sender does not cause skew. By
default there is no watermark: late messages always count, and unbounded state is stored on disk.
Setting ``horizon`` adds a watermark that evicts old windows, which bounds the state of a long-running
stream. Aggregations by sender time then quarantine messages whose clock skew exceeds the horizon.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.clock import (
    format_duration,
    interval,
    to_instant,
    to_utc_time,
    interval_to_units,
)
from millwatch.functions.numbers import finite_or_null
from millwatch.model import DEFAULT_RULE, Model, Rule
from millwatch.operators.parsing import is_reading, is_usable, parse_readings
from millwatch.runtime import cached, union_with_label
from millwatch.sensors import PI, PLC, Sensor
from millwatch.sources.sinks import AppendTable, KeyedTable, Sink
from millwatch.streaming.ingest import score_messages
from millwatch.streaming.runner import StreamRun


@dataclass(frozen=True)
class ClockSkewLimit:
    """Maximum clock skew. Otherwise countable messages whose skew exceeds ``length`` go to ``quarantine``."""

    length: timedelta
    quarantine: Sink


@dataclass(frozen=True)
class _TimeWindows:
    """Time windows over a UTC timestamp column, with an optional watermark delay of ``keep_for``."""

    time_column: str
    length: timedelta
    slide: timedelta | None = None
    keep_for: timedelta | None = None

    def aggregate(
        self, df: DataFrame, key: Sequence[str], start_name: str, **metrics: Column
    ) -> DataFrame:
        time_col = self.time_column
        start = col("window.start")
        if self.keep_for is not None:
            df = df.withColumn(time_col, to_instant(time_col)).withWatermark(
                time_col, format_duration(self.keep_for)
            )
            start = to_utc_time("window.start")
        return (
            df.groupBy(
                *key,
                window(
                    time_col,
                    format_duration(self.length),
                    format_duration(self.slide or self.length),
                ),
            )
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .select(*key, start.alias(start_name), *metrics)
        )


def traffic_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "interval_start timestamp_ntz, n_messages bigint, n_without_readings bigint, "
        "n_readings bigint, n_scorable bigint"
    )
    return KeyedTable(spark, path, schema, key=["interval_start"])


def start_traffic_counts(
    messages: DataFrame,
    sensor: Sensor,
    table: Sink,
    run: StreamRun,
    window_duration: timedelta = timedelta(seconds=2),
    horizon: timedelta | None = None,
) -> StreamingQuery:
    """Count messages, readings and unusable input per interval of ``arrived_at``."""
    counts = _TimeWindows("arrived_at", window_duration, keep_for=horizon).aggregate(
        parse_readings(messages.select("arrived_at", "payload"), sensor),
        key=[],
        start_name="interval_start",
        n_messages=count_if(col("item_no") == 0),
        n_without_readings=count_if(~is_reading()),
        n_readings=count_if(is_reading()),
        n_scorable=count_if(is_usable()),
    )
    return run.upsert(counts, table)


def lag_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "topic string, hour_start timestamp_ntz, n_messages bigint, n_unstamped bigint, "
        "n_ahead bigint, n_late bigint, max_lag_micros bigint"
    )
    return KeyedTable(spark, path, schema, key=["topic", "hour_start"])


def start_lag_monitor(
    topics: Mapping[str, DataFrame],
    table: Sink,
    run: StreamRun,
    late_after: timedelta = timedelta(minutes=10),
    horizon: timedelta | None = None,
) -> StreamingQuery:
    """Count messages that are late, future-dated or missing ``sent_at``, per topic and arrival hour."""
    lag = col("arrived_at") - col("sent_at")
    counts = _TimeWindows("arrived_at", timedelta(hours=1), keep_for=horizon).aggregate(
        union_with_label(topics, "topic").withColumn("lag", lag),
        key=["topic"],
        start_name="hour_start",
        n_messages=count("*"),
        n_unstamped=count_if(isnull("lag")),
        n_ahead=count_if(col("lag") < interval(timedelta(0))),
        n_late=count_if(col("lag") > interval(late_after)),
        max_lag_micros=interval_to_units(F.max("lag")),
    )
    return run.upsert(counts, table)


def clock_skew_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(
        spark,
        path,
        "message_id bigint, sent_at timestamp_ntz, arrived_at timestamp_ntz",
    )


def window_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "machine_id bigint, window_start timestamp_ntz, n_scored bigint, n_anomalies bigint, max_distance double"
    return KeyedTable(spark, path, schema, key=["machine_id", "window_start"])


def start_anomaly_windows(
    messages: DataFrame,
    model: Model,
    table: Sink,
    run: StreamRun,
    rule: Rule = DEFAULT_RULE,
    window_duration: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    horizon: ClockSkewLimit | None = None,
) -> StreamingQuery:
    """Count each machine's PLC readings and anomalies over sliding windows of sender time."""
    counts = _sender_windows(window_duration, slide, horizon).aggregate(
        score_messages(_stamped(messages, horizon), PLC, model, rule).filter(
            "machine_id IS NOT NULL"
        ),
        key=["machine_id", "off_clock"],
        start_name="window_start",
        n_scored=count("*"),
        n_anomalies=count_if("is_anomaly"),
        max_distance=F.max("distance"),
    )
    return _start_sender_counts(counts, lit(True), table, run, horizon)


def confirmation_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "message_key string, window_start timestamp_ntz, n_anomalies bigint, n_detections bigint"
    return KeyedTable(spark, path, schema, key=["message_key", "window_start"])


def start_confirmations(
    plc_messages: DataFrame,
    pi_messages: DataFrame,
    model: Model,
    table: Sink,
    run: StreamRun,
    rule: Rule = DEFAULT_RULE,
    window_duration: timedelta = timedelta(minutes=5),
    horizon: ClockSkewLimit | None = None,
) -> StreamingQuery:
    """Find the windows in which a sender has both PLC anomalies and vibration on its sensor board.

    The topics are unioned and aggregated, so the state holds only two counts per window. A stream-stream
    join would buffer every row and pair each anomaly with each detection.
    """
    plc, pi = (
        _stamped(topic, horizon).filter("message_key IS NOT NULL")
        for topic in (plc_messages, pi_messages)
    )
    events = {
        "anomaly": score_messages(plc, PLC, model, rule).filter("is_anomaly"),
        "detection": parse_readings(pi, PI).filter(
            finite_or_null("vibration_detected") > 0
        ),
    }
    events = {
        kind: df.select("message_key", "sent_at", "off_clock")
        for kind, df in events.items()
    }
    counts = _sender_windows(window_duration, window_duration, horizon).aggregate(
        union_with_label(events, "kind"),
        key=["message_key", "off_clock"],
        start_name="window_start",
        n_anomalies=count_if(col("kind") == "anomaly"),
        n_detections=count_if(col("kind") == "detection"),
    )
    return _start_sender_counts(
        counts, expr("n_anomalies > 0 AND n_detections > 0"), table, run, horizon
    )


def _stamped(messages: DataFrame, horizon: ClockSkewLimit | None) -> DataFrame:
    """Drop messages without ``sent_at``. If clock skew exceeds the horizon, set ``off_clock`` and use arrival time."""
    is_skewed = (
        F.abs(col("arrived_at") - col("sent_at")) > interval(horizon.length)
        if horizon
        else lit(False)
    )
    return messages.filter("sent_at IS NOT NULL").withColumns(
        {
            "off_clock": when(is_skewed, struct("message_id", "sent_at", "arrived_at")),
            "sent_at": when(is_skewed, col("arrived_at")).otherwise(col("sent_at")),
        }
    )


def _sender_windows(
    window_duration: timedelta, slide: timedelta, horizon: ClockSkewLimit | None
) -> _TimeWindows:
    # Use twice the horizon, so the fastest accepted clock cannot advance the watermark past the slowest.
    return _TimeWindows(
        "sent_at", window_duration, slide, 2 * horizon.length if horizon else None
    )


def _start_sender_counts(
    counts: DataFrame,
    output_filter: Column,
    table: Sink,
    run: StreamRun,
    horizon: ClockSkewLimit | None,
) -> StreamingQuery:
    if horizon is None:
        return run.upsert(
            counts.filter(output_filter).drop("off_clock"), table, large_state=True
        )

    def handle_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            horizon.quarantine.write(
                updates.filter("off_clock IS NOT NULL")
                .select("off_clock.*")
                .distinct(),
                batch_id,
            )
            table.write(
                updates.filter(isnull("off_clock") & output_filter).drop("off_clock"),
                batch_id,
            )

    return run.start(
        counts, handle_batch, [table, horizon.quarantine], "update", large_state=True
    )
