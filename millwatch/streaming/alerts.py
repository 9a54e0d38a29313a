"""Group individual anomalies into incidents, and alert on runs of consecutive anomalies."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.clock import format_duration, interval, timestamp
from millwatch.model import DEFAULT_RULE, Model, Rule
from millwatch.operators.changes import compute_changeset
from millwatch.operators.timeline import Timeline
from millwatch.runtime import cached
from millwatch.sensors import PLC
from millwatch.sources.sinks import AppendTable, KeyedTable
from millwatch.streaming.ingest import score_messages
from millwatch.streaming.runner import StreamRun

_log = logging.getLogger(__name__)

_INCIDENT_KEY = ("machine_id", "started_at")
_ARRIVAL_ORDER = ("arrived_at", "message_id", "item_no")
_ALERT_KEY = ("message_id", "item_no")
_ALERT_SCHEMA = "message_id bigint, item_no int, machine_id bigint, arrived_at timestamp_ntz, distance double"
_RUN_SCHEMA = (
    "machine_id bigint, run_length int, position struct<arrived_at: timestamp_ntz, message_id: bigint, item_no: int>, "
    "through_batch bigint"
)


def incident_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "machine_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_anomalies bigint, peak_distance double"
    return KeyedTable(spark, path, schema, _INCIDENT_KEY)


def start_incidents(
    messages: DataFrame,
    model: Model,
    table: KeyedTable,
    run: StreamRun,
    rule: Rule = DEFAULT_RULE,
    max_gap: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Sessionize each machine's PLC anomalies into incidents separated by gaps longer than ``max_gap``.

    The table is the only state. Each batch is merged with the stored incidents within ``max_gap`` of its
    time range, so an arbitrarily late reading can extend an incident or merge two. Session windows
    support this only by rewriting every incident in every batch.
    """

    def process_batch(anomalies: DataFrame, batch_id: int) -> None:
        # Anomalies in one `max_gap` tumbling window share an incident, so pre-aggregate to shrink the per-machine sort.
        with cached(
            _aggregate_incidents(
                anomalies, F.window("started_at", format_duration(max_gap))
            )
        ) as partials:
            min_start, max_end = partials.agg(
                F.min("started_at"), F.max("ended_at")
            ).first()
            if min_start is None:
                return
            ends_in_range = col("ended_at") >= timestamp(min_start) - interval(max_gap)
            starts_in_range = col("started_at") <= timestamp(max_end) + interval(
                max_gap
            )
            existing = table.read(
                lambda df: df.filter(ends_in_range & starts_in_range).join(
                    partials, "machine_id", "semi"
                )
            )
            merged = _merge_adjacent_incidents(partials.unionByName(existing), max_gap)
            table.write(compute_changeset(existing, merged, _INCIDENT_KEY), batch_id)

    single_anomalies = (
        score_messages(messages.filter("sent_at IS NOT NULL"), PLC, model, rule)
        .filter("is_anomaly AND machine_id IS NOT NULL")
        .select(
            "machine_id",
            col("sent_at").alias("started_at"),
            col("sent_at").alias("ended_at"),
            lit(1).alias("n_anomalies"),
            col("distance").alias("peak_distance"),
        )
    )
    return run.start(single_anomalies, process_batch, [table])


def _aggregate_incidents(incidents: DataFrame, group_key: Column) -> DataFrame:
    return (
        incidents.groupBy("machine_id", group_key.alias("group"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_anomalies").alias("n_anomalies"),
            F.max("peak_distance").alias("peak_distance"),
        )
        .drop("group")
    )


def _merge_adjacent_incidents(incidents: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each machine's incidents that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy("machine_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = incidents.withColumn(
        "is_break", col("started_at") - prev_max_end > interval(max_gap)
    )
    return _aggregate_incidents(
        flagged.withColumn("incident_no", count_if("is_break").over(window)),
        col("incident_no"),
    )


class ConsecutiveAnomalyAlerts:
    """Emit one alert per run of anomalies, when a machine reaches ``min_consecutive`` anomalous PLC readings.

    The stream appends narrow scored rows, and :meth:`settle` derives alerts from the new ones in arrival
    order. ``runs`` stores each machine's last processed position and run length, so reads are incremental.
    If a reading arrives that sorts before that position, the machine is recomputed from its full history
    and any invalidated alerts are retracted. Results are therefore independent of batch boundaries.

    Spark's per-key state would force a single task to sort all readings from a high-volume machine.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, min_consecutive: int = 3
    ) -> None:
        self._in_a_row = min_consecutive
        self._scored = AppendTable(
            spark, f"{output_dir}/scored", f"{_ALERT_SCHEMA}, weight int"
        )
        self.runs = KeyedTable(
            spark, f"{output_dir}/runs", _RUN_SCHEMA, key=["machine_id"]
        )
        self.alerts = KeyedTable(
            spark, f"{output_dir}/alerts", _ALERT_SCHEMA, _ALERT_KEY
        )
        self._settled_batch = (
            self.runs.read().agg(coalesce(F.max("through_batch"), lit(-1))).first()[0]
        )

    def start(
        self,
        messages: DataFrame,
        model: Model,
        run: StreamRun,
        rule: Rule = DEFAULT_RULE,
    ) -> StreamingQuery:
        scored = score_messages(messages, PLC, model, rule).filter(
            "machine_id IS NOT NULL"
        )
        weighted = scored.select(
            *self.alerts.columns, col("is_anomaly").cast("int").alias("weight")
        )
        return run.start(weighted, self._scored.write, [self._scored])

    def settle(self) -> None:
        """Update ``alerts``, then ``runs``, through the last landed batch. Safe to rerun if interrupted."""
        batch_ids = [
            batch_id
            for batch_id in self._scored.batch_ids()
            if batch_id > self._settled_batch
        ]
        if not batch_ids:
            return
        new_rows = self._scored.read_batches(batch_ids)
        min_positions = new_rows.groupBy("machine_id").agg(
            F.min(struct(*_ARRIVAL_ORDER)).alias("earliest")
        )
        existing_runs = self.runs.read(
            lambda df: df.join(min_positions, "machine_id", "semi")
        )
        is_late = coalesce(col("earliest") < col("position"), lit(False))
        with cached(
            min_positions.join(existing_runs, "machine_id", "left")
        ) as machines:
            # Carry each open run forward as one row: its null arrival time sorts first, and its weight is its length.
            open_runs = machines.filter(~is_late & (col("run_length") > 0)).selectExpr(
                "machine_id", "run_length AS weight"
            )
            late_machines = machines.filter(is_late)
            if n_late := late_machines.count():
                _log.warning(
                    "%d machines got readings out of order, so their alerts are worked out again",
                    n_late,
                )
                history = self._scored.read_with_batch_ids().filter(
                    col("batch_id") <= batch_ids[-1]
                )
                replay_rows = history.drop("batch_id").join(
                    late_machines, "machine_id", "semi"
                )
                new_rows = new_rows.join(
                    late_machines, "machine_id", "anti"
                ).unionByName(replay_rows)
            was_interrupted = self.alerts.last_batch_id() != self.runs.last_batch_id()
            to_reconcile = machines if n_late or was_interrupted else None
            self._derive(
                new_rows.unionByName(open_runs, allowMissingColumns=True),
                to_reconcile,
                is_late,
                batch_ids[-1],
            )
        self._settled_batch = batch_ids[-1]

    def _derive(
        self,
        rows: DataFrame,
        to_reconcile: DataFrame | None,
        is_late: Column,
        batch_id: int,
    ) -> None:
        """Write the alerts and runs for ``rows``, and correct stored alerts for the machines in ``to_reconcile``."""
        position = struct(*_ARRIVAL_ORDER)
        timeline = Timeline(rows, _ARRIVAL_ORDER, self._in_a_row)
        ends_slice = lead("weight").over(timeline.window).isNull()
        run_length = _run_length(timeline.window, self._in_a_row)
        with_run_length = timeline.look_back(
            {"run_length": run_length, "ends_slice": ends_slice}
        )
        is_alert = isnotnull("message_id") & (col("run_length") == self._in_a_row)
        with cached(
            with_run_length.filter(is_alert | col("ends_slice"))
        ) as alerts_and_slice_ends:
            changes = alerts_and_slice_ends.filter(is_alert).select(
                *self.alerts.columns
            )
            if to_reconcile is not None:
                is_recomputed = (
                    is_late | isnull("position") | (position > col("position"))
                )
                existing_alerts = (
                    self.alerts.read()
                    .join(to_reconcile, "machine_id")
                    .filter(is_recomputed)
                )
                changes = compute_changeset(
                    existing_alerts.select(*self.alerts.columns), changes, _ALERT_KEY
                )
            commit_id = self.alerts.next_batch_id()
            self.alerts.write(changes, commit_id)
            last_length = least(
                max_by("run_length", position), lit(self._in_a_row)
            ).alias("run_length")
            run_state = alerts_and_slice_ends.groupBy("machine_id").agg(
                last_length, F.max(position).alias("position")
            )
            self.runs.write(
                run_state.withColumn("through_batch", lit(batch_id).cast("bigint")),
                commit_id,
            )


def _run_length(window: WindowSpec, lookback: int) -> Column:
    """Sum ``weight`` since the last zero-weight row, including at most ``lookback`` preceding rows."""
    length = lit(0)
    for offset in range(lookback, -1, -1):
        weight = lag("weight", offset, 0).over(window)
        length = when(weight > 0, weight + length).otherwise(0)
    return length
