"""Topic ingestion: store every reading, quarantine invalid input and, given a model, write the anomalies."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from millwatch.model import DEFAULT_RULE, Model, Rule
from millwatch.operators.parsing import (
    is_reading,
    is_reject,
    is_usable,
    parse_readings,
    require_no_rejects,
)
from millwatch.operators.scoring import score
from millwatch.runtime import cached
from millwatch.sensors import Sensor
from millwatch.sources.daily import DailyTable
from millwatch.sources.sinks import AppendTable, Sink
from millwatch.streaming.runner import StreamRun

_log = logging.getLogger(__name__)

_MESSAGE_METADATA_SCHEMA = "message_id bigint, item_no int, message_key string, sent_at timestamp_ntz, arrived_at timestamp_ntz"


class TopicTables:
    """A topic's three output tables under ``output_dir``, with their compacted versions in ``by_date``."""

    def __init__(self, spark: SparkSession, output_dir: str, sensor: Sensor) -> None:
        prefix = f"{output_dir}/{sensor.name}"
        machine_ddl = "machine_id bigint, " if "machine_id" in sensor.columns else ""
        self.sensor = sensor
        self.landed = AppendTable(
            spark,
            f"{prefix}_landed",
            f"{_MESSAGE_METADATA_SCHEMA}, {sensor.column_ddl}",
        )
        self.quarantine = AppendTable(
            spark,
            f"{prefix}_quarantine",
            f"{_MESSAGE_METADATA_SCHEMA}, reason string, bad_field string, payload string",
        )
        self.anomalies = AppendTable(
            spark,
            f"{prefix}_anomalies",
            f"{_MESSAGE_METADATA_SCHEMA}, {machine_ddl}features array<double>, model_name string, cluster_no int, distance double",
        )
        named_tables = zip(("landed", "quarantine", "anomalies"), self.all)
        self.by_date = {
            name: DailyTable(spark, f"{prefix}_{name}_by_date", table)
            for name, table in named_tables
        }

    @property
    def all(self) -> list[AppendTable]:
        return [self.landed, self.quarantine, self.anomalies]

    def anomaly_rows(self, scored: DataFrame, model: Model) -> DataFrame:
        """Return the anomalous rows of ``scored``, projected to the anomaly table's schema."""
        return (
            scored.filter("is_anomaly")
            .withColumns(
                {
                    "features": array(*self.sensor.features),
                    "model_name": lit(model.name),
                }
            )
            .select(*self.anomalies.columns)
        )


def parse_usable_readings(messages: DataFrame, sensor: Sensor) -> DataFrame:
    """Parse ``messages`` and return the readings whose features are all finite."""
    return parse_readings(messages, sensor).filter(is_usable())


def score_messages(
    messages: DataFrame, sensor: Sensor, model: Model, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return the usable readings in ``messages`` with their cluster, distance and anomaly flag."""
    return score(parse_usable_readings(messages, sensor), model, sensor.features, rule)


def start_ingest(
    messages: DataFrame,
    tables: TopicTables,
    run: StreamRun,
    model: Model | None = None,
    rule: Rule = DEFAULT_RULE,
    *,
    store: Sink | None = None,
    alert_sinks: Sequence[Sink] = (),
    quoted_numbers: bool = False,
    strict: bool = False,
) -> StreamingQuery:
    """Ingest the topic, scoring it if a ``model`` is given. Each batch is parsed once for all tables.

    Readings are written with nulls preserved, to ``store`` if given and otherwise to ``tables.landed``.
    Malformed payloads are quarantined, as are unscorable readings when scoring. Anomalies are written
    to ``tables.anomalies`` and any ``alert_sinks``. With ``strict``, invalid input fails the query
    before its batch is written. A sink is skipped when the batch has no rows for it.
    """
    sensor = tables.sensor
    parsed = parse_readings(messages, sensor, quoted_numbers=quoted_numbers)
    rows = (
        score(parsed, model, sensor.features, rule).drop("threshold")
        if model
        else parsed
    )
    is_quarantined = is_reject() if model else col("reason") == "malformed"
    is_anomaly = col("is_anomaly") if model else lit(False)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            counts = batch.agg(
                count_if(is_reading()), count_if(is_quarantined), count_if(is_anomaly)
            ).first()
            n_readings, n_quarantined, n_anomalies = counts
            if strict:
                require_no_rejects(batch, "message_id")
            # Write anomalies first to minimize alert latency.
            if n_anomalies:
                for sink in (tables.anomalies, *alert_sinks):
                    sink.write(tables.anomaly_rows(batch, model), batch_id)
            if n_readings:
                (store or tables.landed).write(
                    batch.filter(is_reading()).select(*tables.landed.columns), batch_id
                )
            if n_quarantined:
                tables.quarantine.write(batch.filter(is_quarantined), batch_id)
        _log.info(
            "%s batch %d: %d readings, %d quarantined, %d anomalies",
            sensor.name,
            batch_id,
            *counts,
        )

    return run.start(rows, process_batch, tables.all)
