"""Deduplicate retried messages, and prevent late messages from overwriting newer readings."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, sha2, struct, to_json, unhex, when
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.clock import format_duration, epoch_micros, to_instant
from millwatch.operators.scoring import filter_scorable
from millwatch.operators.sequences import filter_with_machine_and_time
from millwatch.sensors import PLC
from millwatch.sources.sinks import AppendTable, KeyedTable, Sink
from millwatch.sources.topics import MESSAGE_SCHEMA
from millwatch.streaming.ingest import parse_usable_readings
from millwatch.streaming.runner import StreamRun

# Sort order for picking a machine's latest reading. 'stream' sorts after 'landed', so it wins timestamp ties.
_RECENCY_ORDER = ("read_at", "origin", "source_id")


def deduplicated_message_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, MESSAGE_SCHEMA)


def start_message_deduplication(
    messages: DataFrame,
    sink: Sink,
    run: StreamRun,
    watermark_delay: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate messages by key, ``sent_at`` and payload. Messages with a null ``sent_at`` are all kept.

    The state store keeps a SHA-256 digest per unique message, indefinitely or for ``watermark_delay`` after arrival.
    """
    fallback_id = when(isnull("sent_at"), col("message_id"))
    dedup_key = struct("message_key", epoch_micros("sent_at"), "payload", fallback_id)
    hashed = messages.withColumn("delivery", unhex(sha2(to_json(dedup_key), 256)))

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["delivery"].dictionary_encode().indices, return_index=True
            )
            yield batch.take(first_indices)

    # Streaming deduplication has no map-side combine, so a retry storm would be shuffled to a single
    # task. Deduplicating each Arrow batch first sends that task at most one copy per batch.
    locally_deduplicated = hashed.mapInArrow(deduplicate_arrow_batches, hashed.schema)
    if watermark_delay is None:
        deduplicated = locally_deduplicated.dropDuplicates(["delivery"])
    else:
        deduplicated = (
            locally_deduplicated.withColumn("arrival", to_instant("arrived_at"))
            .withWatermark("arrival", format_duration(watermark_delay))
            .dropDuplicatesWithinWatermark(["delivery"])
        )
    return run.start(
        deduplicated.select(*messages.columns), sink.write, [sink], large_state=True
    )


def latest_reading_table(spark: SparkSession, path: str) -> KeyedTable:
    feature_ddl = ", ".join(f"{name} double" for name in PLC.features)
    schema = f"machine_id bigint, read_at timestamp_ntz, origin string, source_id bigint, {feature_ddl}"
    return KeyedTable(
        spark, path, schema, key=["machine_id"], precedence=_RECENCY_ORDER
    )


def start_latest_readings(
    messages: DataFrame, history: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each machine's latest usable PLC reading into ``table``, seeding it from the landed ``history``.

    Each batch writes only its latest reading per machine. The table ranks these against its existing
    rows, so a late message never overwrites a newer reading.
    """
    landed = filter_scorable(history, PLC.features).withColumnRenamed(
        "reading_id", "source_id"
    )
    table.seed(
        _latest_per_machine(
            landed.withColumns({"origin": lit("landed"), "item_no": lit(0)})
        )
    )
    readings = (
        parse_usable_readings(messages, PLC)
        .withColumnsRenamed({"sent_at": "read_at", "message_id": "source_id"})
        .withColumn("origin", lit("stream"))
        .select("machine_id", *_RECENCY_ORDER, "item_no", *PLC.features)
    )
    return run.start(
        readings,
        lambda batch, batch_id: table.write(_latest_per_machine(batch), batch_id),
        [table],
    )


def _latest_per_machine(readings: DataFrame) -> DataFrame:
    latest = F.max(struct(*_RECENCY_ORDER, "item_no", *PLC.features)).alias("latest")
    return (
        filter_with_machine_and_time(readings)
        .groupBy("machine_id")
        .agg(latest)
        .select("machine_id", "latest.*")
    )
