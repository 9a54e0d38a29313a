"""Message topics as streaming DataFrames, all with the columns of :data:`MESSAGE_SCHEMA`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, make_valid_utf8, shiftleft, when

from millwatch.functions.clock import to_utc_time
from millwatch.runtime import has_too_few_splits

MESSAGE_SCHEMA = "message_id bigint, message_key string, sent_at timestamp_ntz, arrived_at timestamp_ntz, payload string"

# The schema of Spark's Kafka source.
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)

# Micro-batch size limit when processing a backlog, in Parquet bytes per core.
BATCH_BYTES_PER_CORE = 256 << 20

# A Kafka record's message_id packs its offset into this many low bits and its partition into the high bits.
_OFFSET_BITS = 48

# By default, Spark ignores new files dated over a week before the newest one, such as restored or moved files.
_UNLIMITED_FILE_AGE = "3650000d"


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a single Parquet file or a directory that receives new Parquet files.

    Each micro-batch is limited to ``files_per_batch`` files or, by default, a byte size scaled to the core count.
    ``spread`` repartitions each batch across all cores, which helps when batches contain only a few small files.
    """

    path: str
    files_per_batch: int | None = None
    spread: bool = False

    @classmethod
    def of_archive(cls, spark: SparkSession, path: str) -> FileTopic:
        """Create a topic from a message archive, enabling ``spread`` if it has too few input splits."""
        return cls(path, spread=has_too_few_splits(cls(path).snapshot(spark)))

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Return the currently available messages as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            str(self.path), recursiveFileLookup=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        n_cores = spark.sparkContext.defaultParallelism
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", n_cores * BATCH_BYTES_PER_CORE)
        # The file source accepts a single file only as a glob pattern, hence the braces.
        parent, slash, name = str(self.path).rstrip("/").rpartition("/")
        messages = reader.parquet(
            f"{parent}{slash}{{{name}}}", recursiveFileLookup=True
        )
        return messages.repartition(n_cores, "message_id") if self.spread else messages


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read with its own consumer group. Requires Spark's Kafka connector."""

    servers: str
    topic: str
    group: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.group.id": self.group,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": "10000000",
            **self.options,
            "includeHeaders": "true",
        }

    def read(self, spark: SparkSession) -> DataFrame:
        # A high-volume producer creates a hot Kafka partition; `minPartitions` splits it across tasks.
        options = {
            "minPartitions": spark.sparkContext.defaultParallelism
        } | self.reader_options()
        return messages_from_records(
            spark.readStream.format("kafka").options(**options).load()
        )


def messages_from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    ``arrived_at`` is the record's timestamp. ``sent_at`` is parsed from the ISO timestamp in the header
    of that name, falling back to the record's timestamp if the producer set it.
    """
    sent_at_header = get(
        F.filter("headers", lambda header: header["key"] == "sent_at"), 0
    )["value"].cast("string")
    record_time = to_utc_time("timestamp")
    producer_time = when(col("timestampType") == 0, record_time)
    return records.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        col("key").cast("string").alias("message_key"),
        coalesce(sent_at_header.try_cast("timestamp_ntz"), producer_time).alias(
            "sent_at"
        ),
        record_time.alias("arrived_at"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )
