"""Sinks for writing streaming micro-batches idempotently."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from millwatch.sources.folders import Folder, OwnedFolder, read_folders


class Sink(Protocol):
    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def last_batch_id(self) -> int | None:
        """Return the ID of the latest batch written, if the sink tracks it."""


class AppendTable:
    """An append-only Parquet table with one ``batch_id=N`` directory per batch, subpartitioned by ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._folder = Folder(spark, path)
        self._stored_schema = f"{schema}, batch_id bigint"
        self._partition_by = partition_by
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def write(self, df: DataFrame, batch_id: int) -> None:
        _publish_batch(
            self._folder,
            f"batch_id={batch_id}",
            df.select(*self.columns),
            self._partition_by,
        )

    def last_batch_id(self) -> int | None:
        return max(self.batch_ids(), default=None)

    def has_batch(self, batch_id: int) -> bool:
        return (self._folder / f"batch_id={batch_id}").exists()

    def batch_ids(self) -> list[int]:
        return self._folder.numbers("batch_id")

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self.read_with_batch_ids().select(*self.columns)

    def read_with_batch_ids(self) -> DataFrame:
        return read_folders(
            self._folder.spark,
            [self._folder] if self._folder.exists() else [],
            self._stored_schema,
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read one or more existing batches without listing the files of other batches."""
        reader = self._folder.spark.read.schema(self._stored_schema).option(
            "basePath", self._folder.path
        )
        paths = (
            (self._folder / f"batch_id={batch_id}").literal_path
            for batch_id in batch_ids
        )
        return reader.parquet(*paths).select(*self.columns)


class _VersionRange(NamedTuple):
    """An inclusive range of table versions whose net changes are stored in one directory."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"versions-{self.first}-{self.last}"


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, for clusters without a table format that supports MERGE.

    The initial load is version 0 and batch N is version N + 1. Writes store only changed rows. Reads
    deduplicate by key, keeping the row with the highest ``precedence`` values and breaking ties by
    latest version. A row with ``is_deleted`` set is a tombstone for its key.

    Compaction is tiered: every ``fold_every`` versions are merged into one directory, every ``fold_every``
    of those are merged again, and so on. This keeps both write and read amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        fold_every: int = 8,
    ) -> None:
        if fold_every < 2:
            raise ValueError("fold_every must be at least 2")
        self._folder = OwnedFolder(spark, path)
        self._stored_schema = f"{schema}, is_deleted boolean, table_version bigint"
        self._key = list(key)
        self._precedence = [*precedence, "table_version"]
        self._fold_every = fold_every
        self._folded: list[_VersionRange] = []
        self.columns = StructType.fromDDL(schema).names

    def seed(self, df: DataFrame) -> None:
        """Write the starting rows, one per key, unless the table already exists."""
        if not self._spans():
            self._folder.publish(_VersionRange(0, 0).name, self._stamped(df, 0))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch, which must have at most one row per key."""
        version = batch_id + 1
        n_versions = 1
        while (version + 1) % (n_versions * self._fold_every) == 0:
            n_versions *= self._fold_every
        target = _VersionRange(version + 1 - n_versions, version)
        changes_df = self._stamped(df, version)
        if n_versions == 1:
            _publish_batch(self._folder, target.name, changes_df)
            return

        source_ranges = [
            r for r in self._spans() if target.first <= r.first and r.last < version
        ]
        changes_df = self._winners(self._stored(source_ranges).unionByName(changes_df))
        _publish_batch(
            self._folder,
            target.name,
            changes_df.filter("NOT is_deleted") if target.first == 0 else changes_df,
        )
        # Retain superseded directories until the next compaction, since readers may still be using them.
        for stale_range in self._folded:
            self._folder.withdraw(stale_range.name)
        self._folded = source_ranges

    def last_batch_id(self) -> int | None:
        return max((r.last - 1 for r in self._spans() if r.last > 0), default=None)

    def next_batch_id(self) -> int:
        """Return the next batch ID, for writers that assign their own IDs."""
        last_id = self.last_batch_id()
        return 0 if last_id is None else last_id + 1

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current snapshot of the table.

        ``prefilter`` is applied before deduplication to reduce the amount of data shuffled. If it keeps
        any version of a key, it must also keep the version that deduplication would select.
        """
        ranges = self._spans()
        df = self._stored(ranges)
        if prefilter:
            df = prefilter(df)
        if len(ranges) > 1:
            df = self._winners(df)
        return df.filter("NOT is_deleted").select(*self.columns)

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        is_deleted = (
            "is_deleted"
            if "is_deleted" in df.columns
            else lit(False).alias("is_deleted")
        )
        return df.select(
            *self.columns,
            is_deleted,
            lit(version).cast("bigint").alias("table_version"),
        )

    def _spans(self) -> list[_VersionRange]:
        """Return the minimal set of stored version ranges that covers every version."""
        matches = (
            re.fullmatch(r"versions-(\d+)-(\d+)", name) for name in self._folder.names()
        )
        ranges = [
            _VersionRange(int(match[1]), int(match[2])) for match in matches if match
        ]
        active_ranges: list[_VersionRange] = []
        for version_range in sorted(ranges, key=lambda r: (r.first, -r.last)):
            if not active_ranges or version_range.first > active_ranges[-1].last:
                active_ranges.append(version_range)
        return active_ranges

    def _stored(self, ranges: Sequence[_VersionRange]) -> DataFrame:
        return read_folders(
            self._folder.spark,
            [self._folder / r.name for r in ranges],
            self._stored_schema,
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        dedup_window = Window.partitionBy(*self._key).orderBy(
            *map(desc, self._precedence)
        )
        return (
            df.withColumn("_place", row_number().over(dedup_window))
            .filter("_place = 1")
            .drop("_place")
        )


@dataclass(frozen=True)
class ConnectorTable:
    """A table backed by any Spark data source, written in append mode.

    Delivery is at-least-once: a replayed batch is written again. Wide-column stores upsert by primary
    key, so use ``(message_id, item_no)`` as the table's key to make writes idempotent.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def cassandra(cls, keyspace: str, table: str) -> ConnectorTable:
        """Create a sink for a Cassandra table. Requires the Spark Cassandra connector."""
        return cls(
            "org.apache.spark.sql.cassandra", {"keyspace": keyspace, "table": table}
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()

    def last_batch_id(self) -> int | None:
        return None


@dataclass(frozen=True)
class ConsolePreview:
    """A sink that prints the first rows of each batch for monitoring."""

    n_rows: int = 20

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.show(self.n_rows, truncate=False)

    def last_batch_id(self) -> int | None:
        return None


def _publish_batch(
    folder: Folder, name: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> None:
    if not folder.publish(name, df, partition_by):
        # A replayed batch is already written, but upstream stateful operators still need to process its rows.
        df.write.format("noop").mode("append").save()


def write_result(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a batch job's result to the table ``name`` in ``output_dir`` and return a DataFrame that reads from it.

    Rerunning the job overwrites that table and leaves the rest of the directory untouched.
    """
    table = Folder(df.sparkSession, output_dir) / name
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(table.path)
    return read_folders(df.sparkSession, [table], df.schema)
