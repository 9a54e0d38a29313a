"""Date-partitioned tables built by compacting a stream's micro-batches.

::

    <path>/<date column>=<date>/fold=<n>/   rows added to a date partition by compaction n, as plain Parquet
    <path>/_folds/<name>/                   a compaction's output, kept as its commit marker once the data is moved

Each compaction is written in full and committed with an atomic rename before its partitions are moved
into the table. An interrupted compaction is therefore either rerun or resumed, and never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, to_date

from millwatch.sources.folders import Folder, read_folders
from millwatch.sources.sinks import AppendTable

_MAX_BATCHES_PER_COMPACTION = 1000


def iter_new_batches(
    source: AppendTable, start_batch_id: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(next_batch_id, df)`` for each compaction-sized chunk of batches from ``start_batch_id`` onwards."""
    for batch_ids in batched(
        [i for i in source.batch_ids() if i >= start_batch_id],
        _MAX_BATCHES_PER_COMPACTION,
    ):
        yield batch_ids[-1] + 1, source.read_batches(batch_ids)


class Compactions:
    """Manages compactions of ``table``, which is partitioned by ``date_column``, the date of ``time_column``."""

    def __init__(self, table: Folder, date_column: str, time_column: str) -> None:
        self.folder = table / "_folds"
        self._table = table
        self._date_column = date_column
        self._time_column = time_column

    def dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._date_column, to_date(self._time_column))

    def publish(self, name: str, df: DataFrame) -> None:
        self.folder.publish(name, self._rebalanced(df), [self._date_column])

    def stage(self, df: DataFrame, *aggregates: Column) -> tuple[Folder, dict]:
        """Stage a compaction whose name depends on its data.

        Returns the hidden staging directory and the ``aggregates`` observed during the write.
        """
        staging = self.folder.new_staging_folder()
        observation = Observation()
        # Observe after the shuffle; otherwise Spark drops the observation when the input is empty.
        observed_df = self._rebalanced(df).observe(observation, *aggregates)
        observed_df.write.partitionBy(self._date_column).parquet(staging.path)
        return staging, observation.get

    def waiting_dates(self, name: str) -> list[str]:
        return (self.folder / name).names()

    def move_in(self, name: str, compaction_id: int) -> None:
        for partition in self.waiting_dates(name):
            (self.folder / name / partition).move_to(
                self._table / partition / f"fold={compaction_id}"
            )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        # Rebalance to write few files per date while still splitting dates that are too large for one task.
        return self.dated(df).hint("rebalance", self._date_column)


class DailyTable:
    """A compacted copy of the streaming table ``source``, stored at ``path`` and partitioned by ``arrival_date``.

    Supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, source: AppendTable) -> None:
        self._folder = Folder(spark, path)
        self._folds = Compactions(self._folder, "arrival_date", "arrived_at")
        self._source = source

    def take_in(self) -> None:
        """Compact the batches written since the last compaction."""
        n_published = max(self._folds.folder.numbers("batches"), default=0)
        self._folds.move_in(f"batches={n_published}", n_published)
        for n_batches, batches_df in iter_new_batches(self._source, n_published):
            self._folds.publish(f"batches={n_batches}", batches_df)
            self._folds.move_in(f"batches={n_batches}", n_batches)

    def n_compacted(self) -> int:
        """Return the ID below which all batches are fully compacted and their directories no longer needed."""
        ids_desc = reversed(self._folds.folder.numbers("batches"))
        return next(
            (n for n in ids_desc if not self._folds.waiting_dates(f"batches={n}")), 0
        )

    def read(self) -> DataFrame:
        """Return all compacted and uncompacted rows exactly once, even during a compaction.

        Filters on ``arrival_date`` benefit from partition pruning.
        """
        n_compacted = self.n_compacted()
        schema = f"{self._source.schema}, arrival_date date, fold bigint"
        compacted_df = read_folders(
            self._folder.spark, [self._folder] if n_compacted else [], schema
        )
        df = compacted_df.filter(col("fold") <= n_compacted).drop("fold")
        for _, uncompacted_df in iter_new_batches(self._source, n_compacted):
            df = df.unionByName(self._folds.dated(uncompacted_df))
        return df
