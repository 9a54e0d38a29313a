"""Incremental index of a corpus's line hashes, stored as LSM-style levels of sorted runs.

Each run is a Parquet table bucketed and sorted by hash, so a batch can be sort-merge joined without
shuffling the run. Each batch adds a run at level 0, and a full level is compacted into one run at the next.
A batch is therefore joined against a logarithmic number of runs, and each hash is rewritten once per level.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millwatch.llm.frames import get_shuffle_partitions
from millwatch.runtime import create_small_dataframe
from millwatch.sources.folders import Folder

HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high bigint, hash_low bigint, owner bigint, batch_no bigint"
_RUN_NAME_PATTERN = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)-buckets-(\d+)")


class IndexRun(NamedTuple):
    level: int
    first_batch: int
    last_batch: int
    n_buckets: int

    @property
    def name(self) -> str:
        return f"level-{self.level}-batches-{self.first_batch}-{self.last_batch}-buckets-{self.n_buckets}"

    def replaces(self, other: IndexRun) -> bool:
        return (
            self.level > other.level
            and self.first_batch <= other.first_batch <= self.last_batch
        )


class LineIndex:
    """A single-writer index of sorted runs stored under ``path``.

    Runs are immutable and committed with a single rename, so a failed job leaves the index valid. Runs
    superseded by compaction are retained for existing readers; :meth:`runs` lists the active ones.
    """

    def __init__(self, spark: SparkSession, path: str, runs_per_level: int = 3) -> None:
        if runs_per_level < 2:
            raise ValueError("a level must take at least two runs")
        self.spark = spark
        self.folder = Folder(spark, path)
        self.runs_per_level = runs_per_level

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first. Hashes are unique across these runs."""
        all_runs = [
            IndexRun(*map(int, match.groups()))
            for name in self.folder.names()
            if (match := _RUN_NAME_PATTERN.fullmatch(name))
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first_batch, -run.level)):
            if not active_runs or not active_runs[-1].replaces(run):
                active_runs.append(run)
        return active_runs

    def add(self, batch_no: int, lines: DataFrame) -> None:
        """Insert the hashes in ``lines`` that are not yet indexed, each with its minimum ``doc_id`` as owner.

        Batch numbers must increase. A number at or below the latest is treated as a retry and adds nothing.
        """
        self._compact()
        runs = self.runs()
        if runs and batch_no <= runs[-1].last_batch:
            return
        new_hashes = lines.groupBy(*HASH_COLUMNS).agg(F.min("doc_id").alias("owner"))
        for run in runs:
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), HASH_COLUMNS, "anti"
            )
        n_buckets = runs[0].n_buckets if runs else get_shuffle_partitions(self.spark)
        self._write(
            IndexRun(0, batch_no, batch_no, n_buckets),
            new_hashes.withColumn("batch_no", lit(batch_no).cast("long")),
        )

    def owners(self, batch_no: int | None = None) -> DataFrame:
        """Return all hashes, or only those added by ``batch_no``, with the ``owner`` document that retains each line."""
        if batch_no is None:
            return self._read_all(self.runs())
        runs = [
            run for run in self.runs() if run.first_batch <= batch_no <= run.last_batch
        ]
        return self._read_all(runs).filter(col("batch_no") == batch_no)

    def _compact(self) -> None:
        while True:
            latest_runs = self.runs()[-self.runs_per_level :]
            if (
                len(latest_runs) < self.runs_per_level
                or latest_runs[0].level != latest_runs[-1].level
            ):
                return
            merged_run = latest_runs[0]._replace(
                level=latest_runs[0].level + 1, last_batch=latest_runs[-1].last_batch
            )
            self._write(merged_run, self._read_all(latest_runs))

    def _write(self, run: IndexRun, df: DataFrame) -> None:
        staging = self.folder.new_staging_folder()
        writer = (
            df.repartition(run.n_buckets, *HASH_COLUMNS)
            .write.bucketBy(run.n_buckets, *HASH_COLUMNS)
            .sortBy(*HASH_COLUMNS)
        )
        with self._table_name() as table:
            writer.saveAsTable(table, format="parquet", path=staging.uri)
        staging.move_to(self.folder / run.name)

    def _read(self, run: IndexRun) -> DataFrame:
        bucket_columns = ", ".join(HASH_COLUMNS)
        location = re.sub(r"(['\\])", r"\\\1", (self.folder / run.name).uri)
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {run.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    def _read_all(self, runs: Sequence[IndexRun]) -> DataFrame:
        if not runs:
            return create_small_dataframe(self.spark, [], _RUN_SCHEMA)
        return reduce(DataFrame.unionByName, map(self._read, runs))

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through its catalog. The table is external, so dropping it deletes no files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
