"""PLC reading history partitioned by ``read_date``, combining an initial load with compacted stream batches."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, shiftright, zeroifnull

from millwatch.operators.scoring import without_replays
from millwatch.operators.skew import join_skewed_groups
from millwatch.runtime import checkpoint_to_shared_folder
from millwatch.sensors import PLC
from millwatch.sources.daily import Compactions, iter_new_batches
from millwatch.sources.folders import Folder, read_folders
from millwatch.sources.sinks import AppendTable

_COLUMNS = [
    "reading_id",
    "machine_id",
    "read_at",
    *PLC.features,
    "origin",
    "source_id",
    "item_no",
]
_SCHEMA = f"reading_id bigint, read_at timestamp_ntz, {PLC.column_ddl}, origin string, source_id bigint, item_no int"
_COMPACTION_NAME_PATTERN = re.compile(r"batches=(\d+),next_id=(-?\d+),last_id=(-?\d+)")

_MIN_ID, _MAX_ID = -(2**63), 2**63 - 1
_MIN_FREE_IDS = 2**56


class _CompactionState(NamedTuple):
    """Compaction progress: the first ``n_batches`` are ingested, and IDs ``next_id`` through ``last_id`` are unused."""

    n_batches: int
    next_id: int
    last_id: int

    @property
    def name(self) -> str:
        return f"batches={self.n_batches},next_id={self.next_id},last_id={self.last_id}"


class HistoryTable:
    """The reading history table at ``path``. Supports only one writer at a time.

    It has the ``plc_readings`` columns plus lineage columns: ``origin`` is 'landed' or 'stream',
    ``source_id`` is the original ``reading_id`` or ``message_id``, and ``item_no`` is the position in that source.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._folds = Compactions(self._folder, "read_date", "read_at")

    def seed(self, readings_df: DataFrame) -> None:
        """Initialize the table with deduplicated historical readings, unless it already exists."""
        if self._finished_fold() is None:
            lineage_columns = {
                "origin": lit("landed"),
                "source_id": col("reading_id"),
                "item_no": lit(0),
            }
            staging, id_stats = self._folds.stage(
                without_replays(readings_df)
                .withColumns(lineage_columns)
                .select(*_COLUMNS),
                F.max("reading_id").alias("highest"),
                count_if(isnull("reading_id")).alias("n_null"),
            )
            if id_stats["n_null"]:
                raise TypeError(
                    "every earlier reading needs an integer reading_id, and some have null"
                )
            staging.move_to(
                self._folds.folder
                / _CompactionState(
                    0, *_find_unused_id_range(readings_df, id_stats["highest"])
                ).name
            )
            self._finished_fold()

    def take_in(self, landing_table: AppendTable) -> None:
        """Append new batches from ``landing_table``, assigning new reading IDs. The history must be seeded first."""
        state = self._finished_fold()
        for n_batches, batches_df in iter_new_batches(landing_table, state.n_batches):
            file_counts_df = checkpoint_to_shared_folder(
                _count_rows_per_file(batches_df)
            )
            n_rows = file_counts_df.agg(zeroifnull(F.sum("count"))).first()[0]
            first_id = state.next_id
            state = _CompactionState(n_batches, state.next_id + n_rows, state.last_id)
            if state.next_id > state.last_id + 1:
                raise OverflowError(f"{self._folder.path} has run out of reading ids")
            with_ids_df = _assign_reading_ids(batches_df, file_counts_df, first_id)
            readings_df = with_ids_df.withColumnsRenamed(
                {"sent_at": "read_at", "message_id": "source_id"}
            )
            self._add(state, readings_df.withColumn("origin", lit("stream")))

    def read(self) -> DataFrame:
        return read_folders(self._folder.spark, [self._folder], _SCHEMA).select(
            *_COLUMNS
        )

    def _add(self, state: _CompactionState, readings_df: DataFrame) -> None:
        self._folds.publish(state.name, readings_df.select(*_COLUMNS))
        self._finished_fold()

    def _finished_fold(self) -> _CompactionState | None:
        """Move the latest compaction's pending partitions into the table and return its state, if there is one."""
        matches = filter(
            None, map(_COMPACTION_NAME_PATTERN.fullmatch, self._folds.folder.names())
        )
        state = max(
            (_CompactionState(*map(int, match.groups())) for match in matches),
            default=None,
        )
        if state:
            self._folds.move_in(state.name, state.n_batches)
        return state


def _find_unused_id_range(
    readings_df: DataFrame, max_used_id: int | None
) -> tuple[int, int]:
    """Return an inclusive range of unused reading IDs.

    Uses the range above ``max_used_id`` if it is large enough. Otherwise, splits the ID space into 4,096
    blocks and picks the highest sufficiently large gap between them, falling back to the widest.
    """
    next_id = 0 if max_used_id is None else max_used_id + 1
    if _MAX_ID - next_id >= _MIN_FREE_IDS:
        return next_id, _MAX_ID
    blocks_df = readings_df.groupBy(shiftright("reading_id", 52)).agg(
        F.min("reading_id"), F.max("reading_id")
    )
    used_ranges = sorted((low, high) for _, low, high in blocks_df.collect())
    gap_starts = [_MIN_ID, *(high + 1 for _, high in used_ranges)]
    gaps = list(zip(gap_starts, [*(low - 1 for low, _ in used_ranges), _MAX_ID]))
    return max(reversed(gaps), key=lambda gap: min(gap[1] - gap[0], _MIN_FREE_IDS))


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    """Return the row ``count`` per ``file_path``, with the cumulative count of preceding files as ``n_before``."""
    row_offset = F.sum("count").over(Window.orderBy("file_path")) - col("count")
    return (
        df.select("_metadata.file_path")
        .groupBy("file_path")
        .count()
        .withColumn("n_before", row_offset)
    )


def _assign_reading_ids(
    df: DataFrame, file_counts_df: DataFrame, first_id: int
) -> DataFrame:
    """Assign a sequential ``reading_id`` by file and row index, so IDs are deterministic across task retries."""
    with_metadata_df = df.select("*", "_metadata.file_path", "_metadata.row_index")
    joined_df = join_skewed_groups(
        with_metadata_df, file_counts_df, ["file_path"], "count"
    )
    return joined_df.withColumn(
        "reading_id", first_id + col("n_before") + col("row_index")
    )
