"""Recovery drill: ingest a topic across a mid-batch failure and a graceful stop."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from millwatch.operators.parsing import is_reading
from millwatch.sources.sinks import AppendTable
from millwatch.streaming.ingest import TopicTables, start_ingest
from millwatch.streaming.runner import StreamRun, stop_after_first_batch


class PlannedStop(Exception):
    """Raised deliberately to fail the drill's first run."""


def ingest_with_restarts(
    messages: DataFrame, tables: TopicTables, run: StreamRun
) -> None:
    """Ingest the topic in three runs that share a checkpoint, each with the normal batch size.

    The first run parses and writes only half of a batch and then fails, so messages remain even if the
    topic has very few files. The second replays the whole batch and then stops. The third ingests the
    remaining messages.
    """
    first_half = messages.filter(_in_first_half())
    failing_run = _FailingRun(run.checkpoint_dir, run.interval)
    try:
        start_ingest(
            first_half,
            tables,
            failing_run,
            store=_SplitBatchSink(tables.landed, first_only=True),
        ).awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    sink = _SplitBatchSink(tables.landed)
    stop_after_first_batch(
        start_ingest(messages, tables, replace(run, interval="1 day"), store=sink)
    )
    start_ingest(messages, tables, run, store=sink).awaitTermination()


def _in_first_half() -> Column:
    return xxhash64("message_id") < 0


class _FailingRun(StreamRun):
    """A run that always fails in its first batch, so the next run replays it, including any skipped messages."""

    def start(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame, int], None],
        *args,
        **options,
    ) -> StreamingQuery:
        def handle_batch_and_fail(batch: DataFrame, batch_id: int) -> None:
            # A batch is quarantined only once, so defer its rejects to the run that sees all of them.
            handle_batch(batch.filter(is_reading()), batch_id)
            raise PlannedStop("the recovery drill stops here on purpose")

        return super().start(stream, handle_batch_and_fail, *args, **options)


@dataclass(frozen=True)
class _SplitBatchSink:
    """A sink that writes micro-batch N as table batches 2N and 2N + 1."""

    table: AppendTable
    first_only: bool = False

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._write_half(df.filter(_in_first_half()), 2 * batch_id)
        if not self.first_only:
            self._write_half(df.filter(~_in_first_half()), 2 * batch_id + 1)

    def last_batch_id(self) -> int | None:
        last_table_batch_id = self.table.last_batch_id()
        return None if last_table_batch_id is None else last_table_batch_id // 2

    def _write_half(self, df: DataFrame, table_batch_id: int) -> None:
        # Skip replays: the table would consume them for stateful operators, but ingestion has already read the batch.
        if not self.table.has_batch(table_batch_id):
            self.table.write(df, table_batch_id)
