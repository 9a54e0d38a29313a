"""Helpers for running streaming queries with a checkpoint location and trigger interval."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwatch.sources.folders import Folder
from millwatch.sources.sinks import Sink

DEFAULT_INTERVAL = "2 seconds"

# Micro-batches are cached only briefly, so compression costs more than it saves.
_BATCH_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

# For state that grows with the data: store it on disk in RocksDB, with changelog checkpointing.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming query that resumes from ``checkpoint_dir`` and triggers every ``interval``.

    Without an interval, it processes all available messages and then stops (``availableNow``).
    """

    checkpoint_dir: str
    interval: str | None = DEFAULT_INTERVAL

    def start(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame, int], None],
        sinks: Iterable[Sink],
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``stream`` to ``handle_batch``, which writes to ``sinks``."""
        spark = stream.sparkSession
        self._require_matching_progress(spark, sinks)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", str(self.checkpoint_dir)
        )
        with _apply_default_settings(
            spark, _BATCH_SETTINGS | (_LARGE_STATE_SETTINGS if large_state else {})
        ):
            return writer.trigger(**trigger).foreachBatch(handle_batch).start()

    def upsert(
        self, aggregate: DataFrame, table: Sink, large_state: bool = False
    ) -> StreamingQuery:
        """Upsert the updated groups of a streaming aggregation into a keyed table."""
        return self.start(aggregate, table.write, [table], "update", large_state)

    def follow(
        self,
        query: StreamingQuery,
        process_landed: Callable[[], None],
        poll_seconds: float = 1.0,
    ) -> None:
        """Wait for ``query`` to terminate, then call ``process_landed`` to process its output.

        With a trigger interval, the callback also runs after every poll, outside the query so it never blocks a batch.
        Without one, it runs only once, after the whole backlog has landed, because a backlog is unordered.
        """
        with running(query):
            while self.interval and not query.awaitTermination(poll_seconds):
                process_landed()
            query.awaitTermination()
        process_landed()

    def _require_matching_progress(
        self, spark: SparkSession, sinks: Iterable[Sink]
    ) -> None:
        """Reject a new checkpoint if a sink has batches: batch IDs would restart at 0 and be mistaken for replays."""
        is_new_checkpoint = not (Folder(spark, self.checkpoint_dir) / "offsets").names()
        if is_new_checkpoint and any(
            sink.last_batch_id() is not None for sink in sinks
        ):
            raise ValueError(
                f"the output tables hold batches, but {self.checkpoint_dir} records no progress: "
                "resume from the checkpoint that wrote them, or write to a new location"
            )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` when the ``with`` block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a query after its first trigger completes. Use a long trigger interval so no second batch starts."""
    with running(query):
        while query.lastProgress is None and not query.awaitTermination(0.02):
            pass


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set on the session. A query keeps the settings it started with."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)
