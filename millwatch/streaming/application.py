"""The streaming application, which ingests all topics concurrently and scores those that have a model."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, to_date
from pyspark.sql.streaming import StreamingQuery

from millwatch.runtime import union_with_label
from millwatch.settings import StreamSettings
from millwatch.sources.registry import Registry, get_model
from millwatch.sources.sinks import ConsolePreview
from millwatch.streaming.ingest import TopicTables, start_ingest
from millwatch.streaming.runner import StreamRun

_POLL_SECONDS = 0.5


class Application:
    """Run one independent streaming query per topic, each with its own checkpoint and output tables."""

    def __init__(self, spark: SparkSession, settings: StreamSettings) -> None:
        self._spark = spark
        self._settings = settings
        sensors = [feed.sensor for feed in settings.feeds]
        self.tables = {
            sensor.name: TopicTables(spark, settings.output_dir, sensor)
            for sensor in sensors
        }
        self.queries: list[StreamingQuery] = []

    def start(self) -> None:
        """Load the saved models once and start the queries. No query starts if a model is missing or incompatible."""
        settings = self._settings
        saved_models = (
            Registry(self._spark, settings.registry_dir).load_all()
            if settings.registry_dir
            else {}
        )
        models = [
            get_model(saved_models, feed.model_name) if feed.model_name else None
            for feed in settings.feeds
        ]
        for feed, model in zip(settings.feeds, models):
            if model:
                model.require_features(feed.sensor.features)

        for feed, model in zip(settings.feeds, models):
            query = start_ingest(
                feed.topic.read(self._spark),
                self.tables[feed.sensor.name],
                StreamRun(
                    f"{settings.checkpoint_dir}/{feed.sensor.name}", settings.interval
                ),
                model,
                settings.rule,
                store=feed.store,
                alert_sinks=[ConsolePreview()] if settings.print_anomalies else [],
                quoted_numbers=settings.quoted_numbers,
                strict=settings.strict,
            )
            self.queries.append(query)

    def wait(self) -> None:
        """Block until all queries terminate, or raise the error of the first that fails.

        Compaction runs in the calling thread, so it does not block micro-batches.
        """
        compaction_seconds = self._settings.compaction_seconds
        compacted_at = time.monotonic()
        active = list(self.queries)
        while active:
            active = [
                query for query in active if not query.awaitTermination(_POLL_SECONDS)
            ]
            if compaction_seconds is not None and (
                not active or time.monotonic() - compacted_at >= compaction_seconds
            ):
                self.compact()
                compacted_at = time.monotonic()

    def compact(self) -> None:
        """Compact each table's new batches into its date-partitioned table."""
        for tables in self.tables.values():
            for table in tables.by_date.values():
                table.take_in()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def run(self) -> None:
        """Start the queries and await termination, always stopping them on exit."""
        try:
            self.start()
            self.wait()
        finally:
            self.stop()


def daily_volumes(
    landed_tables: Mapping[str, DataFrame], anomalies: DataFrame
) -> DataFrame:
    """Count rows and source messages per table and arrival date. ``landed_tables`` is keyed by table name."""
    day = to_date("arrived_at").alias("arrival_date")
    n_rows = count("*").alias("n_rows")
    # Every landed message has an item 0, so counting those avoids shuffling all message IDs.
    n_messages = count_if(col("item_no") == 0).alias("n_messages")
    volumes = {
        name: table.groupBy(day).agg(n_rows, n_messages)
        for name, table in landed_tables.items()
    }
    volumes["anomalies"] = anomalies.groupBy(day).agg(
        n_rows, count_distinct("message_id").alias("n_messages")
    )
    return union_with_label(volumes, "sink")
