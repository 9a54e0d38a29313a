"""Online model updates from a live topic: running thresholds and daily cluster center updates."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.clock import date_literal
from millwatch.functions.vectors import standardize_features
from millwatch.model import Model
from millwatch.operators.kmeans import evaluate_centers
from millwatch.operators.scoring import lookup_by_cluster
from millwatch.operators.thresholds import mean_distances
from millwatch.runtime import create_small_dataframe
from millwatch.sensors import Sensor
from millwatch.sources.sinks import AppendTable, KeyedTable
from millwatch.streaming.ingest import score_messages, parse_usable_readings
from millwatch.streaming.runner import StreamRun

_LIVE_THRESHOLD_SCHEMA = (
    "cluster_no int, n_points bigint, stored_threshold double, threshold double"
)
_DAY_SCHEMA = (
    "arrival_date date, cluster_no int, center array<double>, mass double, n_points bigint, "
    "day_count bigint, day_sum array<double>, through_batch bigint"
)


def live_threshold_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _LIVE_THRESHOLD_SCHEMA, key=["cluster_no"])


def start_threshold_refresh(
    messages: DataFrame, sensor: Sensor, model: Model, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain each cluster's ``threshold`` as the running mean distance of all its readings from the topic.

    The table is seeded with the model's thresholds, which remain in place for clusters without readings.
    """
    stored_thresholds = [
        model.thresholds.get(cluster_no) for cluster_no in range(len(model.centers))
    ]
    seed_rows = [
        (cluster_no, 0, threshold, threshold)
        for cluster_no, threshold in enumerate(stored_thresholds)
    ]
    table.seed(
        create_small_dataframe(
            messages.sparkSession, seed_rows, _LIVE_THRESHOLD_SCHEMA
        ).coalesce(1)
    )
    means = mean_distances(score_messages(messages.select("payload"), sensor, model))
    return run.upsert(
        means.withColumn("stored_threshold", lookup_by_cluster(stored_thresholds)),
        table,
    )


class _DailyState(NamedTuple):
    """The k-means state after one date's update, with that date's counts and sums. One array row per cluster."""

    center: np.ndarray
    mass: np.ndarray
    n_points: np.ndarray
    day_count: np.ndarray
    day_sum: np.ndarray

    @classmethod
    def before_any(cls, model: Model) -> _DailyState:
        centers = np.array(model.centers, dtype=np.float64)
        counts = np.zeros(len(centers), dtype=np.int64)
        return cls(
            centers, np.zeros(len(centers)), counts, counts, np.zeros_like(centers)
        )

    def followed_by(
        self, counts: np.ndarray, sums: np.ndarray, decay: float
    ) -> _DailyState:
        mass = decay * self.mass
        weighted_means = (mass[:, None] * self.center + sums) / np.where(
            counts > 0, mass + counts, 1
        )[:, None]
        centers = np.where(counts[:, None] > 0, weighted_means, self.center)
        return _DailyState(centers, mass + counts, self.n_points + counts, counts, sums)

    def rows(self, arrival_date: date | None, through_batch: int | None) -> list[tuple]:
        columns = (column.tolist() for column in self)
        return [
            (arrival_date, cluster_no, *row, through_batch)
            for cluster_no, row in enumerate(zip(*columns))
        ]


class DailyCenters:
    """Streaming k-means with one update per arrival date and exponential decay of earlier dates' weight.

    The stream appends vectors partitioned by date, and :meth:`settle` commits each date's centers to
    ``history`` along with the last batch ID they include. Additional readings for a date are added to its
    totals incrementally. They also change the starting state of later dates, which are recomputed from the
    landed vectors. Results are therefore independent of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        sensor: Sensor,
        model: Model,
        decay: float = 0.5,
    ) -> None:
        model.require_features(sensor.features)
        self._spark = spark
        self._sensor = sensor
        self._model = model
        self._decay = decay
        vector_schema = ", ".join(
            ["arrival_date date", *(f"{name} double" for name in sensor.features)]
        )
        self._vectors = AppendTable(
            spark, f"{output_dir}/vectors", vector_schema, partition_by=["arrival_date"]
        )
        self.history = KeyedTable(
            spark,
            f"{output_dir}/centers",
            _DAY_SCHEMA,
            key=["arrival_date", "cluster_no"],
        )

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        readings = parse_usable_readings(
            messages.select("arrived_at", "payload"), self._sensor
        )
        coordinates = standardize_features(self._sensor.features, self._model.scaling)
        vectors = readings.select(to_date("arrived_at"), *coordinates).toDF(
            *self._vectors.columns
        )
        return run.start(vectors, self._vectors.write, [self._vectors, self.history])

    def settle(self) -> None:
        """Update and commit each date affected by newly landed batches. Safe to rerun if interrupted."""
        vectors = self._vectors.read_with_batch_ids()
        last_batch_by_date = vectors.groupBy("arrival_date").agg(F.max("batch_id"))
        committed = dict(
            self.history.read()
            .filter("cluster_no = 0")
            .select("arrival_date", "through_batch")
            .collect()
        )
        prev_day = None
        prev_state = None
        prev_through_batch = -1
        for day, last_batch in sorted(last_batch_by_date.collect()):
            through_batch = max(prev_through_batch, last_batch)
            state = None
            if committed.get(day, -1) < through_batch:
                committed_batch = (
                    committed[day]
                    if day in committed and committed[day] >= prev_through_batch
                    else None
                )
                state = self._updated(
                    vectors, prev_state or self._after(prev_day), day, committed_batch
                )
                rows = create_small_dataframe(
                    self._spark, state.rows(day, through_batch), _DAY_SCHEMA
                ).coalesce(1)
                self.history.write(rows, self.history.next_batch_id())
            prev_day = day
            prev_state = state
            prev_through_batch = through_batch

    def current(self) -> DataFrame:
        """Return the latest date's centers with their ``mass`` and ``n_points`` (cumulative readings assigned)."""
        latest_state = self._after(
            self.history.read().agg(F.max("arrival_date")).first()[0]
        )
        centers = create_small_dataframe(
            self._spark, latest_state.rows(None, None), _DAY_SCHEMA
        )
        return centers.select("cluster_no", "center", "mass", "n_points")

    def _updated(
        self,
        vectors: DataFrame,
        prev_state: _DailyState,
        day: date,
        committed_batch: int | None,
    ) -> _DailyState:
        """Compute the state after ``day``, reusing its committed totals through ``committed_batch`` if given."""
        points = vectors.filter(col("arrival_date") == date_literal(day))
        base_state = self._after(None)
        if committed_batch is not None:
            points = points.filter(col("batch_id") > committed_batch)
            base_state = self._after(day)
        totals = evaluate_centers(
            points.select(*self._sensor.features), prev_state.center
        )
        counts = base_state.day_count + totals.counts()
        sums = base_state.day_sum + totals.coordinate_sums
        return prev_state.followed_by(counts, sums, self._decay)

    def _after(self, day: date | None) -> _DailyState:
        """Return the committed state after ``day``, or the initial state if ``day`` is None."""
        if day is None:
            return _DailyState.before_any(self._model)
        rows = self.history.read(
            lambda df: df.filter(col("arrival_date") == date_literal(day))
        )
        _, *columns = zip(
            *sorted(rows.select("cluster_no", *_DailyState._fields).collect())
        )
        return _DailyState(*map(np.array, columns))
