"""Streaming scorers that switch models at runtime, through deployments or automatic retraining."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.clock import date_literal, timestamp
from millwatch.functions.numbers import NOISE_FLOOR
from millwatch.model import DEFAULT_RULE, Model, ModelError, Rule
from millwatch.operators.changes import compute_changeset
from millwatch.operators.kmeans import refine_until_converged
from millwatch.operators.parsing import is_reading, is_reject, is_usable, parse_readings
from millwatch.operators.scoring import applied_threshold, filter_scorable, score
from millwatch.operators.training import training_points
from millwatch.runtime import cached, create_small_dataframe
from millwatch.sources.registry import Deployment, Registry
from millwatch.sources.sinks import KeyedTable
from millwatch.streaming.ingest import TopicTables
from millwatch.streaming.runner import StreamRun

_log = logging.getLogger(__name__)

_DRIFT_LOG_SCHEMA = (
    "batch_no bigint, arrival_date date, first_arrival timestamp_ntz, last_arrival timestamp_ntz, model_version int, "
    "n_scored bigint, n_anomalies bigint, drift_ratio double, n_retrained bigint, next_version int, "
    "pending struct<n_readings: bigint, distance: double, expected: double>, through_batch bigint"
)
_ANOMALY_KEY = ["message_id", "item_no"]


def start_deployed_scoring(
    messages: DataFrame,
    registry: Registry,
    tables: TopicTables,
    run: StreamRun,
    rule: Rule = DEFAULT_RULE,
    releases: Sequence[tuple[str, datetime]] = (),
) -> StreamingQuery:
    """Score each message with the model in effect at its arrival time.

    The registry is read before every batch, so a deployment applies without a restart and exactly at its
    effective time, even mid-batch. ``releases`` lists scheduled deployments as (model name, effective time).
    Each is deployed once, when the stream first sees a message that arrived at or after that time.
    """
    sensor = tables.sensor
    if not any(
        deployment.effective_from is None
        for deployment in registry.deployments(sensor.name)
    ):
        raise ModelError(f"no model is deployed for all {sensor.name} messages")
    for model_name, _ in releases:
        if not registry.versions(model_name):
            raise ModelError(
                f"model {model_name!r} is to be released, but has not been published"
            )

    def handle_batch(parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            first, last = parsed.agg(F.min("arrived_at"), F.max("arrived_at")).first()
            if first is None:
                return
            deployed = {
                (entry.model.name, entry.effective_from)
                for entry in registry.deployments(sensor.name)
            }
            for model_name, effective_from in releases:
                if (
                    effective_from <= last
                    and (model_name, effective_from) not in deployed
                ):
                    registry.deploy(sensor.name, model_name, effective_from)
            anomaly_dfs = (
                tables.anomaly_rows(
                    score(
                        parsed.filter(is_usable() & time_filter),
                        model,
                        sensor.features,
                        rule,
                    ),
                    model,
                )
                for model, time_filter in _iter_effective_models(
                    registry.deployments(sensor.name), first, last
                )
            )
            tables.anomalies.write(reduce(DataFrame.unionByName, anomaly_dfs), batch_id)
            tables.quarantine.write(parsed.filter(is_reject()), batch_id)

    return run.start(parse_readings(messages, sensor), handle_batch, tables.all)


def _iter_effective_models(
    deployments: Sequence[Deployment], first: datetime, last: datetime
) -> Iterator[tuple[Model, Column]]:
    """Yield (model, time filter) for arrivals from ``first`` to ``last``. Later deployments take precedence."""
    end = datetime.max
    for deployment in reversed(deployments):
        start = max(deployment.effective_from or first, first)
        if start < end and start <= last:
            yield deployment.model, (col("arrived_at") >= timestamp(start)) & (
                col("arrived_at") < timestamp(end)
            )
            end = start


@dataclass(frozen=True)
class DriftPolicy:
    """Settings for drift detection and retraining.

    Drift is evaluated after each arrival date, if at least ``min_readings`` have been scored since the
    last evaluation. The drift ratio is the readings' total distance divided by the total expected from their
    clusters' thresholds, so 1 means that the model fits as well as in training. Above ``max_ratio`` the
    model is retrained on the readings in the ``lookback`` window. A cluster with fewer than
    ``min_cluster_readings`` of those readings, or only identical ones, keeps its centre and its threshold.
    """

    max_ratio: float = 1.2
    min_readings: int = 100
    lookback: timedelta = timedelta(days=3)
    min_cluster_readings: int = 10


DEFAULT_POLICY = DriftPolicy()


class _DriftStats(NamedTuple):
    """Reading count, total distance, and total distance expected from the assigned clusters' thresholds."""

    n_readings: int = 0
    distance: float = 0.0
    expected: float = 0.0

    def plus(self, other: _DriftStats) -> _DriftStats:
        return _DriftStats(*(left + right for left, right in zip(self, other)))

    @property
    def drift_ratio(self) -> float:
        if self.expected == 0:
            return math.inf if self.distance else 1.0
        return self.distance / self.expected


class _LogEntry(NamedTuple):
    """A row of the drift log. ``pending`` holds the statistics accumulated since the last drift evaluation.

    ``batch_no`` is the last batch with readings for this date; ``through_batch`` also covers earlier dates.
    """

    batch_no: int
    arrival_date: date | None = None
    first_arrival: datetime | None = None
    last_arrival: datetime | None = None
    model_version: int | None = None
    n_scored: int = 0
    n_anomalies: int = 0
    drift_ratio: float | None = None
    n_retrained: int = 0
    next_version: int | None = None
    pending: _DriftStats = _DriftStats()
    through_batch: int | None = None


class SelfRetrainingScorer:
    """Ingests and scores a topic, and publishes a retrained model when it detects drift.

    :meth:`settle` processes landed readings in arrival date order: it scores each date with the model that
    resulted from the previous dates, then evaluates drift. Late data for a date can change the resulting model,
    so that date and all later ones are reprocessed. Models and anomalies are therefore independent of batch
    boundaries. Version numbers may not be, because the registry retains superseded models.

    Retraining warm-starts from the current centres, so cluster numbers are stable. Anomalies are stored in the
    keyed table ``anomalies``, next to the log, since an append-only table cannot retract rows. ``log`` gets one row
    per date, written last, which records the next model version so that a restart resumes with the correct model.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: Registry,
        model_name: str,
        history: DataFrame,
        tables: TopicTables,
        log_path: str,
        policy: DriftPolicy = DEFAULT_POLICY,
        rule: Rule = DEFAULT_RULE,
    ) -> None:
        """``history`` holds readings landed before the stream started, with their ``read_at`` timestamps."""
        self._spark = spark
        self._registry = registry
        self._history = history
        self._tables = tables
        self._features = tables.sensor.features
        self._policy = policy
        self._rule = rule
        self._drift_log = KeyedTable(
            spark, log_path, _DRIFT_LOG_SCHEMA, key=["arrival_date"]
        )
        anomaly_path = f"{str(log_path).rstrip('/')}_anomalies"
        self.anomalies = KeyedTable(
            spark, anomaly_path, tables.anomalies.schema, key=_ANOMALY_KEY
        )
        self._batches_of: dict[date, set[int]] = defaultdict(set)
        self._known_batches: set[int] = set()

        self._model_name = model_name
        self._origin = self._committed().get(None) or _LogEntry(-1)
        registry.load(model_name, self._origin.next_version).require_features(
            self._features
        )
        if self._origin.next_version is None:
            self._origin = self._origin._replace(
                next_version=registry.versions(model_name)[-1]
            )

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Ingest and process each batch. For an unordered backlog, :meth:`start_landing` avoids reprocessing dates."""

        def handle_batch(parsed: DataFrame, batch_id: int) -> None:
            self._land(parsed, batch_id)
            self.settle()

        return self._start(messages, run, handle_batch)

    def start_landing(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Ingest batches without scoring, for callers that pass :meth:`settle` to :meth:`StreamRun.follow`."""
        return self._start(messages, run, self._land)

    def settle(self) -> None:
        """Score, check for drift and commit each new or stale arrival date. Safe to interrupt and rerun."""
        self._note_new_batches()
        committed = self._committed()
        previous = self._origin
        through_batch = -1
        for day, batch_ids in sorted(self._batches_of.items()):
            through_batch = max(through_batch, *batch_ids)
            entry = committed.get(day)
            if entry is None or entry.through_batch != through_batch:
                entry = self._worked_out(day, previous, entry)._replace(
                    through_batch=through_batch
                )
                self._drift_log.write(
                    self._as_table([entry]), self._drift_log.next_batch_id()
                )
            previous = entry

    def log(self) -> DataFrame:
        """Return each date's last batch, model version, anomaly count, drift ratio if evaluated, and any retraining."""
        return (
            self._drift_log.read()
            .filter("batch_no >= 0")
            .drop("pending", "through_batch")
        )

    def _start(
        self,
        messages: DataFrame,
        run: StreamRun,
        handle_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        # Pin the initial model version, which is reused whenever the first date is reprocessed.
        self._drift_log.seed(self._as_table([self._origin]))
        parsed = parse_readings(messages, self._tables.sensor)
        return run.start(
            parsed, handle_batch, [*self._tables.all, self.anomalies, self._drift_log]
        )

    def _land(self, parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            self._tables.landed.write(parsed.filter(is_reading()), batch_id)
            self._tables.quarantine.write(parsed.filter(is_reject()), batch_id)

    def _committed(self) -> dict[date | None, _LogEntry]:
        return {
            row.arrival_date: _LogEntry(*row)
            for row in self._drift_log.read().collect()
        }

    def _note_new_batches(self) -> None:
        landed = self._tables.landed
        new_ids = set(landed.batch_ids()) - self._known_batches
        if not new_ids:
            return
        usable = filter_scorable(
            landed.read_with_batch_ids().filter(col("batch_id").isin(new_ids)),
            self._features,
        )
        for day, batch_id in (
            usable.select(to_date("arrived_at"), "batch_id").distinct().collect()
        ):
            self._batches_of[day].add(batch_id)
        self._known_batches |= new_ids

    def _landed(self, first: date, last: date) -> DataFrame:
        """Return usable readings that arrived in the inclusive date range, scanning only the relevant batches."""
        batch_ids = {
            batch_id
            for day, ids in self._batches_of.items()
            if first <= day <= last
            for batch_id in ids
        }
        readings = self._tables.landed.read_batches(sorted(batch_ids))
        return filter_scorable(
            readings.filter(_arrived_between(first, last)), self._features
        )

    def _worked_out(
        self, day: date, previous: _LogEntry, stale_entry: _LogEntry | None
    ) -> _LogEntry:
        """Write the anomalies for ``day``, publish a model if needed, and return the log entry."""
        model = self._registry.load(self._model_name, previous.next_version)
        scored = score(self._landed(day, day), model, self._features, self._rule)
        stored = self.anomalies.read(lambda df: df.filter(_arrived_between(day, day)))
        changes = compute_changeset(
            stored, self._tables.anomaly_rows(scored, model), _ANOMALY_KEY
        )
        self.anomalies.write(changes, self.anomalies.next_batch_id())
        entry = self._judged(model, self._summary(scored, model, previous, day))
        if stale_entry and stale_entry.n_retrained and not entry.n_retrained:
            # The earlier retraining no longer applies, so roll back the registry's current model.
            self._registry.publish(model)
        return entry

    def _summary(
        self, scored: DataFrame, model: Model, previous: _LogEntry, day: date
    ) -> _LogEntry:
        expected = applied_threshold(model, Rule(scope="assigned"))
        first, last, n_anomalies, sums = scored.agg(
            F.min("arrived_at"),
            F.max("arrived_at"),
            count_if("is_anomaly"),
            struct(count("*"), F.sum("distance"), F.sum(expected)),
        ).first()
        stats = _DriftStats(*sums)
        version = previous.next_version
        return _LogEntry(
            batch_no=max(self._batches_of[day]),
            arrival_date=day,
            first_arrival=first,
            last_arrival=last,
            model_version=version,
            n_scored=stats.n_readings,
            n_anomalies=n_anomalies,
            next_version=version,
            pending=stats.plus(previous.pending),
        )

    def _judged(self, model: Model, entry: _LogEntry) -> _LogEntry:
        """Apply the drift policy, retraining if needed, and return the entry with the result and next model version."""
        if entry.pending.n_readings < max(self._policy.min_readings, 1):
            return entry
        entry = entry._replace(
            drift_ratio=entry.pending.drift_ratio, pending=_DriftStats()
        )
        if entry.drift_ratio <= self._policy.max_ratio:
            return entry
        try:
            retrained, n_retrained = self._retrained(model, entry)
        except ModelError as error:
            _log.warning(
                "retraining failed, so version %d goes on scoring: %s",
                entry.model_version,
                error,
            )
            return entry
        return entry._replace(
            n_retrained=n_retrained, next_version=self._registry.publish(retrained)
        )

    def _retrained(self, model: Model, entry: _LogEntry) -> tuple[Model, int]:
        points = training_points(
            self._recent_readings(entry), self._features, model.scaling
        )
        (fitted,) = refine_until_converged(points, [model.centers])
        centers = list(model.centers)
        thresholds = dict(model.thresholds)
        for cluster_no, center, n_points, threshold in fitted.clusters:
            if (
                n_points >= max(self._policy.min_cluster_readings, 1)
                and threshold > NOISE_FLOOR
            ):
                centers[cluster_no], thresholds[cluster_no] = center, threshold
        if not thresholds.get(0):
            raise ModelError(
                "cluster 0 would have no threshold, which would flag every reading"
            )
        return Model(model.name, centers, thresholds, model.scaling), fitted.n_points

    def _recent_readings(self, entry: _LogEntry) -> DataFrame:
        earliest = entry.last_arrival - self._policy.lookback
        since = timestamp(earliest)
        until = timestamp(entry.last_arrival)
        streamed = self._landed(earliest.date(), entry.arrival_date)
        streamed = streamed.filter(col("arrived_at").between(since, until)).select(
            *self._features
        )
        return (
            self._history.filter(col("read_at").between(since, until))
            .select(*self._features)
            .unionByName(streamed)
        )

    def _as_table(self, entries: Sequence[_LogEntry]) -> DataFrame:
        return create_small_dataframe(self._spark, entries, _DRIFT_LOG_SCHEMA).coalesce(
            1
        )


def _arrived_between(first: date, last: date) -> Column:
    return to_date("arrived_at").between(date_literal(first), date_literal(last))
