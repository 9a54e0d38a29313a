"""Time series analysis of each machine's readings, ordered by ``read_at``, then ``reading_id``.

Rows with a null machine or timestamp cannot be ordered and are skipped. Replayed rows are deduplicated.
Functions that take scored readings also accept the ``unscored`` readings, which are sampled to plan partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    window,
)

from millwatch.functions.clock import format_duration, interval, interval_to_units
from millwatch.functions.numbers import is_finite
from millwatch.functions.records import explode_records, make_struct
from millwatch.model import DEFAULT_RULE
from millwatch.operators.timeline import Timeline

_KEY_COLUMNS = ("machine_id", "read_at", "reading_id")


def filter_with_machine_and_time(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null ``machine_id`` and ``read_at``."""
    return readings.filter("machine_id IS NOT NULL AND read_at IS NOT NULL")


def find_anomaly_episodes(
    scored: DataFrame, unscored: DataFrame | None = None
) -> DataFrame:
    """Return one row per run of consecutive anomalies; ``recovered_at`` is the time of the next reading."""
    timeline = _build_timeline(scored, ["distance", "is_anomaly"], 1, unscored)
    is_anomaly = col("is_anomaly")
    read_at = col("read_at")
    episode_rows = (
        timeline.look_back(
            {"follows_anomaly": lag(is_anomaly, default=False).over(timeline.window)}
        )
        .filter("is_anomaly OR follows_anomaly")
        .withColumn(
            "first_reading_id", when(~col("follows_anomaly"), col("reading_id"))
        )
    )
    return (
        timeline.fill_forward(episode_rows, ["first_reading_id"])
        .groupBy("machine_id", "first_reading_id")
        .agg(
            F.min(read_at).alias("started_at"),
            F.max(when(is_anomaly, read_at)).alias("ended_at"),
            count_if(is_anomaly).alias("n_readings"),
            F.max(when(is_anomaly, col("distance"))).alias("peak_distance"),
            F.max(when(~is_anomaly, read_at)).alias("recovered_at"),
        )
    )


def count_cluster_transitions(
    assigned: DataFrame, unscored: DataFrame | None = None
) -> DataFrame:
    """Count transitions between consecutive readings, and the machines involved, for each pair of clusters."""
    timeline = _build_timeline(
        assigned, [col("cluster_no").alias("to_cluster")], 1, unscored
    )
    n_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_cluster"))
    return (
        timeline.look_back({"from_cluster": lag("to_cluster").over(timeline.window)})
        .filter("from_cluster IS NOT NULL")
        .groupBy("from_cluster", "to_cluster")
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("machine_id").alias("n_machines"),
        )
        .withColumn("from_share", col("n_transitions") / n_outgoing)
    )


def find_rolling_baseline_anomalies(
    assigned: DataFrame,
    window_size: int = 20,
    multiplier: float = DEFAULT_RULE.multiplier,
    unscored: DataFrame | None = None,
) -> DataFrame:
    """Return readings above ``multiplier`` times ``baseline``, the mean distance of the prior ``window_size`` rows."""
    timeline = _build_timeline(assigned, ["distance"], window_size, unscored)
    baseline = avg("distance").over(timeline.window.rowsBetween(-window_size, -1))
    return (
        timeline.look_back(
            {"baseline": baseline, "place": row_number().over(timeline.window)}
        )
        .filter(
            (col("place") > window_size)
            & (col("distance") > multiplier * col("baseline"))
        )
        .select("reading_id", "machine_id", "read_at", "distance", "baseline")
    )


def find_stuck_runs(
    readings: DataFrame, features: Sequence[str], min_length: int = 5
) -> DataFrame:
    """Return one row per run of at least ``min_length`` readings in which a feature has a constant finite value.

    Zero is excluded because it is a valid value for an idle machine.
    """
    if min_length < 2:
        raise ValueError("a run needs at least two readings")

    # A run is an initial reading plus its repeats. The first repeat stores the initial reading's id and time.
    def get_repeated_value(name: str) -> Column:
        value = col(name)
        return when(
            (value == col(f"{name}_1_back")) & (value != 0) & is_finite(value), value
        )

    def get_run_start(name: str) -> Column:
        is_first_repeat = isnotnull(name) & ~equal_null(name, f"{name}_2_back")
        start = make_struct(
            first_reading_id=col("reading_id_1_back"), started_at=col("read_at_1_back")
        )
        return when(is_first_repeat, start)

    timeline = Timeline(
        filter_with_machine_and_time(readings).select(*_KEY_COLUMNS, *features),
        lookback=2,
    )
    lags = [(name, 1) for name in ("reading_id", "read_at", *features)] + [
        (name, 2) for name in features
    ]
    run_starts = {f"{name}_start": get_run_start(name) for name in features}
    repeats = (
        timeline.look_back(
            {
                f"{name}_{offset}_back": lag(name, offset).over(timeline.window)
                for name, offset in lags
            }
        )
        .withColumns({name: get_repeated_value(name) for name in features})
        .dropna(how="all", subset=list(features))
        .withColumns(run_starts)
        .select(*_KEY_COLUMNS, "slice_no", *features, *run_starts)
    )
    feature_structs = (
        make_struct(feature=name, start=col(f"{name}_start"), stuck_value=col(name))
        for name in features
    )
    return (
        timeline.fill_forward(repeats, list(run_starts))
        .select("machine_id", "read_at", explode_records(feature_structs))
        .filter("stuck_value IS NOT NULL")
        .groupBy(
            "machine_id",
            "feature",
            "start.first_reading_id",
            "stuck_value",
            "start.started_at",
        )
        .agg(F.max("read_at").alias("ended_at"), (count("*") + 1).alias("n_readings"))
        .filter(col("n_readings") >= min_length)
    )


def find_reporting_gaps(
    readings: DataFrame, gap_threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each machine's gaps longer than ``gap_threshold``; ``resumed_at`` is null if a gap is still open.

    Such a gap cannot fit inside a tumbling window of length ``gap_threshold``, so only the first and
    last timestamps of each window are shuffled and sorted.
    """
    timestamps = filter_with_machine_and_time(readings).select("machine_id", "read_at")
    max_read_at = timestamps.agg(F.max("read_at")).scalar()
    gap = coalesce("resumed_at", max_read_at) - col("silent_from")
    return (
        timestamps.groupBy(
            "machine_id", window("read_at", format_duration(gap_threshold))
        )
        .agg(F.min("read_at").alias("first_at"), F.max("read_at").alias("silent_from"))
        .withColumn(
            "resumed_at",
            lead("first_at").over(Window.partitionBy("machine_id").orderBy("first_at")),
        )
        .filter(gap > interval(gap_threshold))
        .select(
            "machine_id",
            "silent_from",
            "resumed_at",
            interval_to_units(gap, timedelta(seconds=1)).alias("gap_seconds"),
        )
    )


def with_latest_context(
    events: DataFrame, context: DataFrame, max_age: timedelta
) -> DataFrame:
    """Add ``context``: the machine's latest ``context`` row at or up to ``max_age`` before the event, or null.

    This as-of join unions both sides into one timeline, so each event matches at most one row.
    Ties on timestamp are broken by the highest ``reading_id``.
    """
    context_rows = filter_with_machine_and_time(context).select(
        *_KEY_COLUMNS, lit(False).alias("is_event"), struct("*").alias("context")
    )
    combined = events.withColumn("is_event", lit(True)).unionByName(
        context_rows, allowMissingColumns=True
    )
    timeline = Timeline(combined, order=("read_at", "is_event", "reading_id"))
    is_fresh = col("read_at") - col("context.read_at") <= interval(max_age)
    matched = timeline.fill_forward(
        timeline.look_back({}), ["context"], keep=col("is_event")
    )
    return matched.select(
        *events.columns, when(is_fresh, col("context")).alias("context")
    )


def _build_timeline(
    scored: DataFrame,
    columns: list[Column | str],
    lookback: int,
    unscored: DataFrame | None,
) -> Timeline:
    sample_source = filter_with_machine_and_time(
        scored if unscored is None else unscored
    )
    return Timeline(
        filter_with_machine_and_time(scored).select(*_KEY_COLUMNS, *columns),
        lookback=lookback,
        sample_from=sample_source,
    )
