"""Per-cluster distance thresholds: means, clipped means and percentiles.

The input is readings with a ``cluster_no`` and a ``distance``. Cluster sizes can be heavily skewed,
so no cluster is sorted or collected in full; only a few aggregates per cluster reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    percentile_approx,
    to_date,
    when,
)

from millwatch.functions.records import explode_records, make_struct
from millwatch.model import DEFAULT_RULE
from millwatch.operators.scoring import lookup_by_cluster
from millwatch.runtime import cached, create_small_dataframe

THRESHOLD_SCHEMA = "cluster_no int, n_points bigint, threshold double"

_BINS_PER_DOUBLING = 1024
_BINS_PER_RANGE = 4096
_SEARCH_SCHEMA = "cluster_no int, percent int, n_points bigint, place bigint, low double, high double"


def mean_distances(assigned: DataFrame) -> DataFrame:
    """Return ``n_points`` and ``threshold`` (the mean distance) for each non-empty cluster."""
    return assigned.groupBy("cluster_no").agg(
        count("*").alias("n_points"), avg("distance").alias("threshold")
    )


def clipped_mean_distances(
    assigned: DataFrame, multiplier: float = DEFAULT_RULE.multiplier
) -> DataFrame:
    """Compute mean distances, iteratively dropping values above ``multiplier`` times the mean until convergence.

    The retained readings are always those at or below a cutoff, so one cutoff per cluster is the only
    state needed. ``n_rounds`` counts the iterations that dropped readings from the cluster.
    """
    if multiplier <= 1:
        raise ValueError("clipping needs a multiplier above 1")
    with cached(assigned.select("cluster_no", "distance")) as distances:
        raw_stats = {row.cluster_no: row for row in mean_distances(distances).collect()}
        clipped_stats, n_rounds = dict(raw_stats), dict.fromkeys(raw_stats, 0)
        active_clusters = set(raw_stats)
        while active_clusters:
            limits = [
                (
                    multiplier * clipped_stats[cluster].threshold
                    if cluster in active_clusters
                    else None
                )
                for cluster in range(max(raw_stats) + 1)
            ]
            round_stats = mean_distances(
                distances.filter(col("distance") <= lookup_by_cluster(limits))
            ).collect()
            changed_stats = {
                row.cluster_no: row
                for row in round_stats
                if row.n_points < clipped_stats[row.cluster_no].n_points
            }
            clipped_stats |= changed_stats
            n_rounds |= {cluster: n_rounds[cluster] + 1 for cluster in changed_stats}
            active_clusters = set(changed_stats)
    return create_small_dataframe(
        assigned.sparkSession,
        [
            (
                *raw_stats[cluster],
                clipped_stats[cluster].n_points,
                clipped_stats[cluster].threshold,
                n_rounds[cluster],
            )
            for cluster in sorted(raw_stats)
        ],
        "cluster_no int, n_points bigint, raw_threshold double, n_kept bigint, threshold double, n_rounds int",
    )


def exact_percentiles(assigned: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return each cluster's ``n_points`` and, for each percent P, ``pP_distance`` at rank ceil(P * n / 100).

    A histogram locates the bin containing each target rank, and later passes refine that bin until it
    holds one distinct value. The initial bins are logarithmic so that outliers do not widen them.
    """
    resolved = []
    with cached(assigned.select("cluster_no", "distance")) as distances:
        searches = _select_target_bins(_build_initial_bins(distances, percents))
        while searches:
            resolved += [search for search in searches if search.low == search.high]
            pending = [search for search in searches if search.low < search.high]
            searches = (
                _select_target_bins(_refine_bins(distances, pending)) if pending else []
            )
    percentiles = {
        (search.cluster_no, search.percent): search.low for search in resolved
    }
    cluster_sizes = {search.cluster_no: search.n_points for search in resolved}
    return create_small_dataframe(
        assigned.sparkSession,
        [
            (
                cluster,
                cluster_sizes[cluster],
                *(percentiles[cluster, percent] for percent in percents),
            )
            for cluster in sorted(cluster_sizes)
        ],
        "cluster_no int, n_points bigint, "
        + ", ".join(f"p{percent}_distance double" for percent in percents),
    )


def daily_quantile_estimates(
    assigned: DataFrame, per_milles: Sequence[int], accuracy: int = 5_000
) -> DataFrame:
    """Estimate distance quantiles per date and cluster, with a relative rank error of about ``1 / accuracy``."""
    estimates = percentile_approx(
        "distance", [per_mille / 1000 for per_mille in per_milles], accuracy
    )
    quantiles = (
        make_struct(
            per_mille=per_mille,
            n_points=col("n_points"),
            quantile_distance=col("estimates")[index],
        )
        for index, per_mille in enumerate(per_milles)
    )
    return (
        assigned.filter("read_at IS NOT NULL")
        .groupBy(to_date("read_at").alias("read_date"), "cluster_no")
        .agg(count("*").alias("n_points"), estimates.alias("estimates"))
        .select("read_date", "cluster_no", explode_records(quantiles))
    )


def _build_initial_bins(distances: DataFrame, percents: Sequence[int]) -> DataFrame:
    return (
        _histogram(distances, ["cluster_no"], log2("distance") * _BINS_PER_DOUBLING)
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn(
            "n_points", F.sum("n").over(Window.partitionBy("cluster_no", "percent"))
        )
        .withColumn("place", expr("greatest((percent * n_points + 99) DIV 100, 1)"))
    )


def _refine_bins(distances: DataFrame, searches: Sequence[Row]) -> DataFrame:
    """Split each search's range into finer bins. There is at most one search per cluster and percent."""
    distance = col("distance")
    low = col("low")
    high = col("high")
    search_ranges = broadcast(
        create_small_dataframe(distances.sparkSession, searches, _SEARCH_SCHEMA)
    )
    distances_in_range = distances.join(search_ranges, "cluster_no").filter(
        distance.between(low, high)
    )
    group_keys = ["cluster_no", "percent", "n_points", "place"]
    return _histogram(
        distances_in_range,
        group_keys,
        (distance - low) / (high - low) * _BINS_PER_RANGE,
    )


def _histogram(
    distances: DataFrame, group_keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    return distances.groupBy(*group_keys, floor(bin_expr).alias("bin")).agg(
        count("*").alias("n"),
        F.min("distance").alias("low"),
        F.max("distance").alias("high"),
    )


def _select_target_bins(bins: DataFrame) -> list[Row]:
    """Return the bin containing each search's target rank, with ``place`` set to the rank within that bin."""
    n, rank, low, high = map(col, ("n", "place", "low", "high"))
    n_below = (
        F.sum(n).over(Window.partitionBy("cluster_no", "percent").orderBy(low)) - n
    )
    return (
        bins.withColumn("place", rank - n_below)
        .filter(rank.between(1, n))
        .select(
            "cluster_no",
            "percent",
            "n_points",
            "place",
            when(rank == n, high).otherwise(low).alias("low"),
            when(rank == 1, low).otherwise(high).alias("high"),
        )
        .collect()
    )
