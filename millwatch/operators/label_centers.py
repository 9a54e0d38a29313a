"""Nearest-centre scoring of high-dimensional vectors, with one centre per label and any number of labels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_first,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from millwatch.functions.numbers import NOISE_FLOOR, zero_if_negligible, is_finite
from millwatch.operators import kernels
from millwatch.operators.nearest import nearest_center_per_set
from millwatch.operators.scoring import lookup_by_cluster
from millwatch.operators.skew import join_skewed_groups
from millwatch.runtime import checkpoint_to_shared_folder, create_small_dataframe

# Maximum number of centre coordinates to broadcast to the tasks (8 MB).
MAX_BROADCAST_VALUES = 1 << 20

# Number of vector coordinates a task buffers while streaming centres that exceed the broadcast limit (64 MB).
_BLOCK_VALUES = 1 << 23

_MATCH_SCHEMA = "vec_id bigint, nearest_label int, distance double"


def match_nearest_label_center(
    embeddings: DataFrame, n_dims: int, max_sent_values: int = MAX_BROADCAST_VALUES
) -> DataFrame:
    """Match each finite ``embedding`` of length ``n_dims`` to the nearest per-``label`` mean vector.

    Returns ``vec_id``, ``nearest_label`` (the lowest on ties), ``distance`` and ``mean_distance``, the
    mean over all rows with that nearest label. The result is empty if there are no labels. Small centre
    sets are broadcast, which avoids shuffling the vectors. Larger sets are replicated to each block of
    vectors, and the vectors are shuffled once.
    """
    vectors = embeddings.filter(
        (array_size("embedding") == n_dims) & forall("embedding", is_finite)
    )
    point = col("embedding").cast("array<double>").alias("point")
    vectors = vectors.select(
        col("vec_id").cast("bigint"), col("label").cast("int"), point
    )
    centers = checkpoint_to_shared_folder(_compute_label_centers(vectors))
    can_broadcast = centers.count() * n_dims <= max_sent_values
    matches = (
        _match_map_side(vectors, centers)
        if can_broadcast
        else _match_in_blocks(vectors, centers, n_dims)
    )
    nearest = checkpoint_to_shared_folder(matches)
    label_stats = nearest.groupBy("nearest_label").agg(
        avg("distance").alias("mean_distance"), count("*").alias("n_rows")
    )
    if can_broadcast:
        with_stats = nearest.join(broadcast(label_stats), "nearest_label")
    else:
        with_stats = join_skewed_groups(
            nearest, label_stats, ["nearest_label"], "n_rows"
        )
    return with_stats.select(*nearest.columns, "mean_distance")


def _compute_label_centers(vectors: DataFrame) -> DataFrame:
    return (
        vectors.filter("label IS NOT NULL")
        .select("label", posexplode("point").alias("axis", "value"))
        .groupBy("label", "axis")
        .agg(avg("value").alias("mean"))
        .groupBy("label")
        .agg(sort_array(collect_list(struct("axis", "mean")))["mean"].alias("point"))
    )


def _match_map_side(vectors: DataFrame, centers: DataFrame) -> DataFrame:
    if not (center_rows := sorted(centers.collect())):
        return create_small_dataframe(vectors.sparkSession, [], _MATCH_SCHEMA)
    labels, points = zip(*center_rows)
    return vectors.select(
        "vec_id", inline(nearest_center_per_set([points], col("point")))
    ).select(
        "vec_id",
        lookup_by_cluster(labels).cast("int").alias("nearest_label"),
        zero_if_negligible(col("distance")).alias("distance"),
    )


def _match_in_blocks(vectors: DataFrame, centers: DataFrame, n_dims: int) -> DataFrame:
    n_blocks = max(
        vectors.count() * n_dims // _BLOCK_VALUES + 1,
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed_vectors = vectors.select(
        "vec_id", "point", pmod(F.hash("vec_id"), lit(n_blocks)).alias("block")
    )
    replicated_centers = centers.repartition(n_blocks).withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    blocks = bucketed_vectors.unionByName(
        replicated_centers, allowMissingColumns=True
    ).repartitionById(n_blocks, "block")
    search_partition = partial(kernels.nearest_in_passing, noise=NOISE_FLOOR)
    return blocks.sortWithinPartitions(asc_nulls_first("label")).mapInArrow(
        search_partition, _MATCH_SCHEMA
    )
