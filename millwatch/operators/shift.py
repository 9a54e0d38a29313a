"""Per-feature distribution shift between two sets of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    posexplode,
    spark_partition_id,
    try_divide,
    when,
)

from millwatch.runtime import (
    checkpoint_to_shared_folder,
    union_with_label,
    create_small_dataframe,
)

_SIDES = ("training", "live")


def compute_distribution_shift(
    training: DataFrame, live: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's counts and means per side, live count outside the training range, and KS statistic.

    The statistic is exact. Values are counted map-side, the distinct values are range-partitioned, and each
    partition's cumulative counts are offset by the totals of earlier partitions. Only these totals, one row per
    partition and feature, are broadcast. ``n_outside`` and ``ks_statistic`` are null if either side is empty.
    """
    sides = {
        side: readings.select(*features)
        for side, readings in zip(_SIDES, (training, live))
    }
    values = union_with_label(sides, "side").select(
        "side", posexplode(array(*features)).alias("axis", "value")
    )
    counts = values.groupBy("axis", "value").agg(
        *(count_if(col("side") == side).alias(side) for side in _SIDES)
    )
    counts = checkpoint_to_shared_folder(
        counts.repartitionByRange("axis", "value").withColumn(
            "range_no", spark_partition_id()
        )
    )

    feature_window = Window.partitionBy("axis")
    range_totals = counts.groupBy("axis", "range_no").agg(
        *(F.sum(side).alias(side) for side in _SIDES)
    )
    range_totals = range_totals.select(
        "axis",
        "range_no",
        *(
            (F.sum(side).over(feature_window.orderBy("range_no")) - col(side)).alias(
                f"{side}_before"
            )
            for side in _SIDES
        ),
        *(F.sum(side).over(feature_window).alias(f"{side}_total") for side in _SIDES),
    )
    range_window = Window.partitionBy("axis", "range_no").orderBy("value")
    cumulative_counts = counts.join(
        broadcast(range_totals), ["axis", "range_no"]
    ).withColumns(
        {
            f"{side}_up_to": col(f"{side}_before") + F.sum(side).over(range_window)
            for side in _SIDES
        }
    )

    def empirical_cdf(side: str) -> Column:
        return try_divide(f"{side}_up_to", f"{side}_total")

    is_out_of_range = expr(
        "training_up_to = 0 OR training_up_to - training = training_total"
    )
    has_both_sides = (F.sum("training") > 0) & (F.sum("live") > 0)
    shift_metrics = cumulative_counts.groupBy("axis").agg(
        *(F.sum(side).alias(f"n_{side}") for side in _SIDES),
        *(
            try_divide(F.sum(col("value") * col(side)), F.sum(side)).alias(
                f"{side}_mean"
            )
            for side in _SIDES
        ),
        when(
            has_both_sides, F.sum(when(is_out_of_range, col("live")).otherwise(0))
        ).alias("n_outside"),
        F.max(F.abs(empirical_cdf("training") - empirical_cdf("live"))).alias(
            "ks_statistic"
        ),
    )
    feature_names = create_small_dataframe(
        training.sparkSession, enumerate(features), "axis int, feature string"
    )
    return (
        feature_names.join(shift_metrics, "axis", "left")
        .drop("axis")
        .fillna({f"n_{side}": 0 for side in _SIDES})
    )
