"""Skew-aware joins against lookup tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, zeroifnull

from millwatch.llm.frames import materialize
from millwatch.runtime import n_work_shares

MAX_BROADCAST_BYTES_SETTING = "spark.millwatch.maxLookupBytes"
_MAX_BROADCAST_BYTES = 32 << 20

# A key with two partitions' worth of rows is almost certain to exceed this count in the sample.
_SAMPLES_PER_PARTITION = 100


def lookup_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Perform a null-safe left join of ``df`` with ``lookup_df``, which should have few rows per ``join_key``.

    The lookup table is broadcast if its measured size is within the threshold. Otherwise only hot keys
    (those with more than one partition's worth of rows) are broadcast, and the remaining rows use a
    shuffle join. The number of hot keys is bounded by the number of partitions.
    Either input may be scanned more than once, so both should be read directly from materialized tables.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_SETTING, str(_MAX_BROADCAST_BYTES))
    )
    lookup_df = lookup_df.withColumnRenamed(join_key, "table_key")
    join_condition = col(join_key).eqNullSafe(col("table_key"))
    if _estimate_size_bytes(lookup_df) <= broadcast_threshold:
        return df.join(broadcast(lookup_df), join_condition, "left").drop("table_key")
    hot_keys = materialize(_find_hot_keys(df, join_key), "hot-keys")
    hot_lookup_df = hot_keys.join(
        lookup_df.join(broadcast(hot_keys), join_condition, "semi"),
        join_condition,
        "left",
    ).drop("table_key")
    hot_lookup_df = broadcast(
        materialize(
            hot_lookup_df.withColumnRenamed(join_key, "table_key"), "hot-entries"
        )
    )
    shuffle_joined_df = df.join(hot_lookup_df, join_condition, "anti").join(
        lookup_df, join_condition, "left"
    )
    return (
        df.join(hot_lookup_df, join_condition)
        .unionByName(shuffle_joined_df)
        .drop("table_key")
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of numeric and string data: 8 bytes per row and per field, plus string lengths."""
    byte_lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return df.agg(
        zeroifnull(F.sum(sum(byte_lengths, lit(8 * (len(df.columns) + 1)))))
    ).first()[0]


def _find_hot_keys(df: DataFrame, join_key: str) -> DataFrame:
    """Sample ``df`` to find keys with more than one partition's worth of rows.

    Sampling affects only the join strategy, not the join result.
    """
    sample_size = _SAMPLES_PER_PARTITION * n_work_shares(df.sparkSession)
    sample_df = df.select(join_key).sample(
        min(sample_size / max(df.count(), 1), 1.0), seed=0
    )
    return (
        sample_df.groupBy(join_key)
        .count()
        .filter(col("count") > _SAMPLES_PER_PARTITION)
        .select(join_key)
    )
