"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from millwatch.runtime import new_run_folder
from millwatch.sources.folders import Folder, read_folders

# Sampling 100 keys per range balances range sizes to within about 10%. The sample is sorted in a single task.
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 2_000_000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared directory and read it back.

    Like a checkpoint, this truncates lineage and survives executor loss. It also enables column pruning
    in later scans and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_run_folder(spark, name))
    df.write.parquet(folder.path)
    return read_folders(spark, [folder], df.schema)


def broadcast_with_classes(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` along with its class definitions, which are not installed on executors."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Build a non-null key that sorts by ``doc_id``, nulls last.

    Rows share a key only if both ID and text match, so it also distinguishes documents with null or
    duplicate IDs.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def range_partition_id(df: DataFrame, key: Column, n_ranges: int) -> Column:
    """Split the keys of ``df`` into roughly equal ranges and return each key's zero-based range ID.

    Unlike with ``repartitionByRange``, the ID is a function of the key and is known before the
    shuffle. The sample used to choose the boundaries affects only how balanced the ranges are.
    """
    keys_df = df.select(key.alias("key"))
    n_samples = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample_df = keys_df.sample(min(n_samples / max(df.count(), 1), 1.0), seed=0)
    sorted_df = sample_df.agg(sort_array(collect_list("key")).alias("keys"))
    step = ceil(size("keys") / n_ranges)
    boundaries_json = sorted_df.select(
        to_json(F.filter("keys", lambda _, i: (i > 0) & (i % step == 0)))
    ).first()[0]
    boundaries = from_json(
        lit(boundaries_json), ArrayType(keys_df.schema["key"].dataType)
    )

    def bisect_step(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(boundaries, index + stride) <= key, index + stride
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(n_ranges.bit_length()))]),
        lit(0),
        bisect_step,
    )
