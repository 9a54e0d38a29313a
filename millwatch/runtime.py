"""Spark session utilities: scratch directories, caching and bounded transfers to and from the driver."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Use several work shares per task to smooth out imbalance from hash partitioning.
_SHARES_PER_TASK = 4


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millwatch-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path in the shared directory for one run of ``job_name``."""
    folder = f"{get_shared_folder(spark)}/millwatch/{job_name}-{uuid.uuid4().hex}"
    _log.info("writing to %s", folder)
    return folder


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory and on disk for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def has_too_few_splits(scan_df: DataFrame, splits_per_core: int = 1) -> bool:
    """Return whether a file scan has too few splits to saturate the cluster (only true of small scans)."""
    return (
        scan_df.rdd.getNumPartitions()
        < splits_per_core * scan_df.sparkSession.sparkContext.defaultParallelism
    )


def spread(scan_df: DataFrame, splits_per_core: int = 1) -> DataFrame:
    """Repartition a small scan across all cores before CPU-heavy work. Large scans are not shuffled."""
    if has_too_few_splits(scan_df, splits_per_core):
        return scan_df.repartition(scan_df.sparkSession.sparkContext.defaultParallelism)
    return scan_df


def n_work_shares(spark: SparkSession) -> int:
    """Return the number of equal shares a shuffle is divided into for skew detection.

    A key with more than one share of the rows would cause a straggler task and needs splitting.
    """
    return _SHARES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def union_with_label(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union ``tables``, prepending a ``label_column`` that holds each row's source table name."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label_column), "*") for name, df in tables.items()),
    )


def collect_at_most(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising ``ValueError`` if there are more than ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(f"more than {max_rows:,} {description}")
    return collected


def hash_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing their unique ``key``, ordered by hash bucket.

    Rows are filtered first because a limit alone would make every task send ``max_rows`` rows to a single task.
    """
    bucket = pmod(xxhash64(key), lit(max(rows.count(), 1)))
    return rows.where(bucket < 2 * max_rows + 64).orderBy(bucket, key).limit(max_rows)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small (model-sized) DataFrame from ``rows``, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
