"""Skew-aware join of rows to per-group values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, zeroifnull

from millwatch.runtime import checkpoint_to_shared_folder, n_work_shares


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, join_keys: Sequence[str], size_column: str
) -> DataFrame:
    """Inner join ``df`` with ``groups``, which has one row per key and that key's row count in ``size_column``.

    There may be too many groups to broadcast, and a plain shuffle join would send a skewed key to one task.
    Groups with more than 1/N of the rows therefore use a broadcast join, and the rest use a shuffle join.
    Fewer than N groups can be that large, which bounds the broadcast size. If there are fewer than
    N groups in total, all are broadcast, and ``df`` is scanned once instead of twice.
    """
    groups = checkpoint_to_shared_folder(groups)
    join_keys = list(join_keys)
    parallelism = n_work_shares(df.sparkSession)
    n_groups, n_rows = groups.agg(count("*"), zeroifnull(F.sum(size_column))).first()
    if n_groups < parallelism:
        return df.join(broadcast(groups), join_keys)
    skewed_groups = broadcast(groups.filter(col(size_column) > n_rows / parallelism))
    return df.join(skewed_groups, join_keys).unionByName(
        df.join(skewed_groups, join_keys, "anti").join(groups, join_keys)
    )
