"""Compute the changeset between a table's current and desired contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, equal_null, isnull, struct


def compute_changeset(
    current: DataFrame, desired: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert or delete so that ``current`` matches ``desired``, omitting unchanged rows.

    Both inputs must have one row per key. Rows to delete keep their current values and are marked ``is_deleted``.
    """
    values = struct(*(name for name in current.columns if name not in key_cols))
    return (
        current.select(*key_cols, values.alias("old"))
        .join(desired.select(*key_cols, values.alias("new")), list(key_cols), "full")
        .filter(~equal_null("old", "new"))
        .withColumn("values", coalesce("new", "old"))
        .select(*key_cols, "values.*", isnull("new").alias("is_deleted"))
    )
