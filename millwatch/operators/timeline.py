"""Per-machine window operations that stay parallel under data skew.

A window partitioned by machine sorts all of a machine's rows in one task. Fixed time buckets do not
solve this, because a stuck clock can put any number of rows into one bucket. :class:`Timeline` instead
splits skewed machines into slices of roughly equal size and keeps results exact across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from millwatch.runtime import cached, checkpoint_to_shared_folder, n_work_shares

# Session config key for the minimum target number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.millwatch.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

_SAMPLES_PER_SLICE = 200
_EXACT_TIMES = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}


class Timeline:
    """A skew-aware window over ``df``, partitioned by ``machine_id`` and sorted by ``order``.

    ``order`` lists numeric or time columns that uniquely identify a row within its machine; duplicates
    are dropped. ``lookback`` is the number of preceding rows that expressions over ``window`` can access.

    Slice boundaries come from a sample of the sort keys, as in range partitioning. They affect only how
    work is distributed, never the results, and there are a few per shuffle task regardless of data size.
    ``sample_from`` has the same keys as ``df`` but is cheaper to scan, such as readings before scoring.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str] = ("read_at", "reading_id"),
        lookback: int = 0,
        sample_from: DataFrame | None = None,
    ) -> None:
        self._rows = df
        self._order = list(order)
        self._sort_keys = ["machine_id", *order]
        self.window = Window.partitionBy("machine_id", "slice_no").orderBy(*order)
        sampled_keys = self._sample_marks(
            df if sample_from is None else sample_from, lookback
        )
        self._cuts = [key for key in sampled_keys if key.is_cut]
        self._has_mass_copies = any(key.is_mass_copy for key in sampled_keys)

    def look_back(self, columns: Mapping[str, Column]) -> DataFrame:
        """Deduplicate rows and add ``slice_no`` and the ``columns`` computed over :attr:`window`, in one shuffle.

        Each slice overlaps the previous one by at least ``lookback`` rows, so the expressions
        give the same results as they would without slicing.
        """
        df = self._rows.distinct() if self._has_mass_copies else self._rows
        sort_key = struct(*self._order)
        return (
            self._with_slices(df)
            .withColumn(
                "_is_copy", lag(sort_key).over(self.window).eqNullSafe(sort_key)
            )
            .filter("NOT _is_copy")
            .withColumns(dict(columns))
            .filter("slice_no = _home_slice")
            .drop("_is_copy", "_home_slice")
        )

    def fill_forward(
        self, sliced: DataFrame, columns: Sequence[str], keep: Column | None = None
    ) -> DataFrame:
        """Forward-fill nulls in ``columns`` with the machine's last non-null value, with no lookback limit.

        ``sliced`` is a projection or filter of the result of :meth:`look_back`. If ``keep`` is given,
        rows that fail that condition still supply fill values but are not returned.
        """
        keep = lit(True) if keep is None else keep
        cumulative_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        filled = sliced.withColumns(
            {
                name: last(name, ignorenulls=True).over(cumulative_window)
                for name in columns
            }
        )
        if not self._cuts:
            return filled.filter(keep)

        is_split_machine = col("machine_id").isin(
            {boundary.machine_id for boundary in self._cuts}
        )
        flagged = filled.withColumn(
            "_ends_slice",
            is_split_machine & lead("slice_no").over(self.window).isNull(),
        )
        checkpointed = checkpoint_to_shared_folder(
            flagged.filter(keep | col("_ends_slice"))
        )
        prior_slices_window = (
            Window.partitionBy("machine_id")
            .orderBy("slice_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        fill_exprs = (
            last(name, ignorenulls=True).over(prior_slices_window).alias(f"_{name}")
            for name in columns
        )
        # Safe to broadcast: one row per slice of a split machine, at most twice the number of boundaries.
        fill_values = checkpointed.filter("_ends_slice").select(
            "machine_id", "slice_no", *fill_exprs
        )
        return (
            checkpointed.filter(keep)
            .join(broadcast(fill_values), ["machine_id", "slice_no"], "left")
            .withColumns({name: coalesce(name, f"_{name}") for name in columns})
            .select(*sliced.columns)
        )

    def _sample_marks(self, df: DataFrame, lookback: int) -> list[Row]:
        """Return the sampled sort keys that start a slice or have enough duplicates to fill one, in a single scan."""
        spark = df.sparkSession
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        # The sample is a subset of the input, so a lag of `lookback` samples spans at least that many rows.
        stride = max(min(_SAMPLES_PER_SLICE, min_slice_rows), 2 * lookback, 2)
        machine_window = Window.partitionBy("machine_id").orderBy(*self._order)
        with cached(
            df.select(*self._sort_keys).sample(
                min(1.0, stride / min_slice_rows), seed=0
            )
        ) as sample:
            n_samples, max_machine_samples = (
                sample.groupBy("machine_id")
                .count()
                .agg(F.sum("count"), F.max("count"))
                .first()
            )
            if not n_samples or max_machine_samples < stride:
                return []
            sampled_keys = (
                sample.sample(
                    min(1.0, stride * n_work_shares(spark) / n_samples), seed=1
                )
                .groupBy(*self._sort_keys)
                .agg((count("*") >= stride).alias("is_mass_copy"))
                .withColumn("start", to_json(struct(*self._sort_keys), _EXACT_TIMES))
                .withColumn("lead_in", lag("start", lookback).over(machine_window))
                .withColumn("place", row_number().over(machine_window))
                .withColumn("is_cut", col("place") % stride == 0)
                .filter("is_cut OR is_mass_copy")
                .drop(*self._order)
                .collect()
            )
        return sorted(
            sampled_keys,
            key=lambda row: (row.machine_id is not None, row.machine_id, row.place),
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_home_slice`` (the number of slice boundaries at or before the row) and ``slice_no``.

        Rows in the overlap with the next slice are duplicated under that slice's number.
        """
        home_slice = col("_home_slice")
        sort_key = struct(*self._sort_keys)
        df = df.withColumn("_home_slice", lit(0))
        if not self._cuts:
            return df.withColumn("slice_no", home_slice)

        # Binary search over the slice boundaries, with one step per bit of the slice number.
        boundaries = self._positions("start")
        for bit in reversed(range(len(self._cuts).bit_length())):
            candidate_slice = home_slice + (1 << bit)
            reaches_boundary = try_element_at(boundaries, candidate_slice) <= sort_key
            df = df.withColumn(
                "_home_slice",
                when(reaches_boundary, candidate_slice).otherwise(home_slice),
            )
        is_in_overlap = get(self._positions("lead_in"), home_slice) <= sort_key
        slices = when(is_in_overlap, array(home_slice, home_slice + 1)).otherwise(
            array(home_slice)
        )
        return df.withColumn("slice_no", explode(slices))

    def _positions(self, field_name: str) -> Column:
        """Return a constant array of the sort keys stored in ``field_name``, one per slice boundary."""
        keys_json = f"[{', '.join(boundary[field_name] for boundary in self._cuts)}]"
        return from_json(
            lit(keys_json),
            ArrayType(self._rows.select(*self._sort_keys).schema),
            _EXACT_TIMES,
        )
