"""A combined index of web archives, sorted by URL key and timestamp to give each page's capture history.

Each read task sorts its own captures into a run. The runs are range-partitioned on shared boundaries, and
the segments in each range are merged with a loser tree, which avoids a global sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from millwatch.llm import loser_tree
from millwatch.llm.blocks import find_run_offsets
from millwatch.llm.frames import range_partition_id, materialize

# Each task holds one range in memory, at about 1 KB per capture.
CAPTURES_PER_RANGE = 100_000

# Archive and offset make the sort key unique, so the captures of a hot URL can span several ranges.
_SORT_COLUMNS = ["url_key", "timestamp", "archive", "offset"]

_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: Column | str) -> Column:
    """A URL in the sort-friendly form of web archives, like ``org,example)/path?a=1&b=2``.

    It is in lower case, with the host reversed and the parameters sorted, and without scheme, user,
    ``www``, default port, closing slash and fragment. Null counts as empty.
    """
    lowercase_url = lower(coalesce(url, lit("")))
    authority, path, query = (
        regexp_extract(lowercase_url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = array_join(
        reverse(split(regexp_replace(authority, r"\.?(:\d*)?$", ""), r"\.")), ","
    )
    port = regexp_extract(authority, r":(?!80$|443$)\d+$", 0)
    parameters = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
    location = concat(host, port, lit(")/"), btrim(path, lit("/")))
    return concat_ws("?", location, nullif(parameters, lit("")))


def build_capture_index(
    captures_df: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Add ``url_key``, ``timestamp`` and ``capture_no`` to the output of :func:`~millwatch.llm.warc.read_captures`.

    ``timestamp`` is the 14-digit capture time, or empty if that is null. ``capture_no`` is a zero-based row number
    ordered by URL key, timestamp, archive and offset. Partitions and the rows within them follow the same
    order. Existing columns with any of these three names are replaced.
    """
    timestamp = left(
        regexp_replace(coalesce("captured_at", lit("")), r"\D", ""), lit(14)
    )
    keyed_df = captures_df.drop("capture_no").withColumns(
        {"url_key": url_key("url"), "timestamp": timestamp}
    )
    non_key_fields = struct("*").dropFields(*_SORT_COLUMNS)
    runs_df = keyed_df.sortWithinPartitions(*_SORT_COLUMNS).select(
        struct(*_SORT_COLUMNS).alias("key"),
        non_key_fields.alias("rest"),
        spark_partition_id().alias("run"),
        monotonically_increasing_id().alias("position"),
    )
    runs_df = materialize(runs_df, "capture-runs")

    sc = captures_df.sparkSession.sparkContext
    n_ranges = max(runs_df.count() // captures_per_range + 1, sc.defaultParallelism)
    ranged_df = runs_df.withColumn(
        "range", range_partition_id(runs_df, col("key"), n_ranges)
    )
    range_sizes = dict(ranged_df.groupBy("range").count().collect())
    range_offsets = list(
        accumulate(
            (range_sizes.get(range_id, 0) for range_id in range(n_ranges)), initial=0
        )
    )

    def merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(filter(len, batches)):
            batch = pa.concat_batches(batches)
            row_numbers = range_offsets[batch["range"][0].as_py()] + np.arange(
                len(batch)
            )
            yield batch.select(["key", "rest"]).take(
                _merge_run_indices(batch)
            ).append_column("capture_no", row_numbers)

    schema = StructType(
        [
            runs_df.schema["key"],
            runs_df.schema["rest"],
            StructField("capture_no", LongType()),
        ]
    )
    merged_df = (
        ranged_df.repartitionById(n_ranges, "range")
        .sortWithinPartitions("position")
        .mapInArrow(merge_range, schema)
    )
    return merged_df.select("capture_no", "key.*", "rest.*")


def summarize_capture_histories(index_df: DataFrame) -> DataFrame:
    """Return the first capture number, capture count, version count and time range for each URL key."""
    return index_df.groupBy("url_key").agg(
        F.min("capture_no").alias("first_capture_no"),
        count("*").alias("n_captures"),
        count_distinct("payload_digest").alias("n_versions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def _merge_run_indices(batch: pa.RecordBatch) -> list[int]:
    """Merge the concatenated sorted runs in ``batch`` and return the row indices in key order."""
    keys = list(
        zip(*(field.to_pylist() for field in batch["key"].flatten()), range(len(batch)))
    )
    runs = [
        keys[start:stop]
        for start, stop in pairwise(find_run_offsets(batch["run"].to_numpy()))
    ]
    return [key[-1] for key in loser_tree.merge_sorted_runs(runs)]
