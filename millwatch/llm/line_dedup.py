"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licence notices.

Texts are split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and A-Z
lowercased; keys are compared by their 128-bit hash. Lines with keys shorter than ``min_length`` code
points are never removed, and the first document containing a key keeps all its occurrences.

Both public functions preserve all input rows and columns, rewrite ``text``, and add or replace ``n_lines``
(before deduplication) and ``n_dropped``. A null text stays null and counts as one line. Rows that share a
``doc_id`` count as one document, as do all rows with a null ID, which sort last. Empty input gives empty output.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    inline,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from millwatch.llm.blocks import map_texts
from millwatch.llm.frames import document_key, range_partition_id, materialize
from millwatch.llm.line_index import HASH_COLUMNS, LineIndex
from millwatch.runtime import new_run_folder

MIN_LINE_LENGTH = 10

_MAX_BYTES_PER_CODE_POINT = 4


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch_no: int, min_length: int = MIN_LINE_LENGTH
) -> DataFrame:
    """Add a batch to ``index`` and drop lines seen in earlier batches or under a smaller ``doc_id`` in this batch.

    Reprocessing a batch is idempotent, so this is safe to use in ``foreachBatch``.
    """
    line_hashes = materialize(_explode_line_hashes(docs, min_length), "lines")
    index.add(batch_no, line_hashes.select(*HASH_COLUMNS, "key.doc_id"))
    return _remove_duplicate_lines(docs, line_hashes, index.owners(batch_no))


def dedup_lines(
    docs: DataFrame,
    min_length: int = MIN_LINE_LENGTH,
    n_batches: int = 4,
    index_dir: str | None = None,
) -> DataFrame:
    """Deduplicate lines across a corpus, keeping each line only in the smallest ``doc_id`` that contains it.

    The corpus is loaded into a new index in ``n_batches`` ascending ID ranges, which bounds the merge size
    without affecting the result. Set ``index_dir`` to continue incrementally with :func:`dedup_batch`.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, index_dir or new_run_folder(spark, "line-index"))
    if index.runs():
        raise FileExistsError(f"{index_dir} already holds a line index")
    sort_key = col("key").dropFields("text_hash")
    batch_col = range_partition_id(
        docs.select(document_key().alias("key")), sort_key, n_batches
    )
    line_hashes = materialize(
        _explode_line_hashes(docs, min_length).withColumn("batch_no", batch_col),
        "lines",
    )
    for batch_no in range(n_batches):
        index.add(
            batch_no,
            line_hashes.filter(col("batch_no") == batch_no).select(
                *HASH_COLUMNS, "key.doc_id"
            ),
        )
    return _remove_duplicate_lines(docs, line_hashes, index.owners())


def _explode_line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    return_type = "array<struct<line_no: int, hash_high: bigint, hash_low: bigint>>"
    line_hashes = map_texts(
        partial(_hash_lines, min_length=min_length), "text", return_type
    )
    return docs.select(document_key().alias("key"), "text").select(
        "key", inline(line_hashes)
    )


def _remove_duplicate_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    # Including the document ID in the join key avoids skew from lines that appear in most documents.
    join_condition = [lines[name] == owners[name] for name in HASH_COLUMNS] + [
        lines["key.doc_id"].eqNullSafe(owners["owner"])
    ]
    duplicates_df = (
        lines.join(owners, join_condition, "anti")
        .groupBy("key")
        .agg(collect_set("line_no").alias("dropped"))
    )
    joined_df = docs.select(document_key().alias("key"), struct("*").alias("row")).join(
        duplicates_df, "key", "left"
    )
    joined_df = joined_df.withColumn(
        "lines", split(coalesce("row.text", lit("")), "\n")
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(retained_indices, lambda line_no: col("lines")[line_no]), "\n"
    )
    output_row = (
        col("row")
        .withField(
            "text", when(isnull("dropped"), col("row.text")).otherwise(deduped_text)
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", zeroifnull(array_size("dropped")).cast("long"))
    )
    return joined_df.select(output_row.alias("row")).select("row.*")


def _hash_lines(texts: pa.Array, min_length: int) -> pa.Array:
    skip_decode_bytes = min_length * _MAX_BYTES_PER_CODE_POINT
    offsets, line_numbers, digests = [0], [], []
    for text in texts.to_pylist():
        for line_no, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= skip_decode_bytes
                or len(key.decode(errors="replace")) >= min_length
            ):
                line_numbers.append(line_no)
                digests.append(xxhash.xxh3_128_digest(key))
        offsets.append(len(line_numbers))
    hash_high, hash_low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    line_hashes = pa.StructArray.from_arrays(
        [pa.array(line_numbers, pa.int32()), hash_high, hash_low],
        ["line_no", *HASH_COLUMNS],
    )
    return pa.ListArray.from_arrays(offsets, line_hashes)
