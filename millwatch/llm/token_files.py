"""Read and write a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

A file is a sequence of frames, and documents never span frames. All numbers are little-endian.

    magic "S8B1" | document count: u32 | body bytes: u64 | CRC-32 of the body: u32 | 4 bytes of padding
    body: doc_id: i64 each | token count: u32 each | doc_id null flag: u32 each | Simple-8b token ids
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from millwatch.llm import simple8b
from millwatch.llm.blocks import (
    build_binary_array,
    block_slices,
    lengths_to_offsets,
    encode_utf8,
)
from millwatch.llm.files import (
    TARGET_FILE_BYTES,
    partition_files,
    open_file,
    write_files,
    read_manifest,
)
from millwatch.llm.tokens import broadcast_encoder

_MAGIC = b"S8B1"
_HEADER_FORMAT = "<4sIQI4x"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class TokenFrame(NamedTuple):
    """A batch of tokenized documents. Document i's token ids span ``offsets[i]`` to ``offsets[i + 1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    packed: simple8b.PackedIds

    def ids_of(self, doc_index: int) -> np.ndarray:
        """Return one document's token ids without decoding the rest of the frame."""
        return simple8b.decode(
            self.packed, self.offsets[doc_index], self.offsets[doc_index + 1]
        )

    def to_bytes(self) -> bytes:
        columns = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.diff(self.offsets).astype("<u4"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False).astype("<u4"),
        ]
        body = b"".join(
            [*(column.tobytes() for column in columns), self.packed.to_bytes()]
        )
        return (
            struct.pack(
                _HEADER_FORMAT, _MAGIC, len(self.doc_ids), len(body), zlib.crc32(body)
            )
            + body
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Tokenize each row's full ``text``, append ``end_id`` and write the token ids to a new directory.

    Null text is treated as empty, and null ``doc_id`` values sort last. Rows with the same ``doc_id`` are
    all written, ordered by text hash. Other columns are ignored. Empty input produces no token files.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                ids, offsets = encoder.value.encode(batch["text"][block])
                yield TokenFrame(
                    batch["doc_id"][block], offsets, simple8b.encode(ids)
                ).to_bytes(), len(ids)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Salt with the source partition id, which is stable across retries, so duplicates can span range partitions.
    rows = docs.select(
        col("doc_id").cast("long"),
        encode_utf8("text").alias("text"),
        spark_partition_id().alias("origin"),
    )
    partitioned = rows.repartitionByRange(*sort_keys, "origin").drop("origin")
    write_files(
        partitioned.sortWithinPartitions(*sort_keys),
        path,
        ".s8b",
        encode_frames,
        file_bytes,
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, binary ``ids`` and ``start``, its token offset in the corpus."""
    start_offset = F.sum("n_items").over(Window.orderBy("path")) - col("n_items")
    files = read_manifest(spark, path).withColumn("start", start_offset)
    return partition_files(files).mapInArrow(
        _read_documents, "doc_id long, start long, ids binary"
    )


def read_frames(file: BinaryIO) -> Iterator[TokenFrame]:
    """Yield the frames of one file without requiring Spark. Raise ``ValueError`` if the file is corrupt."""
    while header := file.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError("the token file has no frame where one should start")
        _, n_docs, n_bytes, checksum = struct.unpack(_HEADER_FORMAT, header)
        body = file.read(n_bytes)
        if zlib.crc32(body) != checksum:
            raise ValueError("a frame of the token file fails its checksum")
        doc_ids = np.frombuffer(body, "<i8", n_docs)
        lengths, null_flags = np.frombuffer(
            body, "<u4", 2 * n_docs, doc_ids.nbytes
        ).reshape(2, n_docs)
        packed = simple8b.PackedIds.from_bytes(
            memoryview(body)[doc_ids.nbytes + lengths.nbytes + null_flags.nbytes :]
        )
        yield TokenFrame(
            pa.array(doc_ids, mask=null_flags > 0), lengths_to_offsets(lengths), packed
        )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        start = entry["start"]
        with open_file(entry["path"]) as file:
            for doc_ids, offsets, packed in read_frames(file):
                ids = build_binary_array(simple8b.decode(packed), offsets)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": start + offsets[:-1], "ids": ids}
                )
                start += packed.n_ids
        if start != entry["start"] + entry["n_items"]:
            raise ValueError(
                f"{entry['path']} does not hold the {entry['n_items']:,} ids that were written to it"
            )
