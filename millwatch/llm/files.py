"""Executor-side I/O for directories of binary files in formats that Spark has no writer for.

Each task attempt writes uniquely named files and returns their names. Spark commits the output of one attempt
per task to the directory's manifest, and files not listed there are ignored. Failed or retried tasks
therefore cannot lose or duplicate data. Paths can be on any file system that PyArrow supports.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, row_number, zeroifnull

from millwatch.sources.folders import Folder, read_folders

TARGET_FILE_BYTES = 256 << 20

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "name string, n_bytes long, n_items long"
_BYTES_PER_READ_TASK = 32 << 20

EncodeFn = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[bytes, int]]]


def write_files(
    df: DataFrame,
    path: str,
    suffix: str,
    encode: EncodeFn,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write each partition to files using ``encode``, which yields ``(bytes, item count)`` chunks.

    Rolls over to a new file after the chunk that reaches ``target_bytes``. File names sort in row order.
    """
    folder = Folder(df.sparkSession, path)
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, directory = _resolve_uri(uri)
        file_system.create_dir(directory)
        chunks = iter(encode(batches))
        for file_index, first_chunk in zip(count(), chunks):
            name = f"part-{TaskContext.get().partitionId():07}-{file_index:05}-{uuid.uuid4().hex}{suffix}"
            n_bytes = n_items = 0
            with file_system.open_output_stream(
                f"{directory}/{name}", compression=None, buffer_size=1 << 20
            ) as file:
                for chunk, n_chunk_items in chain([first_chunk], chunks):
                    n_bytes += file.write(chunk)
                    n_items += n_chunk_items
                    if n_bytes >= target_bytes:
                        break
            yield pa.record_batch(
                {"name": [name], "n_bytes": [n_bytes], "n_items": [n_items]}
            )

    if not folder.publish(_MANIFEST, df.mapInArrow(write_partition, _MANIFEST_SCHEMA)):
        raise FileExistsError(f"{path} has already been written")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path``, ``n_bytes`` and ``n_items`` for each file that :func:`write_files` committed to a directory."""
    folder = Folder(spark, path)
    manifest_df = read_folders(spark, [folder / _MANIFEST], _MANIFEST_SCHEMA)
    return manifest_df.select(
        concat(lit(f"{folder.uri}/"), "name").alias("path"), "n_bytes", "n_items"
    )


def partition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing (``path``, ``n_bytes``) evenly across read tasks."""
    n_files, n_bytes = files_df.agg(F.count("*"), zeroifnull(F.sum("n_bytes"))).first()
    target_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        n_bytes // _BYTES_PER_READ_TASK,
    )
    numbered_df = files_df.withColumn(
        "file_no", row_number().over(Window.orderBy("path"))
    )
    return numbered_df.repartitionById(
        max(min(n_files, target_partitions), 1), "file_no"
    ).drop("file_no")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file as a seekable stream of raw bytes, without decompression."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI, whose path is not percent-encoded, to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([\w+.-]+):(//[^/]*)?(/.*)", uri
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}:{authority or '//'}/"
    )
    return file_system, root.rstrip("/") + path
