"""Read and write web pages as WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    isnull,
    left,
    lit,
    octet_length,
    replace,
    sha1,
    struct,
    timestamp_add,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millwatch.llm.blocks import BLOCK_BYTES, block_slices, encode_utf8
from millwatch.llm.files import (
    TARGET_FILE_BYTES,
    partition_files,
    open_file,
    write_files,
    read_manifest,
)
from millwatch.llm.frames import materialize
from millwatch.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    WarcRecord,
    serialize_record,
    read_records,
)
from millwatch.runtime import n_work_shares

MIN_REVISIT_BYTES = 1000

# Defaults for null values, since the WARC standard requires both fields.
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = "1970-01-01T00:00:00Z"

CAPTURE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CAPTURES_PER_BATCH = 2000


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
    compression_level: int = 6,
    time_column: str | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory and return its manifest.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    ``page_id`` is written as the response and the others as revisits. Rows tied on that id are all
    responses, and null ids sort lowest. Null html becomes an empty payload. ``time_column`` names the
    fetch timestamp column; no other columns are read. Empty input produces no files.
    """
    captured_at = lit(UNKNOWN_TIME)
    if time_column:
        timestamp = col(time_column)
        if dict(pages.dtypes)[time_column] == "timestamp":
            timestamp = timestamp_add(
                "SECOND",
                unix_seconds(timestamp),
                lit("1970-01-01").cast("timestamp_ntz"),
            )
        iso_time = concat(
            replace(left(timestamp.cast("string"), lit(19)), lit(" "), lit("T")),
            lit("Z"),
        )
        captured_at = coalesce(iso_time, captured_at)
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        coalesce("url", lit(UNKNOWN_URL)).alias("url"),
        captured_at.alias("captured_at"),
    )
    captures = pages.select(
        capture.alias("capture"), encode_utf8("html").alias("payload")
    ).withColumn("digest", sha1("payload"))
    encode = partial(_encode_records, compression_level=compression_level)
    write_files(
        _with_original_captures(captures, min_revisit_bytes),
        path,
        ".warc.gz",
        encode,
        file_bytes,
    )
    return read_manifest(pages.sparkSession, path)


def find_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` files in a directory written by another tool."""
    files = spark.read.load(
        path,
        format="binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path", col("length").alias("n_bytes"))


def read_captures(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Stream the listed archives on the executors and return one :data:`CAPTURE_SCHEMA` row per response or revisit.

    ``payload_bytes`` and the hexadecimal SHA-1 ``payload_digest`` describe the full payload. They are
    computed for responses and read from the headers for revisits, whose optional ``payload`` column is null.
    """
    schema = (
        CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else CAPTURE_SCHEMA
    )
    return partition_files(archives).mapInArrow(
        partial(_read_capture_batches, schema=schema), from_arrow_schema(schema)
    )


def _with_original_captures(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` capture for each duplicated payload.

    To avoid skew, hot digests (those exceeding one work share of rows) use a broadcast join; there are
    fewer of them than work shares. Their rows, and rows too small to be revisits, get salted keys in the
    join with the remaining digests.
    """
    is_large = octet_length("payload") >= min_revisit_bytes
    payloads = (
        captures.where(is_large)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), count("*").alias("n"))
    )
    duplicates = materialize(payloads.where("n > 1"), "repeated-payloads")
    skew_threshold = duplicates.agg(zeroifnull(F.sum("n"))).first()[0] / n_work_shares(
        captures.sparkSession
    )
    hot_digests = duplicates.where(col("n") > skew_threshold).selectExpr(
        "digest", "original AS of_frequent"
    )
    rare_digests = duplicates.where(col("n") <= skew_threshold).selectExpr(
        "digest AS lookup", "original AS of_rare"
    )
    join_key = when(is_large & isnull("of_frequent"), col("digest")).otherwise(
        F.hex(xxhash64("capture"))
    )
    return (
        captures.join(broadcast(hot_digests), "digest", "left")
        .withColumn("lookup", join_key)
        .join(rare_digests, "lookup", "left")
        .select(
            "capture",
            "payload",
            "digest",
            coalesce("of_frequent", "of_rare").alias("original"),
        )
    )


def _encode_records(
    batches: Iterator[pa.RecordBatch], compression_level: int
) -> Iterator[tuple[bytes, int]]:
    for batch in batches:
        for block in block_slices(batch["payload"]):
            for row in batch[block].to_pylist():
                yield serialize_record(*_build_record(**row), compression_level), 1


def _build_record(
    capture: dict, payload: bytes, digest: str, original: dict | None
) -> tuple[dict, bytes]:
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(capture, digest),
        "WARC-Date": capture["captured_at"],
        "WARC-Target-URI": _percent_encode_url(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    if original is None or original["page_id"] == capture["page_id"]:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest),
        "WARC-Refers-To-Target-URI": _percent_encode_url(original["url"]),
        "WARC-Refers-To-Date": original["captured_at"],
        "Refers-To-Page-ID": original["page_id"],
    }
    return fields | revisit_fields, http_header


def _make_record_id(capture: dict, digest: str) -> str:
    """Return a deterministic record id, so that a revisit in another task can recompute it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '{url} {captured_at} {page_id} {}'.format(digest, **capture)).urn}>"


def _percent_encode_url(url: str) -> str:
    """Percent-encode characters that are unsafe in a header field: spaces, line breaks and non-ASCII."""
    return quote(url, safe=string.punctuation)


def _read_capture_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(archive) as file:
            for record in read_records(file):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_parse_capture(record, archive))
                    n_bytes += len(record.block)
                if len(rows) >= _CAPTURES_PER_BATCH or n_bytes >= 8 * BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_capture(record: WarcRecord, archive: str) -> dict:
    fields = record.fields
    http_fields, payload = record.http_parts()
    if fields["warc-type"] == "response":
        n_bytes = len(payload)
        digest = hashlib.sha1(payload, usedforsecurity=False).hexdigest()
    else:
        payload = None
        n_bytes = _parse_int(http_fields.get("content-length"))
        digest = _digest_to_hex(fields.get("warc-payload-digest", ""))
    return {
        "url": _strip_angle_brackets(fields.get("warc-target-uri")),
        "captured_at": fields.get("warc-date"),
        "page_id": _parse_int(fields.get("page-id")),
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "archive": archive,
        "offset": record.offset,
        "payload": payload,
    }


def _strip_angle_brackets(uri: str | None) -> str | None:
    """Strip the angle brackets that WARC 1.0 puts around URIs."""
    return uri and re.sub(r"^<(.*)>$", r"\1", uri)


def _parse_int(field: str | None) -> int | None:
    return int(field) if field and re.fullmatch(r"-?[0-9]+", field) else None


def _digest_to_hex(digest: str) -> str | None:
    if match := re.fullmatch(r"(?i)sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", digest):
        return (
            base64.b32decode(match[1], casefold=True).hex()
            if match[1]
            else match[2].lower()
        )
    return None
