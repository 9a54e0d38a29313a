"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 15
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+) *(?:;[^\r\n]*)?\r\n")


class WarcRecord(NamedTuple):
    """A record's header ``fields`` (with lowercase names), content block, and an ``offset`` to re-read it from."""

    offset: int
    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and dechunked payload. If the block is not an HTTP response, it is the payload."""
        if not self.block.startswith(b"HTTP/"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        fields = _parse_fields(header.partition(b"\n")[2])
        return fields, (
            _decode_chunked_body(payload)
            if fields.get("transfer-encoding", "").lower() == "chunked"
            else payload
        )


def serialize_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP_WBITS,
    )


def read_records(file: BinaryIO, offset: int = 0) -> Iterator[WarcRecord]:
    """Yield records from a plain or gzipped archive, starting at ``offset``. Raise if it is corrupt or truncated."""
    file.seek(offset)
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    yield from (
        _read_gzipped_records(file)
        if is_gzipped
        else _read_plain_records(io.BufferedReader(file))
    )


class _GzipMember(io.RawIOBase):
    """A reader that decompresses one gzip member incrementally, since some tools write a whole archive as one member."""

    def __init__(self, file: BinaryIO, initial_bytes: bytes) -> None:
        self.offset = file.tell() - len(initial_bytes)
        self.inflater = zlib.decompressobj(_GZIP_WBITS)
        self._file = file
        self._pending = initial_bytes
        self._n_inflated = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._n_inflated

    def readinto(self, buffer: memoryview) -> int:
        inflated = b""
        while not (inflated or self.inflater.eof):
            if not (compressed := self._pending or self._file.read(_READ_BYTES)):
                raise ValueError(
                    f"the archive ends inside the gzip member at byte {self.offset}"
                )
            inflated = self.inflater.decompress(compressed, len(buffer))
            self._pending = self.inflater.unconsumed_tail
        buffer[: len(inflated)] = inflated
        self._n_inflated += len(inflated)
        return len(inflated)


def _read_gzipped_records(file: BinaryIO) -> Iterator[WarcRecord]:
    pending = b""
    while pending := pending or file.read(_READ_BYTES):
        member = _GzipMember(file, pending)
        for record in _read_plain_records(io.BufferedReader(member, _READ_BYTES)):
            yield record._replace(offset=member.offset)
        pending = member.inflater.unused_data


def _read_plain_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    while line := stream.readline():
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts at byte {offset}")
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        fields = _parse_fields(b"\n".join(lines))
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"the archive ends inside the record at byte {offset}")
        yield WarcRecord(offset, fields, block)


def _parse_fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        if line
    )
    return {name.lower(): value.strip() for name, _, value in pairs}


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Return other bodies unchanged, since some crawlers dechunk but keep the header."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, position):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        position = min(size_line.end() + size, len(body))
        chunks.append(body[size_line.end() : position])
    return body
