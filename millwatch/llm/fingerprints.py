"""Context-triggered piecewise hashing (fuzzy hashing): short fingerprints that are similar for similar texts.

A rolling hash of the last seven bytes triggers a content-defined chunk boundary about once every *block size*
bytes, independent of position. Each chunk contributes one signature character, so an edit changes only the
characters of the affected chunks. A repeated word or line triggers a boundary either every time or never, so
repetitive regions are split by length instead and get a proportional share of the signature. The format is
``block size:signature:signature at twice that size``, following Kornblum (2006) but with custom hash functions.

All operations are row-wise, so they need no shuffle and duplicate rows produce duplicate results.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, levenshtein, lit, split_part, when

from millwatch.llm.blocks import map_texts

_WINDOW_BYTES = 7
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_HASH = (1 << 64) - 1
_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)

# The initial block size targets at most _TARGET_CHUNKS and is halved while it yields fewer than _MIN_CHUNKS.
_TARGET_CHUNKS = 64
_MIN_CHUNKS = 16

# A frequent phrase can trigger far more boundaries. The block size is doubled while the chunk count exceeds this.
_MAX_CHUNKS = 128

# Only one chunk in 3,000 exceeds this many blocks by chance. Longer chunks are checked for repeated content.
_LONG_CHUNK_BLOCKS = 8


def piecewise_hash(text: Column | str) -> Column:
    """Compute a fingerprint of the full text, up to about 270 characters. Null and empty text both yield ``1::``."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text) for text in texts.to_pylist()], pa.string()
        )

    return map_texts(compute_fingerprints, text, "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two fingerprints from 0 to 1: one minus the normalized edit distance of signatures of equal block size.

    Returns 1 for identical fingerprints, about 0.05 for unrelated texts, 0 if the block sizes differ by more than
    a factor of two, and null if either fingerprint is null.
    """
    (size, fine, coarse), (other_size, other_fine, other_coarse) = _parse_fingerprint(
        left
    ), _parse_fingerprint(right)
    return (
        when(
            size == other_size,
            greatest(
                _edit_similarity(fine, other_fine),
                _edit_similarity(coarse, other_coarse),
            ),
        )
        .when(2 * size == other_size, _edit_similarity(coarse, other_fine))
        .when(size == 2 * other_size, _edit_similarity(fine, other_coarse))
        .when(size != other_size, 0.0)
    )


def compare_versions(df: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``version_cols``.

    Adds or replaces ``fingerprint`` and, for each version column V, ``V_fingerprint`` and the similarity ``near_V``.
    """
    fingerprints = {
        f"{name}_fingerprint": piecewise_hash(name) for name in version_cols
    }
    scores = {
        f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
        for name in version_cols
    }
    return df.withColumns(
        {"fingerprint": piecewise_hash("text"), **fingerprints}
    ).withColumns(scores)


def _parse_fingerprint(fingerprint: Column | str) -> tuple[Column, Column, Column]:
    size, fine, coarse = (
        split_part(fingerprint, lit(":"), lit(part_num)) for part_num in (1, 2, 3)
    )
    return size.cast("long"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))


def _compute_fingerprint(text: bytes) -> str:
    if not text:
        return "1::"
    hashes = _rolling_hashes(text)
    block_size = 1 << ((len(text) - 1) // _TARGET_CHUNKS).bit_length()
    coarse = _compute_signature(hashes, 2 * block_size)
    fine = _compute_signature(hashes, block_size)
    while len(fine) < _MIN_CHUNKS and block_size > 1:
        block_size //= 2
        coarse = fine
        fine = _compute_signature(hashes, block_size)
    while max(len(fine), len(coarse)) > _MAX_CHUNKS:
        block_size *= 2
        fine = coarse
        coarse = _compute_signature(hashes, 2 * block_size)
    return f"{block_size}:{fine}:{coarse}"


def _rolling_hashes(text: bytes) -> np.ndarray:
    """Hash the sliding window ending at each byte. Windows are read as overlapping 64-bit integers."""
    hashes = np.ndarray(len(text), "<u8", b"\xff" * 7 + text, strides=1) >> 8 * (
        8 - _WINDOW_BYTES
    )
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    hashes *= _HASH_MULTIPLIER
    return hashes


def _compute_signature(hashes: np.ndarray, block_size: int) -> str:
    is_boundary = np.ones(len(hashes) + 1, bool)
    # An all-zero window hashes to 0 and would trigger a boundary at every block size. Subtract 1 so it wraps around.
    np.less(hashes[:-1] - 1, _MAX_HASH // block_size, out=is_boundary[1:-1])
    boundaries = _merge_repeated_chunks(hashes, is_boundary.nonzero()[0], block_size)
    boundaries = _split_long_chunks(hashes, boundaries, block_size)
    chunk_hashes = np.add.reduceat(hashes, boundaries[:-1]) * _HASH_MULTIPLIER
    return _BASE64_ALPHABET[chunk_hashes >> 58].tobytes().decode()


def _merge_repeated_chunks(
    hashes: np.ndarray, boundaries: np.ndarray, block_size: int
) -> np.ndarray:
    """Merge each run of short, previously seen chunks into a single chunk."""
    chunk_hashes = np.add.reduceat(hashes, boundaries[:-1])
    if len(chunk_hashes) <= _MAX_CHUNKS and len(set(chunk_hashes.tolist())) == len(
        chunk_hashes
    ):
        return boundaries
    is_repeat = np.diff(boundaries) < block_size // 2
    is_repeat[np.unique(chunk_hashes, return_index=True)[1]] = False
    return boundaries[
        np.concatenate([[True], ~(is_repeat[:-1] & is_repeat[1:]), [True]])
    ]


def _split_long_chunks(
    hashes: np.ndarray, boundaries: np.ndarray, block_size: int
) -> np.ndarray:
    """Split long chunks at each block's minimum hash, which yields whole repetitions regardless of their offset.

    Only boundaries around repeated segments are added. In non-repeating text they would shift with every insertion.
    """
    split_points = []
    for chunk_index in (
        boundaries[1:] - boundaries[:-1] > _LONG_CHUNK_BLOCKS * block_size
    ).nonzero()[0]:
        block_edges = np.arange(
            boundaries[chunk_index], boundaries[chunk_index + 1] + 1, block_size
        )
        candidates = block_edges[:-1] + hashes[
            block_edges[0] : block_edges[-1]
        ].reshape(-1, block_size).argmin(axis=1)
        segment_hashes = np.add.reduceat(hashes[: candidates[-1]], candidates[:-1])
        _, inverse, counts = np.unique(
            segment_hashes, return_inverse=True, return_counts=True
        )
        is_repeat = counts[inverse] > 1
        split_points += [candidates[:-1][is_repeat], candidates[1:][is_repeat]]
    return (
        np.unique(np.concatenate([boundaries, *split_points]))
        if split_points
        else boundaries
    )
