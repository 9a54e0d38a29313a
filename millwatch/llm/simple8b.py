"""Simple-8b encoding of 32-bit ids (Anh and Moffat, 2010), with escapes and block offsets.

The top four bits of a 64-bit word select how many equal-width codes the other sixty hold. An outlier id
that is much wider than the rest would waste a word, so it is replaced by an escape code and stored in a
separate array. Words never span blocks, and each block's offsets into the word and escape arrays are
stored. Blocks can therefore be decoded independently, with one vectorized operation per selector.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

from millwatch.llm.blocks import lengths_to_offsets

# Codes per word and bits per code, indexed by selector. A width of 0 encodes a run of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

IDS_PER_BLOCK = 1024

_SELECTOR_SHIFT = 60

# Id 0, the usual padding, maps to code 0 so long runs still compress. Other ids are incremented to reserve code 1.
_ESCAPE = 1
_MAX_ESCAPED_FRACTION = 1 / 16

_HEADER_FORMAT = "<QQQ"


class PackedIds(NamedTuple):
    n_ids: int
    words: np.ndarray
    escaped: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize as little-endian: the id, word and escape counts, the words, then the other three arrays."""
        uint32_data = np.concatenate(
            [self.escaped, self.word_offsets, self.escape_offsets]
        ).astype("<u4")
        header = struct.pack(
            _HEADER_FORMAT, self.n_ids, len(self.words), len(self.escaped)
        )
        return header + self.words.astype("<u8").tobytes() + uint32_data.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> PackedIds:
        n_ids, n_words, n_escaped = struct.unpack_from(_HEADER_FORMAT, data)
        words = np.frombuffer(data, "<u8", n_words, struct.calcsize(_HEADER_FORMAT))
        uint32_data = np.frombuffer(
            data, "<u4", offset=struct.calcsize(_HEADER_FORMAT) + words.nbytes
        )
        return cls(
            n_ids,
            words,
            uint32_data[:n_escaped],
            *uint32_data[n_escaped:].reshape(2, -1),
        )


def encode(ids: np.ndarray) -> PackedIds:
    """Pack unsigned 32-bit ids, greedily fitting as many as possible into each word."""
    codes = ids.astype(np.uint64)
    codes += ids > 0
    widths = np.frexp(codes)[1].astype(np.uint8)
    escapes = np.flatnonzero(widths > _choose_slot_width(widths))
    codes[escapes], widths[escapes] = _ESCAPE, _ESCAPE.bit_length()

    candidate_selectors = _choose_selectors(widths)
    starts = _find_word_starts(candidate_selectors)
    selectors = candidate_selectors[starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            codes.take(slots + starts[word_indices]) << shifts
        )
    block_bounds = np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    return PackedIds(
        len(ids),
        words,
        ids[escapes],
        starts.searchsorted(block_bounds),
        escapes.searchsorted(block_bounds),
    )


def decode(packed: PackedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in ``[start, stop)``, unpacking only the blocks that overlap that range."""
    stop = packed.n_ids if stop is None else stop
    first_block = start // IDS_PER_BLOCK
    end_block = -(-stop // IDS_PER_BLOCK)
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    codes = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        codes[slots + starts[word_indices]] = (words[word_indices] >> shifts) & (
            (1 << int(WIDTHS[selector])) - 1
        )
    ids = (codes - (codes > 0)).astype("<u4")
    ids[codes == _ESCAPE] = packed.escaped[
        packed.escape_offsets[first_block] : packed.escape_offsets[end_block]
    ]
    return ids[start - first_block * IDS_PER_BLOCK : stop - first_block * IDS_PER_BLOCK]


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a word's slot indices and their bit offsets as column vectors."""
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * WIDTHS[selector]).astype(np.uint64)


def _choose_slot_width(widths: np.ndarray) -> int:
    """Return the smallest slot width that escapes at most ``_MAX_ESCAPED_FRACTION`` of the codes."""
    max_escapes = _MAX_ESCAPED_FRACTION * len(widths)
    return next(
        width
        for width in WIDTHS.tolist()
        if width and np.count_nonzero(widths > width) <= max_escapes
    )


def _choose_selectors(widths: np.ndarray) -> np.ndarray:
    """For each start position, choose the selector that packs the most codes without crossing a block boundary."""
    sentinel_width = np.iinfo(np.uint8).max
    window_max = np.pad(
        widths, (0, -len(widths) % IDS_PER_BLOCK), constant_values=sentinel_width
    ).reshape(-1, IDS_PER_BLOCK)
    selectors = np.full(window_max.shape, len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        # Compute the maximum width over a longer window from two overlapping shorter windows.
        size_delta = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:, :-size_delta], window_max[:, size_delta:])
        fits = window_max <= int(WIDTHS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(widths)]


def _find_word_starts(candidate_selectors: np.ndarray) -> np.ndarray:
    """Find the index of each word's first code, advancing one word at a time, vectorized across blocks."""
    is_start = np.zeros(len(candidate_selectors), bool)
    positions = np.arange(0, len(candidate_selectors), IDS_PER_BLOCK)
    ends = np.minimum(positions + IDS_PER_BLOCK, len(candidate_selectors))
    while len(positions):
        is_start[positions] = True
        positions += COUNTS.take(candidate_selectors.take(positions))
        if not (is_active := positions < ends).all():
            positions = positions[is_active]
            ends = ends[is_active]
    return np.flatnonzero(is_start)
