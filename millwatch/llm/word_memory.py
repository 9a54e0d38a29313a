"""A per-worker cache from words to token ids, backed by fixed-size arrays for vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from millwatch.llm.blocks import (
    lengths_to_offsets,
    get_binary_buffers,
    spans_to_indices,
)

# A key is the zero-padded word with its length in the last byte. Longer words are not cached.
_KEY_BYTES = 32
_KEY_MASKS = (np.tri(_KEY_BYTES, k=-1, dtype=np.uint8) * 0xFF).view("<u8")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Including keys, the cache uses 80 bytes per word.
_SLOTS_PER_WORD = 4
_IDS_PER_WORD = 6

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class WordMemory:
    """A hash table with linear probing. Entries are numbered from 1 in insertion order, and 0 marks an empty slot."""

    def __init__(self, max_words: int = 1 << 20) -> None:
        self._max_words = max_words
        self._n_words = 0
        self._entry_at = np.zeros(_SLOTS_PER_WORD * max_words, np.int32)
        self._keys = np.zeros((max_words + 1, _KEY_BYTES // 8), np.uint64)
        self._ends = np.zeros(max_words + 1, np.int64)
        self._ids = np.zeros(_IDS_PER_WORD * max_words, "<u4")

    def recall(
        self, words: pa.Array, encode: EncodeFn
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids for distinct words, with each word's offset and length. Only cache misses go to ``encode``."""
        if self._n_words > 0.9 * self._max_words or self._ends[
            self._n_words
        ] > 0.9 * len(self._ids):
            self._forget_later_half()
        keys, is_cacheable = _build_cache_keys(words)
        slots = self._slots_of(keys)
        entries = self._entry_at[slots]
        hits = np.flatnonzero(entries)
        misses = np.flatnonzero(entries == 0)
        new_ids, new_offsets = encode(words.take(misses))

        starts, lengths = np.empty((2, len(words)), np.int64)
        cached_starts = self._ends[entries[hits] - 1]
        lengths[misses], lengths[hits] = (
            np.diff(new_offsets),
            self._ends[entries[hits]] - cached_starts,
        )
        starts[misses], starts[hits] = (
            new_offsets[:-1],
            len(new_ids) + lengths_to_offsets(lengths[hits])[:-1],
        )
        ids = np.concatenate(
            [new_ids, self._ids[spans_to_indices(cached_starts, lengths[hits])]]
        )

        to_cache = misses[is_cacheable[misses]]
        self._add(
            slots[to_cache],
            keys[to_cache],
            ids[spans_to_indices(starts[to_cache], lengths[to_cache])],
            lengths[to_cache],
        )
        return ids, starts, lengths

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot holding each key, or the first empty slot in its probe sequence."""
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes = (hashes ^ hashes >> 32 ^ part) * _HASH_MULTIPLIER
        slots = ((hashes >> 32) * len(self._entry_at) >> 32).astype(np.intp)
        probing = np.arange(len(keys))
        while len(probing):
            entries = self._entry_at[slots[probing]]
            is_mismatch = (
                self._keys.take(entries, axis=0) != keys.take(probing, axis=0)
            ).any(axis=1)
            probing = probing[(entries > 0) & is_mismatch]
            slots[probing] = (slots[probing] + 1) % len(self._entry_at)
        return slots

    def _add(
        self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Insert words up to capacity. If several collide on a slot, all but one remain cache misses."""
        n_used = self._ends[self._n_words]
        ends = n_used + lengths_to_offsets(lengths)
        n_new = min(
            self._max_words - self._n_words,
            int(ends.searchsorted(len(self._ids), "right")) - 1,
        )
        entries = self._n_words + 1 + np.arange(n_new)
        self._ids[n_used : ends[n_new]] = ids[: ends[n_new] - n_used]
        self._keys[entries], self._ends[entries] = keys[:n_new], ends[1 : n_new + 1]
        self._entry_at[slots[:n_new]] = entries
        self._n_words += n_new

    def _forget_later_half(self) -> None:
        """Evict the newest half of the entries, since frequent words tend to be inserted early.

        This is safe because an entry's probe sequence never passes through a newer entry.
        """
        self._n_words //= 2
        self._entry_at[self._entry_at > self._n_words] = 0


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's key and whether the word fits in it. Truncated keys never match a cacheable word's key."""
    data, offsets = get_binary_buffers(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    windows = np.ndarray(
        (len(data) + 1, _KEY_BYTES // 8),
        "<u8",
        np.pad(data, (0, _KEY_BYTES)),
        strides=(1, 8),
    )
    keys = windows[offsets[:-1]] & _KEY_MASKS.take(lengths, axis=0, mode="clip")
    keys[:, -1] |= lengths.astype(np.uint64) << 56
    return keys, lengths < _KEY_BYTES
