"""Tests for the word encoding cache, using an encoder that treats each byte as a token ID."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.llm.blocks import get_binary_buffers
from millwatch.llm.word_memory import WordMemory

# Words that differ only in trailing zero bytes, or only near the cache key length boundary.
ENDINGS = st.lists(st.sampled_from(b"\0\1 "), max_size=5).map(bytes)
WORDS = st.builds(bytes.__add__, st.sampled_from([b"", b"x" * 7, b"x" * 29]), ENDINGS)


def encode_with_cache(cache: WordMemory, words: list[bytes]) -> tuple[list[bytes], int]:
    """Return the encoding of each word and the number of cache misses."""
    cache_misses = []

    def encode(new_words):
        cache_misses.extend(new_words)
        return get_binary_buffers(new_words)

    ids, starts, lengths = cache.recall(pa.array(words, pa.binary()), encode)
    return [
        bytes(ids[start : start + length].tolist())
        for start, length in zip(starts, lengths)
    ], len(cache_misses)


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from([1, 4, 30, 1000]),
    st.lists(st.lists(WORDS, unique=True, max_size=25), max_size=8),
)
def test_encodings_are_exact_at_any_cache_occupancy(max_words, blocks):
    cache = WordMemory(max_words)
    for words in blocks * 2:
        assert encode_with_cache(cache, words)[0] == words


def test_cached_words_are_not_reencoded():
    cache = WordMemory(20_000)
    words = [f" word{i}".encode() for i in range(5000)]
    results, miss_counts = zip(*(encode_with_cache(cache, words) for _ in range(6)))
    assert all(result == words for result in results)
    assert miss_counts[0] == 5000 and miss_counts[1] < 300 and miss_counts[-1] == 0
