"""Tokenize full texts using a tokenizer file from the ``tokenizers`` library.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers. Spark can shuffle, slice
and checksum these as single values, avoiding the per-element overhead of an array column.
"""

from __future__ import annotations

import os
import string
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from millwatch.llm.blocks import (
    build_binary_array,
    map_texts,
    lengths_to_offsets,
    get_binary_buffers,
    spans_to_indices,
)
from millwatch.llm.frames import broadcast_with_classes
from millwatch.llm.word_memory import WordMemory

ID_TYPE = np.dtype("<u4")

# Small enough for the tokenizer's working set to fit in the CPU cache.
_WORDS_PER_CALL = 512
_WORDS_PER_TEXT = 32

# Bytes that start a non-whitespace character: visible ASCII, and UTF-8 lead bytes except C2 and E1 to E3.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Characters that end a word, excluding those that can appear inside words or special tokens.
_DELIMITERS = '\n.,;:!?"()#$%&*+=@'
_IS_DELIMITER = np.isin(np.arange(256), list(_DELIMITERS.encode()))

# Synthetic text covering every kind of word boundary.
_PROBE_TEXT = (
    "A word, two  Words.\n\nIt's 12 345.. a.b,c\n d\t e \xa0f ' s é ́x ΟΣ. 語 (ok).\n"
    + "x".join(_DELIMITERS)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast:
    """Broadcast a :class:`CachingEncoder` about the size of the file. Workers reuse it and its cache across tasks."""
    return broadcast_with_classes(
        spark, CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    )


def token_ids(
    spark: SparkSession, text: Column | str, tokenizer_file: str, end_id: int
) -> Column:
    """Tokenize the full text without adding special tokens, then append ``end_id``. Null is treated as empty."""
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)
    return map_texts(
        lambda texts: build_binary_array(*encoder.value.encode(texts)), text, "binary"
    )


def n_ids(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word.

    Texts are split at boundaries that BPE tokenizers never merge across: before a word's leading space,
    and between a letter and a punctuation mark or newline. Falls back to encoding full texts if the
    tokenizer does not split a probe text at those boundaries, or if its added tokens span them.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of UTF-8 texts, appending the end id to each. Return the token ids and text offsets."""
        ids, offsets = (
            self._by_word(texts)
            if self.splits_at_words
            else self._whole(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def splits_at_words(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(*texts: str) -> list[str]:
            normalized = (
                map(normalizer.normalize_str, texts)
                if normalizer is not None
                else texts
            )
            return [
                piece
                for text in normalized
                for piece, _ in pre_tokenizer.pre_tokenize_str(text)
            ]

        data, offsets = get_binary_buffers(pa.array([_PROBE_TEXT]))
        words = (
            build_binary_array(data, _find_word_boundaries(data, offsets))
            .cast(pa.string())
            .to_pylist()
        )
        if pre_tokenizer is None or pre_tokenize(*words) != pre_tokenize(_PROBE_TEXT):
            return False
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = [
            probe.encode()
            for probe in (
                _PROBE_TEXT,
                *(f"a  {token.content} b" for token in added_tokens),
            )
        ]
        return np.array_equal(
            self._by_word(pa.array(probes))[0], self._whole(probes)[0]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _separator(self) -> tuple[int, bytes] | None:
        """The id and text of a special token that matches in any context without affecting adjacent text, if any."""
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            is_normalized = token.normalized and self._tokenizer.normalizer is not None
            if token.special and not (
                is_normalized or token.single_word or token.lstrip or token.rstrip
            ):
                return token_id, token.content.encode()
        return None

    @cached_property
    def _memory(self) -> WordMemory:
        return WordMemory()

    def _whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode(errors="replace") for text in texts]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_binary_buffers(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        ids, starts, lengths = self._memory.recall(words.dictionary, self._new_words)
        indices = words.indices.to_numpy().astype(np.intp)
        lengths = lengths[indices]
        return (
            ids[spans_to_indices(starts[indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _new_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts = range(0, len(words) + 1, _WORDS_PER_CALL)
        ids, offsets = zip(
            *(
                self._joined(words[start : start + _WORDS_PER_CALL].to_pylist())
                for start in starts
            )
        )
        return np.concatenate(ids), lengths_to_offsets(
            np.concatenate(list(map(np.diff, offsets)))
        )

    def _joined(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words joined by a separator to amortize per-text overhead, unless a word produces the separator id."""
        if self._separator:
            separator_id, separator = self._separator
            ids, _ = self._whole(
                [
                    separator.join([*chunk, b""])
                    for chunk in batched(words, _WORDS_PER_TEXT)
                ]
            )
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == len(words):
                return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        return self._whole(words)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]
    delimiters = np.flatnonzero(_IS_DELIMITER.take(data[1:])) + 1
    is_boundary[delimiters] = _IS_LETTER[data[delimiters - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
