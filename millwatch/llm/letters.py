"""Tokenize batches of text into lowercase words, defined as runs of letters in the same script.

A combining mark, such as an accent or the vowel sign of an Indic script, belongs to the word it follows.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millwatch.llm.blocks import lengths_to_offsets, find_run_offsets

# Inclusive code point ranges of each script's Unicode blocks. All other letters map to one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [
        (0x3005, 0x3006),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ],
}

HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_NO_LETTER, _OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2
_COMBINING = N_SCRIPTS

# The only combining marks beyond this code point are variation selectors.
_MARKS_END = 0x20000


class WordBatch(NamedTuple):
    """Tokenized texts: concatenated code points (``codes``), lowercase ``letters`` (0 for non-letters) and word spans."""

    codes: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    text_starts: np.ndarray

    @property
    def trigram_hashes(self) -> np.ndarray:
        """The 32-bit hash of the trigram centred on each letter, or 0 for non-letters."""
        before = self.letters[:-2]
        letters = self.letters[1:-1]
        after = self.letters[2:]
        return np.pad(
            ((before * HASH_MULTIPLIER + letters) * HASH_MULTIPLIER + after)
            * HASH_MULTIPLIER
            * (letters != 0),
            1,
        )

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each word."""
        first_words = np.searchsorted(self.starts, self.text_starts)
        return np.repeat(
            np.arange(len(first_words)), np.diff(first_words, append=len(self.starts))
        )


class UnicodeTables:
    """Lookup tables for all code points, built lazily to keep the broadcast small."""

    def words(self, texts: pa.Array) -> WordBatch:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        scripts = self._scripts.take(code_points)
        letters = self._lower_case.take(code_points)
        mark_indices = np.flatnonzero(scripts == _COMBINING)
        mark_run_offsets = find_run_offsets(mark_indices - np.arange(len(mark_indices)))
        scripts[mark_indices] = np.repeat(
            scripts[mark_indices[mark_run_offsets[:-1]] - 1], np.diff(mark_run_offsets)
        )
        letters[mark_indices] = code_points[mark_indices] * (
            scripts[mark_indices] != _NO_LETTER
        )
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        start_indices = np.flatnonzero(scripts[boundaries] != _NO_LETTER)
        word_starts = boundaries[start_indices]
        text_starts = (
            lengths_to_offsets([len(string) + 1 for string in strings])[:-1] + 1
        )
        return WordBatch(
            code_points,
            letters,
            word_starts,
            boundaries[start_indices + 1],
            scripts[word_starts],
            text_starts,
        )

    @cached_property
    def _scripts(self) -> np.ndarray:
        scripts = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
            for first, last in ranges:
                scripts[first : last + 1] = script_id
        scripts[self._lower_case == 0] = _NO_LETTER
        scripts[
            [
                code_point
                for code_point in range(_MARKS_END)
                if unicodedata.category(chr(code_point))[0] == "M"
            ]
        ] = _COMBINING
        return scripts

    @cached_property
    def _lower_case(self) -> np.ndarray:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        letters = code_points * np.strings.isalpha(code_points.view("U1"))
        for code_point in np.flatnonzero(np.strings.isupper(letters.view("U1"))):
            letters[code_point] = ord(chr(code_point).lower()[0])
        return letters
