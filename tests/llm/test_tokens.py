"""Tests for per-word versus full-text tokenization, Simple-8b encoding, and token file round trips."""

from __future__ import annotations

import random
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models

from millwatch.llm import jobs, simple8b
from millwatch.llm.token_files import read_frames, read_token_files, write_token_files
from millwatch.llm.tokens import CachingEncoder, resolve_tokenizer_path
from millwatch.llm.word_memory import WordMemory
from tests.compare import assert_same_rows
from tests.llm.corpora import checksum, ids_of, generate_text

# Synthetic fragments whose combinations cover the edge cases of splitting at word boundaries.
TEXT_FRAGMENTS = [
    *"aZ9é語Σ🙂.,'!$(<|\n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301",
    " ",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), 7
    )


def encode_to_lists(
    caching_encoder: CachingEncoder, texts: list[str]
) -> list[list[int]]:
    ids, offsets = caching_encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, jobs.TOKEN_FILE_TOKENIZER])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).splits_at_words
    assert encode_to_lists(encoder(name), texts) == [
        ids_of(text, name, 7) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        "millwatch.llm.tokens.WordMemory", lambda: WordMemory(max_words=10)
    )
    for seed in range(3):
        text = generate_text(random.Random(seed), 200)
        assert encode_to_lists(encoder(jobs.PACKING_TOKENIZER), [text]) == [
            ids_of(text, jobs.PACKING_TOKENIZER, 7)
        ]


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"q": 0, " ": 1, "z": 2, "q ": 3}, [("q", " ")]))
    assert encode_to_lists(CachingEncoder(tokenizer.to_str(), 7), ["q z"]) == [
        [3, 2, 7]
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8),
    st.integers(0, 999),
)
def test_simple8b_round_trips_full_arrays_and_slices(segments, seed):
    rng = np.random.default_rng(seed)
    ids = np.concatenate(
        [[], *(rng.integers(2**bits, size=length) for bits, length in segments)]
    ).astype(np.uint32)
    packed = simple8b.PackedIds.from_bytes(simple8b.encode(ids).to_bytes())
    start, stop = sorted(rng.integers(len(ids) + 1, size=2))
    assert np.array_equal(simple8b.decode(packed), ids)
    assert np.array_equal(simple8b.decode(packed, start, stop), ids[start:stop])


def test_simple8b_packs_words_densely_and_escapes_outliers():
    assert simple8b.encode(np.zeros(360, np.uint32)).words.tolist() == [0, 1 << 60]
    packed_triple = simple8b.encode(np.array([1, 2, 20_000], np.uint32))
    assert packed_triple.words.tolist() == [13 << 60 | 20_001 << 40 | 3 << 20 | 2]
    packed = simple8b.encode(np.array([2] * 14 + [2**32 - 1] + [2] * 15, np.uint32))
    assert (len(packed.words), packed.escaped.tolist()) == (1, [2**32 - 1])


def test_token_files_contain_all_documents_sorted_by_id(spark, corpus):
    rows = sorted(
        jobs.token_file_contents(spark, corpus.dir).collect(), key=lambda row: row.start
    )
    tokenized = [
        (doc.doc_id, ids_of(doc.text, jobs.TOKEN_FILE_TOKENIZER, 2))
        for doc in corpus.rows()
    ]
    expected = [(doc_id, len(ids), checksum(ids)) for doc_id, ids in tokenized]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows], expected
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id or 0))


def test_reader_ignores_orphaned_files_and_detects_corruption(
    spark, sample_corpus, tmp_path
):
    docs = jobs.read_corpus_table(spark, sample_corpus.dir)
    output_dir = tmp_path / "100% [tokens]"
    write_args = (
        docs,
        str(output_dir),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        0,
    )
    write_token_files(*write_args, file_bytes=1)
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)
    first_file, *other_files = sorted(output_dir.glob("*.s8b"))
    with first_file.open("rb") as file:
        (frame,) = read_frames(file)
    texts = {doc.doc_id: doc.text for doc in sample_corpus.rows()}
    assert other_files and frame.ids_of(5).tolist() == ids_of(
        texts[frame.doc_ids[5].as_py()], jobs.PACKING_TOKENIZER, 0
    )

    # Simulate a partial file left by a lost executor, then corrupt one byte of a committed file.
    content = first_file.read_bytes()
    (output_dir / "part-0000000-00000-lost.s8b").write_bytes(
        content[: len(content) // 2]
    )
    assert read_token_files(spark, str(output_dir)).count() == len(texts)
    first_file.write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(output_dir)).collect()
