"""Tests for histogram-based packing, checked against a per-piece reference, and for sequence assembly."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.llm import jobs
from millwatch.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_pieces,
    plan_packing,
)
from millwatch.runtime import create_small_dataframe
from tests.brute_force import group_by
from tests.compare import assert_same_rows
from tests.llm.corpora import checksum, ids_of


def reference_sequence_lengths(lengths, capacity) -> list[int]:
    large = sorted(length for length in lengths if 3 * length > capacity)
    totals = []
    while large:
        totals.append(large.pop())
        if candidates := [
            length for length in large if totals[-1] + length <= capacity
        ]:
            large.remove(candidates[-1])
            totals[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        totals.append(0)
        totals[
            totals.index(max(total for total in totals if total + length <= capacity))
        ] += length
    return sorted(filter(None, totals))


def contiguous_sequence_lengths(placements) -> list[int]:
    """Assert ``(sequence_id, offset, length)`` placements are contiguous and return the sorted sequence lengths."""
    totals = []
    for pieces in group_by(sorted(placements), lambda placement: placement[0]).values():
        *offsets, total = accumulate((length for _, _, length in pieces), initial=0)
        assert offsets == [offset for _, offset, _ in pieces]
        totals.append(total)
    return sorted(totals)


def assert_packed(rows, docs) -> None:
    expected = []
    for doc in docs:
        ids = ids_of(doc.text, jobs.PACKING_TOKENIZER, 0)
        spans = enumerate(pairwise([0, *sorted(range(len(ids), 0, -2048))]))
        expected += [
            (doc.doc_id, i, start, stop - start, checksum(ids[start:stop]))
            for i, (start, stop) in spans
        ]
    assert_same_rows([row[:5] for row in rows], expected)
    sequence_lengths = contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == reference_sequence_lengths(
        [row.length for row in rows], 2048
    )


def test_every_piece_is_assigned_to_a_sequence(spark, corpus):
    assert_packed(jobs.packed_pieces(spark, corpus.dir).collect(), corpus.rows())


@settings(deadline=None, max_examples=300, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(0, 12)), st.integers(30, 33))
def test_histogram_packing_matches_per_piece_reference(histogram, capacity):
    placements = [
        (
            p.first_sequence + i // p.per_sequence,
            p.first_offset + i % p.per_sequence * p.length,
            p.length,
        )
        for p in plan_packing(histogram, capacity)
        for i in range(p.n_pieces)
    ]
    assert contiguous_sequence_lengths(placements) == reference_sequence_lengths(
        list(Counter(histogram).elements()), capacity
    )


def test_trillion_piece_plan_is_compact_with_high_utilization():
    histogram = {length: 10**11 // length for length in range(1, 2049)}
    plan = plan_packing(histogram, 2048)
    n_sequences = max(p.first_sequence + p.n_pieces // p.per_sequence for p in plan)
    assert len(plan) < 10_000
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.999 * 2048 * n_sequences
    )


def test_sequences_concatenate_piece_token_ids(spark):
    docs = [
        np.array(ids, "<u4").tobytes() for ids in (range(10, 21), range(30, 35), [])
    ]
    tokenized = create_small_dataframe(
        spark, enumerate(docs, 1), "doc_id long, ids binary"
    )
    rows = (
        assemble_sequences(pack_pieces(split_documents(tokenized, 8), 8))
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids, row.offsets)
        for row in rows
    ] == [
        (list(range(13, 21)), [1], [0]),
        ([30, 31, 32, 33, 34, 10, 11, 12], [2, 1], [0, 5]),
    ]


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_small_dataframe(spark, [(9,), (None,), (8,)], "length long"), 8
        )
