"""Tests for piecewise hashing, using synthetic texts and edited copies of them."""

from __future__ import annotations

import random
from statistics import mean

from millwatch.cli import run_job_cli
from millwatch.llm import jobs
from millwatch.llm.fingerprints import fingerprint_similarity, piecewise_hash
from millwatch.runtime import create_small_dataframe
from tests.llm.corpora import generate_text


def compute_similarities(spark, pairs) -> list[float]:
    texts = create_small_dataframe(spark, pairs, "a string, b string")
    fingerprints = texts.select(
        piecewise_hash("a").alias("a"), piecewise_hash("b").alias("b")
    )
    rows = fingerprints.select(
        fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a")
    ).collect()
    assert all(forward == reverse for forward, reverse in rows)
    return [forward for forward, _ in rows]


def test_fingerprints_are_deterministic_and_bounded_in_length(spark, corpus):
    rows = (
        jobs.read_corpus_table(spark, corpus.dir)
        .select("text", piecewise_hash("text"))
        .collect()
    )
    assert len(rows) == len(corpus.rows())
    assert len({(text or "", fingerprint) for text, fingerprint in rows}) == len(
        {text or "" for text, _ in rows}
    )
    assert all(len(fingerprint) < 280 for _, fingerprint in rows)


def test_corpus_job_runs_from_cli(spark, awkward_corpus, tmp_path):
    run_job_cli(
        jobs.JOBS,
        "corpus",
        ["document_fingerprints", awkward_corpus.dir, "--save", str(tmp_path / "out")],
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        awkward_corpus.rows()
    )


def test_similarity_is_high_for_edited_texts_and_low_for_unrelated_texts(spark):
    rng = random.Random(1)
    edited, unrelated = [], []
    for n_words in (60, 200, 450, 1000, 30_000):
        text, snippet = generate_text(rng, n_words), generate_text(rng, n_words // 10)
        middle = len(text) // 2
        edits = [
            snippet + text,
            text + snippet,
            text[:middle] + snippet + text[middle:],
            text[len(snippet) :],
        ]
        edited += [(text, edit) for edit in edits]
        unrelated.append((text, generate_text(rng, n_words)))
    assert all(0.65 < score < 1 for score in compute_similarities(spark, edited))
    assert max(compute_similarities(spark, unrelated)) < 0.25


def test_similarity_reflects_both_repetitive_prefix_and_differing_suffix(spark):
    rng, pairs = random.Random(3), []
    for n_words in (1, 3, 8, 20) * 10:
        prefix = (generate_text(rng, n_words) + "\n") * 300
        pairs.append(
            (
                prefix + generate_text(rng, 100 * n_words),
                prefix + generate_text(rng, 100 * n_words),
            )
        )
    scores = compute_similarities(spark, pairs)
    assert all(0.5 < score < 0.95 for score in scores) and 0.65 < mean(scores) < 0.85


def test_fingerprint_covers_suffix_after_frequently_repeated_phrase(spark):
    # The numbered lines and zero-byte padding are synthetic.
    rng, pairs = random.Random(4), []
    for phrase in [*(generate_text(rng, 8) for _ in range(12)), "\0" * 40]:
        prefix = "".join(f"{i} {phrase}\n" for i in range(300))
        pairs.append(
            (prefix + generate_text(rng, 800), prefix + generate_text(rng, 800))
        )
    assert all(0 < score < 0.9 for score in compute_similarities(spark, pairs))
    fingerprints = (
        create_small_dataframe(spark, pairs, "a string, b string")
        .select(piecewise_hash("a"))
        .collect()
    )
    assert all(len(fingerprint) < 280 for (fingerprint,) in fingerprints)


def test_similarity_edge_cases(spark):
    long_text = generate_text(random.Random(2), 5000)
    pairs = [
        (None, ""),
        ("a", "a"),
        ("ab" * 500_000, "ab" * 500_000),
        ("", long_text),
        (long_text[:300], long_text),
        ("", "a"),
    ]
    assert compute_similarities(spark, pairs) == [1, 1, 1, 0, 0, 0]


def test_signatures_are_compared_at_their_common_block_size(spark):
    pairs = [
        ("4:ABCDEFGH:WXYZ", "8:WXYQ:MN"),
        ("4:ABCD:WX", "4:ABCE:YZ"),
        ("4:AB:AB", "16:AB:AB"),
        (None, "1::"),
    ]
    rows = (
        create_small_dataframe(spark, pairs, "a string, b string")
        .select(fingerprint_similarity("a", "b"))
        .collect()
    )
    assert [score for (score,) in rows] == [0.75, 0.75, 0, None]
