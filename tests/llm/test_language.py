"""Tests for language identification on held-out documents and synthetic languages, and for Viterbi decoding."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pytest

from millwatch.llm import jobs
from millwatch.llm.language import (
    fit_language_model,
    filter_by_language,
    detect_language,
)
from millwatch.llm.viterbi import decode_spans
from millwatch.runtime import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import Corpus, generate_text


def is_held_out(doc_id) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark, awkward_corpus):
    return fit_language_model(jobs.read_corpus_table(spark, awkward_corpus.dir))


def test_predicts_known_language_for_every_text_with_letters(spark, corpus):
    docs = corpus.rows()
    rows = jobs.language_predictions(spark, corpus.dir).collect()
    expected = [
        (doc.doc_id, is_held_out(doc.doc_id), not any(map(str.isalpha, doc.text or "")))
        for doc in docs
    ]
    assert_same_rows(
        [(row.doc_id, row.held_out, row.lang_pred == "und") for row in rows], expected
    )
    assert {row.lang_pred for row in rows} <= {doc.lang or "und" for doc in docs}
    assert all(0 <= row.score <= 1 for row in rows)
    ground_truth = {
        (doc.doc_id, doc.lang) for doc in docs if doc.lang and is_held_out(doc.doc_id)
    }
    assert len(
        ground_truth & {(row.doc_id, row.lang_pred) for row in rows}
    ) >= 0.97 * len(ground_truth)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        (
            doc_id,
            generate_text(random.Random(doc_id), 20),
            "secret" if is_held_out(doc_id) else "xx",
        )
        for doc_id in range(20)
    ]
    rows = jobs.language_predictions(
        spark, Corpus.build(tmp_path, documents=docs).dir
    ).collect()
    assert {row.lang_pred for row in rows} == {"xx"}


def test_multilingual_text_is_labelled_per_span(spark, model):
    rng = random.Random(2)
    parts = [
        f"{generate_text(rng, 60)} ach {generate_text(rng, 60)}",
        generate_text(rng, 15, "yy"),
        generate_text(rng, 5, "ru"),
    ]
    text = "🙂 " + ". ".join(parts)
    (prediction,) = (
        create_small_dataframe(spark, [(text,)], "text string")
        .select(detect_language(spark, "text", model))
        .first()
    )
    assert [
        (text[span.start : span.end], span.lang) for span in prediction.spans
    ] == list(zip(parts, ["xx", "yy", "ru"]))
    assert prediction.lang == "xx" and 0.6 < prediction.score < 0.9


def test_texts_without_a_known_language_are_rejected(spark, model):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 9),
        generate_text(rng, 9, "ru"),
        None,
        "",
        "12 34",
        "ไทยเป็นภาษา",
    ]
    docs = create_small_dataframe(spark, enumerate(texts), "doc_id long, text string")
    assert_same_rows(filter_by_language(docs, model), enumerate(texts[:2]))
    assert_same_rows(filter_by_language(docs, model, languages=["ru"]), [(1, texts[1])])


def test_distinguishes_languages_that_differ_only_in_vowel_signs(spark):
    rng = random.Random(4)
    vowel_signs = {"aa": ["\u093e", "\u093f\u0902"], "uu": ["\u0941", "\u0947"]}

    def generate_words(lang: str, n_words: int) -> str:
        syllables = [
            consonant + sign for consonant in "कमरलस" for sign in vowel_signs[lang]
        ]
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))

    train_df = create_small_dataframe(
        spark,
        [(generate_words(lang, 300), lang) for lang in vowel_signs],
        "text string, lang string",
    )
    parts = [generate_words("uu", 20), generate_words("aa", 10)]
    texts = [". ".join(parts), "\u093e 1\u0301\u0301"]
    predictions = create_small_dataframe(spark, zip(texts), "text string").select(
        detect_language(spark, "text", fit_language_model(train_df))
    )
    (mixed,), (only_marks,) = predictions.collect()
    assert [
        (texts[0][span.start : span.end], span.lang) for span in mixed.spans
    ] == list(zip(parts, ["uu", "aa"]))
    assert only_marks.lang == "und"


@pytest.mark.parametrize("n_positions", [1, 64, 65, 700])
@pytest.mark.parametrize("penalty", [1, 6, 500])
def test_decoded_path_score_matches_reference_viterbi(n_positions, penalty):
    rng = np.random.default_rng(n_positions)
    scores = rng.integers(-3, 4, (3, n_positions)).astype(np.float32)
    scores[0, rng.random(n_positions) < 0.05] = -np.inf
    penalties = np.where(rng.random(n_positions) < 0.003, 0, penalty)
    best_scores = scores[:, 0]
    for position in range(1, n_positions):
        best_scores = (
            np.maximum(best_scores, best_scores.max() - penalties[position])
            + scores[:, position]
        )

    starts, labels = decode_spans(scores, penalties)
    path = np.repeat(labels, np.diff(starts, append=n_positions))
    assert (
        scores[path, np.arange(n_positions)].sum() - penalties[starts[1:]].sum()
        == best_scores.max()
    )
    assert set(np.flatnonzero(penalties == 0)) <= set(starts)
