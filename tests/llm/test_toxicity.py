"""Tests for the classifier chain on held-out labels. All offensive texts are synthetic."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql.functions import avg

from millwatch.llm import jobs, toxicity
from millwatch.llm.linear import fit_logistic
from millwatch.llm.toxicity import predict_category_probabilities, fit_classifier_chain
from millwatch.runtime import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text


def test_every_row_is_scored(spark, corpus):
    rows = jobs.toxicity_scores(spark, corpus.dir).collect()
    assert_same_rows(
        [(row.doc_id,) for row in rows], [(doc.doc_id,) for doc in corpus.rows()]
    )
    assert all(
        0 <= row.toxic_probability <= 1 and 0 <= row.low_quality_probability <= 1
        for row in rows
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (
        jobs.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    chain = fit_classifier_chain(
        docs, labels.filter("doc_id % 4 != 0"), ["quality", "toxic"]
    )
    is_flagged = (
        predict_category_probabilities(spark, "text", chain)["toxic"]
        > chain.thresholds["toxic"]
    )
    held_out_df = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id").select(
        "toxic", is_flagged.cast("int").alias("flag")
    )
    flag_rate_by_label = dict(held_out_df.groupBy("toxic").agg(avg("flag")).collect())
    assert flag_rate_by_label[1] > 0.8 and flag_rate_by_label[0] < 0.02


def make_labelled_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, insult int, abuse int"
    )


def test_sparsely_labelled_category_learns_from_previous_classifier(spark):
    rng = random.Random(1)
    insults = ["nitwit", "dunce", "buffoon", "halfwit"]
    rows = []
    for i in range(400):
        word = rng.choice(insults) if i % 2 else ""
        # Texts with the last insult have no abuse label, so that word can only be learned through the chain.
        rows.append(
            (
                i,
                f"{generate_text(rng, 12)} {word}",
                i % 2,
                i % 2 if i < 60 and word != insults[-1] else None,
            )
        )
    train_df = make_labelled_df(spark, rows)
    test_df = create_small_dataframe(
        spark, [(f"{generate_text(rng, 12)} {insults[-1]}",)], "text string"
    )
    standalone_prob, chained_prob = (
        test_df.select(
            predict_category_probabilities(
                spark, "text", fit_classifier_chain(train_df, train_df, categories)
            )["abuse"]
        ).first()[0]
        for categories in (["abuse"], ["insult", "abuse"])
    )
    assert chained_prob > 5 * standalone_prob


def test_chained_classifier_is_trained_on_out_of_fold_predictions(spark, monkeypatch):
    rng, fit_calls = random.Random(2), []
    train_df = make_labelled_df(
        spark,
        [(i, generate_text(rng, 30), *[rng.randint(0, 1)] * 2) for i in range(300)],
    )
    monkeypatch.setattr(
        toxicity,
        "fit_logistic",
        lambda *args: fit_calls.append(args) or fit_logistic(*args),
    )
    fit_classifier_chain(train_df, train_df, ["insult", "abuse"])
    first_classifier, (words, inputs, labels, *_) = (
        fit_logistic(*fit_calls[-2]),
        fit_calls[-1],
    )
    # The labels are random: the first classifier can memorize them, but cannot predict them out of fold.
    assert (
        np.corrcoef(first_classifier.probabilities(words, inputs[:, :0]), labels)[0, 1]
        > 0.9
    )
    assert abs(np.corrcoef(inputs[:, 0], labels)[0, 1]) < 0.25


def test_training_sample_respects_row_and_word_limits(spark):
    train_df = make_labelled_df(
        spark,
        [(i, f"{chr(97 + i // 20)}{chr(97 + i % 20)}", i % 2, 0) for i in range(200)],
    )
    for limit in ({"max_rows": 30}, {"max_words": 30}):
        (classifier,) = fit_classifier_chain(
            train_df, train_df, ["insult"], **limit
        ).links
        assert np.count_nonzero(classifier.word_weights) == 30
