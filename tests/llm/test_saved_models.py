"""Tests that models and indexes return the same results after a save/load round trip."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from millwatch.llm.jobs import read_corpus_table
from millwatch.llm.language import LanguageModel, fit_language_model, detect_language
from millwatch.llm.multi_index import MultiIndex, build_index
from millwatch.llm.toxicity import (
    ClassifierChain,
    predict_category_probabilities,
    fit_classifier_chain,
)
from tests.compare import assert_same_rows


@pytest.fixture(params=["sample", "empty"])
def corpus(request):
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "model [1]")


def test_language_model_round_trip(spark, corpus, path):
    docs = read_corpus_table(spark, corpus.dir)
    model = fit_language_model(docs)
    model.save(spark, path)
    prediction_cols = [
        detect_language(spark, "text", detector)
        for detector in (model, LanguageModel.load(spark, path))
    ]
    assert all(
        fitted == loaded for fitted, loaded in docs.select(prediction_cols).collect()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)


def test_classifier_chain_round_trip(spark, corpus, path):
    docs, labels = (
        read_corpus_table(spark, corpus.dir, name) for name in ("documents", "labels")
    )
    chain = fit_classifier_chain(docs, labels, ["toxic", "quality"])
    chain.save(spark, path)
    loaded_chain = ClassifierChain.load(spark, path)
    assert (loaded_chain.categories, loaded_chain.thresholds) == (
        chain.categories,
        chain.thresholds,
    )
    prediction_cols = [
        predict_category_probabilities(spark, "text", model)
        for model in (chain, loaded_chain)
    ]
    assert all(
        fitted == loaded for fitted, loaded in docs.select(prediction_cols).collect()
    )


def test_vector_index_round_trip(spark, corpus, path):
    vectors = read_corpus_table(spark, corpus.dir, "embeddings")
    index = build_index(vectors)
    index.save(spark, path)
    assert_same_rows(
        MultiIndex.load(spark, path).search(vectors, 3, 50),
        index.search(vectors, 3, 50).collect(),
    )
