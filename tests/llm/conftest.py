from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.llm.corpora import Corpus, make_edge_case_tables


@pytest.fixture(scope="session")
def sample_corpus() -> Corpus:
    return Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> Corpus:
    return Corpus.build(
        tmp_path_factory.mktemp("awkward-corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> Corpus:
    return Corpus.build(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus(request) -> Corpus:
    return request.getfixturevalue(f"{request.param}_corpus")
