"""Tests for source mixing, checked against a reference implementation of capped target allocation."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from millwatch.llm import jobs
from millwatch.llm.mixing import weights_by_source, plan_mix
from millwatch.runtime import create_small_dataframe
from tests.brute_force import group_by
from tests.compare import assert_same_rows
from tests.llm.corpora import split_words


def compute_mixing_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped, remaining_budget = (
            sizes.keys() - capped.keys(),
            1.5 * sizes.total() - sum(capped.values()),
        )
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_its_target(spark, corpus):
    docs, sizes = corpus.rows(), Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    targets = compute_mixing_targets(sizes)
    rows = jobs.source_mix(spark, corpus.dir).collect()
    expected = [
        (doc.doc_id, len(split_words(doc.text)), sizes[doc.source], targets[doc.source])
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, group in group_by(rows, lambda row: row.source).items():
        max_doc_size = max(row.size for row in group)
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max_doc_size / 2 + 0.5
        )


def test_smaller_mixes_are_subsets_of_larger_ones_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 3), rng.choice(["a", "a", "a", "b", None]))
        for doc_id in range(20_000)
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    weights = {"a": 3, None: 1}
    total_words = sum(len(split_words(text)) for _, text, _ in rows)
    mix = plan_mix(docs, weights_by_source(weights), [0.1, 0.5, 1.2], max_epochs=3)
    small, medium, large = (
        Counter(mix.take(docs, budget).collect()) for budget in (0.1, 0.5, 1.2)
    )
    assert small < medium < large
    for source, share in (("a", 0.75), (None, 0.25), ("b", 0)):
        sampled_words = sum(
            len(split_words(row.text))
            for row in large.elements()
            if row.source == source
        )
        assert abs(sampled_words - 1.2 * total_words * share) <= 2
    repartitioned_mix = plan_mix(
        docs.repartition(3), weights_by_source(weights), [0.5], max_epochs=3
    )
    assert Counter(repartitioned_mix.take(docs, 0.5).collect()) == medium
    with pytest.raises(ValueError, match="planned for"):
        mix.take(docs, 0.7)


def test_duplicate_rows_are_sampled_only_up_to_target(spark):
    rows = (
        [(7, "one row", "a")] * 900
        + [(None, "no id", None)] * 500
        + [(doc_id, "a text", "a") for doc_id in range(100)]
    )
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    mix = plan_mix(docs, weights_by_source({"a": 2, None: 1}), [0.5, 1.3], max_epochs=2)
    for budget in mix.budgets:
        counts_by_source = Counter(
            row.source for row in mix.take(docs, budget).collect()
        )
        assert counts_by_source == {"a": 1000 * budget, None: 500 * budget}
    assert Counter(row.copies for row in mix.report(1.3).collect()) == {1: 1050, 2: 450}


def test_sampling_runs_in_jvm_without_sort_or_shuffle(spark, awkward_corpus, capsys):
    docs = jobs.read_corpus_table(spark, awkward_corpus.dir)
    mix = jobs.plan_production_mix(docs)
    sampled = mix.take(docs, jobs.MIX_BUDGET)
    sampled.explain()
    assert not re.search("Python|Arrow|Sort|hashpartitioning", capsys.readouterr().out)
    assert sampled.columns == docs.columns
    expected = [
        (row.doc_id,)
        for row in mix.report(jobs.MIX_BUDGET).collect()
        for _ in range(row.copies)
    ]
    assert_same_rows(sampled.select("doc_id"), expected)
