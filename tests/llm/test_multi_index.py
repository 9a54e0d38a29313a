"""Tests for inverted multi-index search, checked against brute-force search."""

from __future__ import annotations

import math
from statistics import mode

import numpy as np
from pyspark.sql import functions as F

from millwatch.llm import jobs, multi_index
from millwatch.llm.quantizer import Quantizer
from millwatch.runtime import create_small_dataframe
from tests.brute_force import group_by
from tests.compare import assert_same_rows


def compute_inner_products(corpus) -> dict[int, dict[int, float]]:
    """Return each query's inner product with every other valid vector."""
    rows = [
        row
        for row in corpus.rows("embeddings")
        if row.vec_id is not None and any(row.embedding or [])
    ]
    rows = [
        row
        for row in rows
        if all(x is not None and math.isfinite(x) for x in row.embedding)
    ]
    dim = mode([0, *(len(row.embedding) for row in rows)])
    vectors = {row.vec_id: row.embedding for row in rows if len(row.embedding) == dim}
    return {
        query_id: {
            vec_id: math.sumprod(query, vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        for query_id, query in vectors.items()
        if query_id % 20 == 0
    }


def top_scoring_ids(scores: dict[int, float]) -> list[int]:
    return sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:20]


def test_recall_is_at_least_90_percent_and_scores_are_exact(spark, corpus):
    ground_truth = compute_inner_products(corpus)
    results = group_by(
        sorted(jobs.nearest_embeddings(spark, corpus.dir).collect()),
        lambda row: row.query_id,
    )
    assert results.keys() == ground_truth.keys()
    n_recalled = 0
    for query_id, rows in results.items():
        scores = {row.vec_id: ground_truth[query_id][row.vec_id] for row in rows}
        assert_same_rows(
            rows,
            [
                (query_id, rank, vec_id, scores[vec_id])
                for rank, vec_id in enumerate(top_scoring_ids(scores), 1)
            ],
        )
        assert len(rows) == 20
        n_recalled += len(scores.keys() & top_scoring_ids(ground_truth[query_id]))
    assert n_recalled >= 0.9 * 20 * len(ground_truth)


def test_exhaustive_search_is_exact_across_shards_and_query_blocks(
    spark, awkward_corpus, monkeypatch
):
    monkeypatch.setattr(multi_index, "BLOCK_COMPONENTS", 9 * 10)
    vectors = jobs.read_corpus_table(spark, awkward_corpus.dir, "embeddings")
    index = multi_index.build_index(vectors)
    expected = [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in compute_inner_products(awkward_corpus).items()
        for rank, vec_id in enumerate(top_scoring_ids(scores), 1)
    ]
    assert_same_rows(
        index.search(vectors.filter("vec_id % 20 = 0"), 20, n_candidates=10**6),
        expected,
    )
    # Shards must stay small even though a third of the vectors are identical and share one cell.
    assert index.entries.groupBy("shard").count().agg(F.max("count")).first()[0] < 25


def test_clustered_vectors_reach_target_recall_with_few_candidates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + rng.normal(
        scale=0.05, size=(6000, 16)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = create_small_dataframe(
        spark, enumerate(points.tolist()), "vec_id long, embedding array<double>"
    )
    assert (
        multi_index.build_index(vectors, n_centroids=64).candidates_for_recall(
            vectors, 20, 0.95
        )
        < 600
    )


def test_search_with_fewer_than_k_candidates(spark):
    vectors = create_small_dataframe(
        spark,
        [(0, [2.0]), (1, [-1.5]), (2, [3.0])],
        "vec_id long, embedding array<float>",
    )
    results = multi_index.build_index(vectors).search(
        vectors.filter("vec_id = 0"), 20, n_candidates=0
    )
    assert_same_rows(results, [(0, 1, 2, 6.0), (0, 2, 1, -3.0)])


def test_traversal_visits_all_cells_by_descending_inner_product():
    rng = np.random.default_rng(2)
    quantizer = Quantizer(rng.normal(size=(5, 2)), rng.normal(size=(7, 3)))
    query = rng.normal(size=5)
    products = np.add.outer(
        quantizer.first @ query[:2], quantizer.second @ query[2:]
    ).ravel()
    assert list(quantizer.traverse(query)) == np.argsort(-products).tolist()
