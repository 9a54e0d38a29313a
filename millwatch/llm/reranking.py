"""Exact top-k reranking by inner product, computed over blocks of queries and candidates."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millwatch.llm.blocks import find_run_offsets

_PAIRS_PER_BLOCK = 1 << 19

# Conservative per-dimension bound on the relative rounding error of an inner product.
_DOT_ERROR_BOUND = 1e-14


class VectorBatch(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> VectorBatch:
        """Convert the ``vec_id`` and ``vector`` columns of a non-empty Arrow batch or table to NumPy arrays."""
        values = np.asarray(pc.list_flatten(batch["vector"]), np.float64)
        return cls(batch["vec_id"].to_numpy(), values.reshape(len(batch), -1))


class Matches(NamedTuple):
    """Scored query-candidate pairs, identified by row index."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray


def top_k_per_group(
    group_keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of the top ``k`` scores per group, breaking ties by smallest id."""
    order = np.lexsort((ids, -scores, group_keys))
    offsets = find_run_offsets(group_keys[order])
    ranks = np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets))
    return order[ranks < k], ranks[ranks < k]


def find_top_k_matches(
    queries: VectorBatch,
    candidates: VectorBatch,
    blocks: Iterable[tuple[np.ndarray, slice]],
    k: int,
) -> Matches:
    """Return each query's top ``k`` candidates within ``blocks``, excluding those with the query's own id.

    Each block pairs query row indices with a slice of candidates. Matrix multiplication produces a
    shortlist. Its rounding error depends on a vector's position in the matrix, so the shortlist also keeps
    candidates within rounding tolerance of the query's k-th best score. Final scores are then summed in
    a fixed order so that identical vectors tie exactly.
    """
    dimension = queries.values.shape[1]
    tolerance = (
        _DOT_ERROR_BOUND
        * dimension
        * np.abs(queries.values).sum(axis=1)
        * np.abs(candidates.values).max()
    )
    top_scores = np.full((len(queries.ids), k), -np.inf)
    top_matches = Matches(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
    shortlist, n_shortlisted = [], 0

    def rerank_shortlist() -> Matches:
        rows, columns, approx_scores = map(np.concatenate, zip(top_matches, *shortlist))
        meets_cutoff = approx_scores >= top_scores[rows, 0] - 2 * tolerance[rows]
        rows = rows[meets_cutoff]
        columns = columns[meets_cutoff]
        scores = np.zeros(len(rows))
        for query_component, candidate_component in zip(
            queries.values.T, candidates.values.T
        ):
            scores += query_component[rows] * candidate_component[columns]
        top_indices, _ = top_k_per_group(rows, scores, candidates.ids[columns], k)
        return Matches(rows[top_indices], columns[top_indices], scores[top_indices])

    for query_rows, span in blocks:
        n_rows = max(_PAIRS_PER_BLOCK // (span.stop - span.start), 1)
        for rows in np.split(query_rows, range(n_rows, len(query_rows), n_rows)):
            approx_scores = queries.values[rows] @ candidates.values[span].T
            is_self_match = queries.ids[rows, None] == candidates.ids[span]
            approx_scores[is_self_match] = -np.inf
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], approx_scores]), -k, axis=1
            )[:, -k:]
            i, j = np.nonzero(
                (approx_scores >= (top_scores[rows, 0] - tolerance[rows])[:, None])
                & ~is_self_match
            )
            shortlist.append(Matches(rows[i], span.start + j, approx_scores[i, j]))
            if (n_shortlisted := n_shortlisted + len(i)) > _PAIRS_PER_BLOCK + len(
                top_matches.scores
            ):
                top_matches, shortlist, n_shortlisted = rerank_shortlist(), [], 0
    return rerank_shortlist()
