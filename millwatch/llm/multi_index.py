"""Approximate maximum inner product search with an inverted multi-index.

Each half of a vector is quantized separately, assigning the vector to one of K^2 cells. A query probes
cells in order of summed distance until it has enough candidates, which are then reranked exactly.

Adjacent cells are grouped into shards of bounded size, and a large cell is split across several shards.
A query is routed only to the shards that hold its probed cells, and each returns at most k entries.

Both the vector and query tables need ``vec_id`` and ``embedding``; other columns are ignored. A row is
dropped if its id is null, or if its vector is null, is all zeros, has a null or non-finite component, or
does not match the most common dimension in the index. Rows are deduplicated by id, keeping the smallest
vector. Empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    expr,
    forall,
    isnotnull,
    pmod,
    xxhash64,
)

from millwatch.llm.blocks import find_run_offsets, spans_to_indices, rebatch_by_key
from millwatch.llm.frames import broadcast_with_classes, materialize
from millwatch.llm.lookup import lookup_join
from millwatch.llm.quantizer import Quantizer
from millwatch.llm.reranking import (
    Matches,
    VectorBatch,
    find_top_k_matches,
    top_k_per_group,
)
from millwatch.runtime import hash_sample, create_small_dataframe
from millwatch.sources.folders import Folder

# Caps the cell size table, which is collected and broadcast, at 8 MB.
MAX_CENTROIDS = 1024

# Vector components held per task, counted separately for index entries and for queries.
BLOCK_COMPONENTS = 1 << 21

_ENTRIES_PER_CELL = 16
_PROBES_PER_BATCH = 1 << 20
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PARTIAL_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_LAYOUT_SCHEMA = "first array<array<double>>, second array<array<double>>, cell_starts array<long>, shard_size long"


class IndexLayout(NamedTuple):
    """Layout of entries sorted by cell: cell c starts at ``cell_starts[c]``, with ``shard_size`` entries per shard."""

    quantizer: Quantizer
    cell_starts: np.ndarray
    shard_size: int

    def visits(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each non-empty cell, nearest first, with the total number of entries in the preceding cells."""
        starts = memoryview(self.cell_starts)
        n_scanned = 0
        for cell in self.quantizer.traverse(query):
            if size := starts[cell + 1] - starts[cell]:
                yield cell, n_scanned
                n_scanned += size


@dataclass(frozen=True)
class MultiIndex:
    """Index ``entries`` (``vec_id``, ``vector``, ``cell``, ``shard``) and their ``layout`` (None for an empty index)."""

    entries: DataFrame
    layout: Broadcast | None
    dimension: int

    def search(self, queries: DataFrame, k: int, n_candidates: int) -> DataFrame:
        """Return the top ``k`` matches for each query among at least ``n_candidates`` candidates.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ranks start at 1, ties are
        broken by smallest id, and the entry with the query's own id is excluded. Scores are double-precision
        inner products of the original vectors.
        """
        if self.layout is None:
            return create_small_dataframe(queries.sparkSession, [], _RESULT_SCHEMA)
        queries = materialize(_clean_vectors(queries, self.dimension), "queries")
        n_blocks = queries.count() * self.dimension // BLOCK_COMPONENTS + 1
        queries = queries.repartition(
            max(n_blocks, queries.sparkSession.sparkContext.defaultParallelism)
        )
        route = partial(
            _route_queries, layout=self.layout, n_candidates=max(n_candidates, k + 1)
        )
        schema = f"vec_id long, vector {dict(queries.dtypes)['vector']}, shard long, cells array<int>"
        probes = materialize(queries.mapInArrow(route, schema), "probes")

        # Salt the probes and replicate each shard once per block of queries routed to it.
        n_copies = ceil(F.sum(F.size("cells") + self.dimension) / BLOCK_COMPONENTS)
        shard_loads = materialize(
            probes.groupBy("shard").agg(n_copies.alias("n_copies")), "shard-loads"
        )
        salted_probes = lookup_join(probes, shard_loads, "shard").withColumn(
            "copy", pmod(xxhash64("vec_id"), "n_copies")
        )
        replicated_entries = self.entries.join(shard_loads, "shard").withColumn(
            "copy", expr("explode(sequence(0, n_copies - 1))")
        )
        salted_probes, replicated_entries = (
            df.drop("n_copies").groupBy("shard", "copy")
            for df in (salted_probes, replicated_entries)
        )
        partial_results = salted_probes.cogroup(replicated_entries).applyInArrow(
            lambda left, right: _search_shard(left, right, k), _PARTIAL_SCHEMA
        )
        return _merge_top_k(partial_results, k)

    def candidates_for_recall(
        self, queries: DataFrame, k: int, recall: float, n_sample_queries: int = 200
    ) -> int:
        """Estimate the ``n_candidates`` that :meth:`search` needs to reach the target ``recall``.

        Recall is measured against brute-force search on a hash sample of up to ``n_sample_queries`` queries.
        The fraction of the index to scan depends on how clustered it is, so a fixed fraction would not work.
        """
        sample = hash_sample(
            _clean_vectors(queries, self.dimension), "vec_id", n_sample_queries
        ).toArrow()
        if self.layout is None or not len(sample):
            return 0
        sample = VectorBatch.of(sample)
        scan = partial(
            _brute_force_search,
            queries=broadcast_with_classes(queries.sparkSession, sample),
            k=k,
        )
        ground_truth = broadcast(
            _merge_top_k(
                self.entries.select("vec_id", "vector").mapInArrow(
                    scan, _PARTIAL_SCHEMA
                ),
                k,
            )
        )
        cells_by_query = dict(
            self.entries.join(ground_truth, "vec_id")
            .groupBy("query_id")
            .agg(collect_list("cell"))
            .collect()
        )
        depths = [
            depth
            for query_id, query in zip(sample.ids.tolist(), sample.values)
            for depth in _compute_probe_depths(
                self.layout.value, query, cells_by_query.get(query_id, [])
            )
        ]
        return int(np.quantile(depths, recall, method="higher")) + 1 if depths else 0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``entries`` and ``layout`` tables to a new folder. Loading fails if ``layout`` is missing."""
        layouts = []
        if self.layout is not None:
            (first, second), cell_starts, shard_size = self.layout.value
            layouts.append((first.tolist(), second.tolist(), cell_starts, shard_size))
        self.entries.write.parquet(f"{path}/entries")
        create_small_dataframe(spark, layouts, _LAYOUT_SCHEMA).write.parquet(
            f"{path}/layout"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MultiIndex:
        folder = Folder(spark, path)
        entries, layouts = (
            spark.read.parquet((folder / name).literal_path)
            for name in ("entries", "layout")
        )
        if (layout_row := layouts.first()) is None:
            return cls(entries, None, 0)
        quantizer = Quantizer(np.array(layout_row.first), np.array(layout_row.second))
        layout = IndexLayout(
            quantizer, np.array(layout_row.cell_starts, np.int64), layout_row.shard_size
        )
        return cls(
            entries,
            broadcast_with_classes(spark, layout),
            sum(codebook.shape[1] for codebook in quantizer),
        )


def build_index(
    vectors: DataFrame,
    n_centroids: int | None = None,
    max_sample_components: int = 1 << 22,
) -> MultiIndex:
    """Index all valid rows, fitting the codebooks on a sample of at most ``max_sample_components`` components.

    ``n_centroids`` is per codebook, and by default grows with the square root of the row count.
    """
    spark = vectors.sparkSession
    length_counts = _finite(vectors).groupBy(F.size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return MultiIndex(_finite(vectors), None, 0)
    dimension, n_rows = most_common
    valid_df = materialize(_clean_vectors(vectors, dimension), "vectors")

    n_centroids = min(
        n_centroids or max(math.isqrt(n_rows // _ENTRIES_PER_CELL), 16), MAX_CENTROIDS
    )
    n_sampled = max(min(max_sample_components // dimension, 256 * n_centroids), 1)
    quantizer = Quantizer.fit(
        VectorBatch.of(hash_sample(valid_df, "vec_id", n_sampled).toArrow()).values,
        n_centroids,
    )

    @arrow_udf("long")
    def assign_cell(vec_id: pa.Array, vector: pa.Array) -> pa.Array:
        return pa.array(
            quantizer.cells(
                VectorBatch.of(pa.table({"vec_id": vec_id, "vector": vector})).values
            )
        )

    entries = materialize(
        valid_df.withColumn("cell", assign_cell("vec_id", "vector")), "multi-index"
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.bincount(
        cell_counts["cell"].to_numpy() + 1,
        cell_counts["count"].to_numpy(),
        quantizer.n_cells + 1,
    )
    cell_starts = np.cumsum(sizes.astype(np.int64))
    entries_per_core = math.ceil(
        cell_starts[-1] / spark.sparkContext.defaultParallelism
    )
    shard_size = min(max(BLOCK_COMPONENTS // dimension, 1), entries_per_core)
    layout = broadcast_with_classes(
        spark, IndexLayout(quantizer, cell_starts, shard_size)
    )

    @arrow_udf("long")
    def assign_shard(cell: pa.Array, id_hash: pa.Array) -> pa.Array:
        start, end = (
            layout.value.cell_starts[cell.to_numpy() + step] for step in (0, 1)
        )
        return pa.array((start + id_hash.to_numpy() % (end - start)) // shard_size)

    return MultiIndex(
        entries.withColumn("shard", assign_shard("cell", xxhash64("vec_id"))),
        layout,
        dimension,
    )


def _finite(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return df.filter(is_valid).select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )


def _clean_vectors(df: DataFrame, dimension: int) -> DataFrame:
    return (
        _finite(df)
        .filter(F.size("vector") == dimension)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _compute_probe_depths(
    layout: IndexLayout, query: np.ndarray, cells: list[int]
) -> list[int]:
    """Return the number of entries the query scans before reaching each of ``cells``."""
    remaining_cells, depth_by_cell = set(cells), {}
    probe_order = layout.visits(query)
    while remaining_cells:
        cell, depth_by_cell[cell] = next(probe_order)
        remaining_cells.discard(cell)
    return [depth_by_cell[cell] for cell in cells]


def _route_queries(
    batches: Iterator[pa.RecordBatch], layout: Broadcast, n_candidates: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, listing the cells to probe in that shard."""
    for batch in filter(len, batches):
        probes, n_buffered = [], 0
        for row, query in enumerate(VectorBatch.of(batch).values):
            shards, cells = _select_probe_cells(layout.value, query, n_candidates)
            probes.append(
                pa.record_batch(
                    {"row": np.full(len(shards), row), "shard": shards, "cells": cells}
                )
            )
            n_buffered += len(cells.values) + len(shards) * len(query)
            if n_buffered >= _PROBES_PER_BATCH or row == len(batch) - 1:
                rows, shards, cells = pa.concat_batches(probes).columns
                yield batch.take(rows).append_column("shard", shards).append_column(
                    "cells", cells
                )
                probes, n_buffered = [], 0


def _select_probe_cells(
    layout: IndexLayout, query: np.ndarray, n_candidates: int
) -> tuple[np.ndarray, pa.ListArray]:
    probed_cells = []
    for cell, n_scanned in layout.visits(query):
        if n_scanned >= n_candidates:
            break
        probed_cells.append(cell)
    cells = np.sort(np.array(probed_cells, np.int32))
    first_shards = layout.cell_starts[cells] // layout.shard_size
    n_shards = (
        (layout.cell_starts[cells + 1] - 1) // layout.shard_size - first_shards + 1
    )
    shards = spans_to_indices(first_shards, n_shards)
    offsets = find_run_offsets(shards)
    return shards[offsets[:-1]], pa.ListArray.from_arrays(
        offsets, np.repeat(cells, n_shards)
    )


def _search_shard(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    if not (len(probes) and len(entries)):
        empty = np.empty(0, np.int64)
        return pa.table(
            _build_partial_results(empty, empty, Matches(empty, empty, np.empty(0)))
        )
    entries = entries.sort_by("cell")
    queries = VectorBatch.of(probes)
    candidates = VectorBatch.of(entries)
    entry_cells = entries["cell"].to_numpy()
    probed_cells = pc.list_flatten(probes["cells"]).to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[order]
    query_rows = pc.list_parent_indices(probes["cells"]).to_numpy()[order]
    offsets = find_run_offsets(entry_cells)
    cells = entry_cells[offsets[:-1]]
    cell_ranges = zip(
        probed_cells.searchsorted(cells),
        probed_cells.searchsorted(cells, "right"),
        pairwise(offsets),
    )
    blocks = (
        (query_rows[start:end], slice(*span))
        for start, end, span in cell_ranges
        if start < end
    )
    return pa.table(
        _build_partial_results(
            queries.ids,
            candidates.ids,
            find_top_k_matches(queries, candidates, blocks, k),
        )
    )


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    for candidates in map(VectorBatch.of, filter(len, batches)):
        all_pairs = [(np.arange(len(queries.value.ids)), slice(0, len(candidates.ids)))]
        yield _build_partial_results(
            queries.value.ids,
            candidates.ids,
            find_top_k_matches(queries.value, candidates, all_pairs, k),
        )


def _build_partial_results(
    query_ids: np.ndarray, vec_ids: np.ndarray, matches: Matches
) -> pa.RecordBatch:
    offsets = find_run_offsets(matches.queries)
    return pa.record_batch(
        {
            "query_id": query_ids[matches.queries[offsets[:-1]]],
            "vec_ids": pa.ListArray.from_arrays(offsets, vec_ids[matches.candidates]),
            "scores": pa.ListArray.from_arrays(offsets, matches.scores),
        }
    )


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "query_id"):
            query_ids = (
                batch["query_id"]
                .take(pc.list_parent_indices(batch["scores"]))
                .to_numpy()
            )
            vec_ids, scores = (
                batch[name].flatten().to_numpy() for name in ("vec_ids", "scores")
            )
            top_indices, ranks = top_k_per_group(query_ids, scores, vec_ids, k)
            columns = [
                query_ids[top_indices],
                ranks.astype(np.int32) + 1,
                vec_ids[top_indices],
                scores[top_indices],
            ]
            yield pa.record_batch(columns, ["query_id", "rank", "vec_id", "score"])

    return (
        partial_results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, _RESULT_SCHEMA)
    )
