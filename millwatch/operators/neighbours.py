"""An exact nearest-neighbour join between two arbitrarily large sets of readings.

A k-d tree partitions the reference readings into small cells. Each query first searches its own cell
to get an upper bound on its neighbours' distance, then searches only the other cells within that radius.
Cells with many reference readings or many queries are split into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from millwatch.operators import kd_tree, kernels
from millwatch.runtime import checkpoint_to_shared_folder, hash_sample

CELL_ROWS = 2048

# Maximum number of rows from each side (query and reference) that a task holds at once.
TILE_ROWS = 32_768

# Caps the sample at a million points, and the broadcast tree and tile table at 15 MB.
_MAX_DEPTH = 16
_SAMPLES_PER_CELL = 16
_QUERY_BATCH_SIZE = 256


def find_nearest_neighbours(
    queries: DataFrame,
    reference: DataFrame,
    features: Sequence[str],
    n: int,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find each query's ``n`` nearest ``reference`` rows by Euclidean distance, breaking ties by lowest ``reading_id``.

    All ``features`` must be finite, and the other columns of ``queries`` form the query key. The result has
    that key, a 1-based ``match_rank``, the non-feature columns of ``reference``, and ``match_distance``.
    """
    query_key, reference_cols = (
        [name for name in df.columns if name not in features]
        for df in (queries, reference)
    )
    reference = checkpoint_to_shared_folder(
        _top_n_per_group(reference, features, ["reading_id"], n).drop("match_rank")
    )
    depth = min((reference.count() // cell_rows).bit_length(), _MAX_DEPTH)
    sample = (
        hash_sample(reference, "reading_id", _SAMPLES_PER_CELL << depth)
        .select(*features)
        .toArrow()
    )
    tree = kd_tree.KDTree.of_sample(kernels.as_matrix(sample.columns), depth)

    @arrow_udf("bigint")
    def assign_cell(*coordinates: pa.Array) -> pa.Array:
        return pa.array(tree.cells(kernels.as_matrix(coordinates)))

    reference = checkpoint_to_shared_folder(
        reference.withColumn("cell", assign_cell(*features))
    )
    cells, *bounds = (
        reference.groupBy("cell")
        .agg(*map(F.min, features), *map(F.max, features))
        .toArrow()
        .columns
    )
    boxes = kd_tree.BoundingBoxes.around(
        tree.n_cells, cells.to_numpy(), *np.hsplit(kernels.as_matrix(bounds), 2)
    )

    def expand_to_nearby_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_QUERY_BATCH_SIZE):
                points = kernels.as_matrix([chunk[name] for name in features])
                row_indices, candidate_cells = boxes.within_reach(
                    points, chunk["reach"].to_numpy()
                )
                is_other_cell = candidate_cells != tree.cells(points)[row_indices]
                yield chunk.drop_columns("reach").take(
                    row_indices[is_other_cell]
                ).append_column("cell", candidate_cells[is_other_cell])

    cell_queries = checkpoint_to_shared_folder(
        queries.select(*query_key, *features).withColumn("cell", assign_cell(*features))
    )
    sort_keys = ["match_distance", "reading_id"]
    same_cell_matches = checkpoint_to_shared_folder(
        _top_n_per_group(
            _search_cells(cell_queries, reference, features, n, tile_rows),
            query_key,
            sort_keys,
            n,
        )
    )
    search_radii = same_cell_matches.filter(col("match_rank") == n).select(
        *query_key, col("match_distance").alias("reach")
    )
    radius_queries = (
        cell_queries.drop("cell")
        .join(search_radii, query_key, "left")
        .fillna({"reach": np.inf})
    )
    other_cell_matches = _search_cells(
        checkpoint_to_shared_folder(
            radius_queries.mapInArrow(expand_to_nearby_cells, cell_queries.schema)
        ),
        reference,
        features,
        n,
        tile_rows,
    )
    matches = _top_n_per_group(
        same_cell_matches.drop("match_rank").unionByName(other_cell_matches),
        query_key,
        sort_keys,
        n,
    )
    return matches.select(*query_key, "match_rank", *reference_cols, "match_distance")


def _top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], sort_keys: Sequence[str], n: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_keys))
    return df.withColumn("match_rank", rank).filter(col("match_rank") <= n)


def _search_cells(
    cell_queries: DataFrame,
    reference: DataFrame,
    features: Sequence[str],
    n: int,
    tile_rows: int,
) -> DataFrame:
    """For each (query, ``cell``) pair, find the ``n`` nearest reference readings in each tile of that cell."""
    query_key, reference_cols = (
        df.drop("cell", *features).columns for df in (cell_queries, reference)
    )

    def count_splits(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / tile_rows).alias(output_col))

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    tiles = broadcast(
        count_splits(cell_queries, "n_rows").join(
            count_splits(reference, "n_columns"), "cell"
        )
    )
    tiled_queries = cell_queries.join(tiles, "cell").withColumn(
        "row", pmod(xxhash64(*query_key), "n_rows")
    )
    tiled_reference = reference.join(tiles, "cell").withColumn(
        "column", pmod(xxhash64("reading_id"), "n_columns")
    )
    tiled_queries = tiled_queries.select(
        *cell_queries.columns, "row", explode_range("n_columns").alias("column")
    )
    tiled_reference = tiled_reference.select(
        *reference.columns, explode_range("n_rows").alias("row"), "column"
    )
    by_tile = tiled_queries.groupBy("cell", "row", "column").cogroup(
        tiled_reference.groupBy("cell", "row", "column")
    )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("reading_id")
        query_points, candidate_points = (
            kernels.as_matrix([table[name] for name in features])
            for table in (queries, candidates)
        )
        indices, distances = kd_tree.find_nearest_neighbors(
            query_points, candidate_points, n
        )
        left = queries.select(query_key).take(
            np.repeat(np.arange(len(queries)), indices.shape[1])
        )
        right = candidates.select(reference_cols).take(indices.ravel())
        return pa.table(
            [*left.columns, *right.columns, distances.ravel()],
            [*query_key, *reference_cols, "match_distance"],
        )

    schema = StructType(
        [
            *cell_queries.select(*query_key).schema,
            *reference.select(*reference_cols).schema,
        ]
    )
    return by_tile.applyInArrow(search_tile, schema.add("match_distance", DoubleType()))
