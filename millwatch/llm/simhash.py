"""Near-duplicate document detection using SimHash with pigeonhole blocking.

When fingerprints are split into blocks, two that differ in at most d bits differ in at most d blocks.
Candidates are bucketed on every combination of all but d blocks, then verified by Hamming distance.
Identical fingerprints are deduplicated first, and oversized buckets are split recursively on the bits
that vary within them. The remaining candidates are compared in tiles. Each tile emits a spanning forest
instead of all matching pairs, so no task or table grows quadratically with group size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from millwatch.llm.blocks import map_texts, find_run_offsets, rebatch_by_key
from millwatch.llm.components import find_component_roots
from millwatch.llm.frames import document_key, materialize
from millwatch.llm.lookup import lookup_join
from millwatch.operators.skew import join_skewed_groups

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_BITS = 64
_SIGNED_BITS = [1 << bit for bit in range(_BITS - 1)] + [-(1 << (_BITS - 1))]
_SHINGLES_PER_BATCH = 60_000

# Comparing a fingerprint with this many others costs about as much as shuffling it a few more times.
_EXPECTED_BUCKET_SIZE = 256
_MAX_MATCHING_BLOCKS = 4

# Tiling replicates a fingerprint once per slice of its bucket. Above this limit, splitting the bucket is cheaper.
_MAX_SLICES = 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes, including duplicates. Text shorter than ``shingle_words`` words forms
    a single shingle, and null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(compute_fingerprints, text, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``, including duplicates.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints that differ in at most
    ``max_distance`` bits. Rows with a null id are matched normally; a component with only such rows has
    a null id. Columns other than ``doc_id`` and ``text`` are ignored. Empty input yields an empty result.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    members = materialize(
        _assign_components(fingerprints, max_distance), "simhash-members"
    )
    groups = members.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id"), count("*").alias("n_members")
    )
    labelled = join_skewed_groups(members.drop("first"), groups, ["root"], "n_members")
    return join_skewed_groups(fingerprints, labelled, ["fingerprint"], "n_rows").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by row content.
    """
    members = _assign_components(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    canonical_keys = (
        members.groupBy("root").agg(F.min("first").alias("key")).select("key")
    )
    # Cast to the exact type of the stored keys so the join reuses the aggregation's partitioning.
    key = document_key().cast(canonical_keys.schema["key"].dataType)
    rows = docs.select(key.alias("key"), struct("*").alias("row"))
    deduplicated = rows.groupBy("key").agg(
        min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    )
    return deduplicated.join(canonical_keys, "key", "semi").select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, slice_size: int = 1024
) -> DataFrame:
    """Return ``(node, parent)`` edges that span each near-duplicate component of the distinct fingerprints."""
    tiles = (
        build_candidate_tiles(fingerprints, max_distance, slice_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(_build_spanning_forests, max_distance=max_distance),
        "node long, parent long",
    )


def build_candidate_tiles(
    fingerprints: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Return ``(tile, fingerprint)`` rows such that any two fingerprints within ``max_distance`` share a tile.

    A bucket with more than ``slice_size`` fingerprints is hash-partitioned into slices of about that
    size, and each pair of slices forms one tile.
    """
    sliced = reduce(
        DataFrame.unionByName, _buckets_by_depth(fingerprints, max_distance, slice_size)
    ).select(
        "fingerprint",
        "bucket",
        pmod(xxhash64("fingerprint"), "n_slices").alias("own"),
        explode(sequence(lit(0), col("n_slices") - 1)).alias("other"),
    )
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return sliced.select(tile.alias("tile"), "fingerprint")


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more blocks and therefore wider masks, which bounds the number of random collisions
    per fingerprint. The block count does not affect which pairs are found.
    """
    if not 0 <= max_distance <= _BITS // 4:
        raise ValueError(f"max_distance must be between 0 and {_BITS // 4}")
    for n_matching in range(1, _MAX_MATCHING_BLOCKS + 1):
        n_blocks = max_distance + n_matching
        if n_fingerprints >> (_BITS * n_matching // n_blocks) <= _EXPECTED_BUCKET_SIZE:
            break
    blocks = [sum(_SIGNED_BITS[block::n_blocks]) for block in range(n_blocks)]
    return [sum(subset) for subset in combinations(blocks, n_matching)]


def _buckets_by_depth(
    fingerprints: DataFrame, max_distance: int, slice_size: int
) -> Iterator[DataFrame]:
    """Yield, for each split depth, the entries of buckets that need no further splitting, with ``n_slices``.

    The loop terminates because an oversized bucket has more than ``max_distance`` varying bits, so each split leaves fewer.
    """
    entries = _assign_buckets(
        fingerprints,
        [lit(mask) for mask in build_block_masks(fingerprints.count(), max_distance)],
    )
    size = coalesce("count", lit(1))
    is_oversized = size > max(_MAX_SLICES * slice_size, 1 << max_distance)
    while True:
        large_buckets = materialize(
            entries.groupBy("bucket").count().filter(size > slice_size),
            "crowded-buckets",
        )
        entries = lookup_join(entries, large_buckets, "bucket")
        yield entries.filter(~is_oversized).select(
            "fingerprint", "bucket", ceil(size / slice_size).alias("n_slices")
        )
        if large_buckets.filter(is_oversized).isEmpty():
            return
        entries = _split_buckets(
            materialize(
                entries.filter(is_oversized).drop("count"), "oversized-buckets"
            ),
            max_distance + 1,
        )


def _split_buckets(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each bucket's varying bits to blocks round-robin, then rebucket its fingerprints on each block."""
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    varying_bits = F.filter(
        lit(_SIGNED_BITS), lambda bit: bit.bitwiseAND(col("varying")) != 0
    )

    def build_mask(block: int) -> Column:
        block_bits = F.filter(varying_bits, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits, bitwise_not("varying"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    masks = {f"mask_{block}": build_mask(block) for block in range(n_blocks)}
    buckets = materialize(
        entries.groupBy("bucket").agg(varying_mask.alias("varying")).withColumns(masks),
        "bucket-masks",
    )
    return materialize(
        _assign_buckets(
            lookup_join(entries, buckets, "bucket"), list(map(col, masks))
        ).distinct(),
        "split-buckets",
    )


def _assign_buckets(fingerprints: DataFrame, masks: list[Column]) -> DataFrame:
    keys = [xxhash64(mask, col("fingerprint").bitwiseAND(mask)) for mask in masks]
    return fingerprints.select("fingerprint", explode(array(keys)).alias("bucket"))


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(
        document_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
    )
    return materialize(fingerprints, "simhash-documents")


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its smallest document key, row count and component root."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("first"), count("*").alias("n_rows")
    )
    distinct = materialize(distinct, "simhash-fingerprints")
    roots = find_component_roots(
        find_spanning_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while chunk := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges by comparing all pairs within each tile, vectorized across a batch's tiles."""
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        tile_offsets = find_run_offsets(batch["tile"].to_numpy())
        tile_end = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        rows = np.arange(len(fingerprints))
        for gap in range(1, np.diff(tile_offsets).max()):
            rows = rows[rows + gap < tile_end[rows]]
            matches = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + gap]) <= max_distance
            ]
            roots = _union_components(
                roots, node_indices[matches], node_indices[matches + gap]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and return each node's root, the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
