"""Tests for SimHash near-duplicate grouping, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from millwatch.llm import jobs
from millwatch.llm.components import find_component_roots
from millwatch.llm.simhash import (
    build_block_masks,
    build_candidate_tiles,
    drop_near_duplicates,
    find_spanning_edges,
)
from millwatch.runtime import create_small_dataframe
from tests.brute_force import group_by
from tests.compare import assert_same_rows
from tests.llm.corpora import split_words


def fingerprint(text) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1 if words else 0))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    roots = {}
    for root in sorted(set(fingerprints)):
        stack = [] if root in roots else [root]
        roots.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbours = {
                other
                for other in fingerprints
                if ((node ^ other) % 2**64).bit_count() <= 4
            } - roots.keys()
            roots |= dict.fromkeys(neighbours, root)
            stack += neighbours
    return roots


def group_near_duplicates(docs) -> list[list[tuple]]:
    fingerprints = [(doc.doc_id, fingerprint(doc.text)) for doc in docs]
    roots = find_connected_components([value for _, value in fingerprints])
    return list(group_by(fingerprints, lambda row: roots[row[1]]).values())


def first_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def test_groups_match_brute_force(spark, corpus):
    groups = group_near_duplicates(corpus.rows())
    expected = [
        (doc_id, f"{value:016x}", first_id(group))
        for group in groups
        for doc_id, value in group
    ]
    assert_same_rows(jobs.simhash_groups(spark, corpus.dir), expected)


def test_dedup_keeps_one_unmodified_row_per_group(spark, awkward_corpus):
    docs = jobs.read_corpus_table(spark, awkward_corpus.dir)
    deduped = drop_near_duplicates(docs).collect()
    assert_same_rows(
        [(row.doc_id,) for row in deduped],
        [(first_id(group),) for group in group_near_duplicates(docs.collect())],
    )
    assert set(deduped) <= set(docs.collect())


@pytest.mark.parametrize("slice_size", [16, 1], ids=["tiled", "split"])
def test_oversized_buckets_preserve_connected_components(spark, slice_size):
    rng = random.Random(3)
    base_hash = rng.getrandbits(64)
    variants = {
        base_hash
        ^ sum(1 << bit for bit in rng.sample(range(30, 64), rng.randint(3, 8)))
        for _ in range(400)
    }
    signed = [value - 2**63 for value in variants]
    fingerprints = create_small_dataframe(
        spark, [(value,) for value in signed], "fingerprint long"
    )
    expected = [
        (node, root)
        for node, root in find_connected_components(signed).items()
        if node != root
    ]
    assert 50 < len(expected) < 350
    assert_same_rows(
        find_component_roots(find_spanning_edges(fingerprints, slice_size=slice_size)),
        expected,
    )


def test_replication_factor_is_independent_of_bucket_size(spark):
    def compute_replication_factor(n_fingerprints: int) -> float:
        shared_block_hash = xxhash64("id").bitwiseOR(
            build_block_masks(n_fingerprints, 4)[0]
        )
        fingerprints = spark.range(n_fingerprints).select(
            shared_block_hash.alias("fingerprint")
        )
        return (
            build_candidate_tiles(fingerprints, 4, slice_size=64).count()
            / n_fingerprints
        )

    assert (
        compute_replication_factor(2000) == compute_replication_factor(20_000) == 4 + 5
    )


def test_long_path_forms_one_component(spark):
    nodes = random.Random(4).sample(range(1000), 40)
    edges = create_small_dataframe(
        spark,
        [*zip(nodes, nodes[1:]), (2000, 2000), (3001, 3000), (3000, 3001)],
        "a long, b long",
    )
    assert_same_rows(
        find_component_roots(edges),
        [(node, min(nodes)) for node in sorted(nodes)[1:]] + [(3001, 3000)],
    )


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(1000, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_near_duplicates_match_under_some_mask_at_every_scale(n_fingerprints, n_masks):
    masks = build_block_masks(n_fingerprints, 4)
    rng = random.Random(5)
    assert len(masks) == n_masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
