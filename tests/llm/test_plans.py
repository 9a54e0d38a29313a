"""Scalability tests for the corpus operators: text shuffle counts and partition balance."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from millwatch.llm import jobs
from millwatch.llm.files import read_manifest
from millwatch.llm.frames import range_partition_id
from millwatch.llm.language import fit_language_model, filter_by_language
from millwatch.llm.line_dedup import dedup_lines
from millwatch.llm.packing import pack_pieces
from millwatch.llm.simhash import drop_near_duplicates
from millwatch.llm.token_files import read_token_files, write_token_files
from millwatch.llm.tokens import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.test_packing import contiguous_sequence_lengths


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("operator", [drop_near_duplicates, dedup_lines])
def test_texts_are_shuffled_once(cluster, awkward_corpus, capsys, operator):
    operator(jobs.read_corpus_table(cluster, awkward_corpus.dir)).explain("formatted")
    shuffled_columns = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(
            bool(re.search(r"\b(row|text|valueWithExtremumOrdering)#", names))
            for names in shuffled_columns
        )
        == 1
    )


def test_language_filter_runs_in_one_pass_without_shuffle(
    cluster, awkward_corpus, capsys
):
    docs = jobs.read_corpus_table(cluster, awkward_corpus.dir)
    filter_by_language(docs, fit_language_model(docs)).explain()
    plan = capsys.readouterr().out
    assert plan.count("by_block(") == 1 and "Exchange" not in plan


def test_range_partitions_are_balanced_for_nonuniform_keys(cluster):
    df = cluster.range(20_000).select((col("id") ** 4).alias("key"))
    partition_stats = df.groupBy(range_partition_id(df, col("key"), 8).alias("no")).agg(
        count("*"), F.min("key"), F.max("key")
    )
    partition_ids, sizes, min_keys, max_keys = zip(*sorted(partition_stats.collect()))
    assert partition_ids == tuple(range(8)) and max(sizes) < 1.4 * 2500
    assert all(
        max_key < next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )


@pytest.fixture
def mostly_copies(cluster):
    """Return a DataFrame where half the rows share one id. AQE is disabled so shuffles keep eight partitions."""
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    return cluster.range(0, 8000, 1, 16).selectExpr(
        "if(id % 2 = 0, 4000, id) AS doc_id"
    )


def test_duplicate_pieces_are_packed_deterministically_without_skew(mostly_copies):
    pieces = mostly_copies.withColumn("length", lit(3))
    partitions = pack_pieces(pieces, 12).rdd.glom().collect()
    packed_rows = sum(partitions, [])
    assert max(map(len, partitions)) < 8000 / 3
    assert (
        contiguous_sequence_lengths(
            (row.sequence_id, row.offset, row.length) for row in packed_rows
        )
        == [12] * 2000
    )
    assert_same_rows(pack_pieces(pieces.repartition(3), 12), packed_rows)


def test_duplicate_documents_are_written_without_skew(cluster, mostly_copies, tmp_path):
    docs = mostly_copies.withColumn("text", lit("word"))
    write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 0
    )
    assert (
        read_manifest(cluster, str(tmp_path)).agg(F.max("n_items")).first()[0]
        < 2 * 8000 / 4
    )
    expected = [
        (doc_id, 2 * position)
        for position, (doc_id,) in enumerate(sorted(mostly_copies.collect()))
    ]
    assert_same_rows(
        read_token_files(cluster, str(tmp_path)).select("doc_id", "start"), expected
    )
