"""Tests for full-corpus and incremental line deduplication. The texts here are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq

from millwatch.llm import jobs, jobs_sql
from millwatch.llm.line_dedup import dedup_batch
from millwatch.llm.line_index import HASH_COLUMNS, LineIndex
from millwatch.runtime import create_small_dataframe
from tests.compare import assert_same_rows


def test_line_dedup_matches_reference_sql(spark, corpus):
    assert_same_rows(
        jobs.repeated_line_removal(spark, corpus.dir),
        corpus.sql(jobs_sql.REPEATED_LINE_REMOVAL_SQL),
    )


def test_incremental_dedup_survives_compactions_restarts_and_retries(
    spark, tmp_path, capsys
):
    index_dir = tmp_path / "it's an index"

    def process_batch(batch_id):
        text = f"line of batch {batch_id}\nLINE OF BATCH {batch_id - 1} \nline of batch 0\nshort"
        docs = create_small_dataframe(
            spark, [(100 - batch_id, text)], "doc_id long, text string"
        )
        return dedup_batch(
            docs, LineIndex(spark, str(index_dir), runs_per_level=2), batch_id
        ).first()

    assert process_batch(0).n_dropped == 0
    for batch_id in [1, 2, 3, 4, 4, 1]:
        assert tuple(process_batch(batch_id)) == (
            100 - batch_id,
            f"line of batch {batch_id}\nshort",
            4,
            2,
        )

    index = LineIndex(spark, str(index_dir))
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (0, 4, 4)]
    assert index.owners().count() == 6
    for file in (index_dir / index.runs()[0].name).glob("*.parquet"):
        hashes = pq.read_table(file)["hash_high"].to_pylist()
        assert hashes == sorted(hashes)
    index.owners(0).hint("merge").join(index.owners(4), HASH_COLUMNS).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not spark.catalog.listTables()
