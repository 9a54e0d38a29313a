"""Tests for writing, reading and indexing WARC archives. All pages and records are synthetic."""

from __future__ import annotations

import gzip
import io
import re
import tracemalloc
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from millwatch.llm import jobs, jobs_sql, loser_tree
from millwatch.llm.capture_index import (
    summarize_capture_histories,
    build_capture_index,
    url_key,
)
from millwatch.llm.files import open_file
from millwatch.llm.warc import find_archives, read_captures, write_archives
from millwatch.llm.warc_records import read_records
from millwatch.runtime import create_small_dataframe
from tests.compare import assert_same_rows

THIRD_PARTY_ARCHIVE = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://example.org/\r\nContent-Length: 22\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nabc\r\n\r\n"
)


def test_records_match_reference_sql_and_are_sorted(spark, corpus):
    rows = jobs.archived_pages(spark, corpus.dir).collect()
    assert_same_rows(
        [row[:5] for row in rows], corpus.sql(jobs_sql.ARCHIVED_RECORDS_SQL)
    )
    assert [row.capture_no for row in rows] == list(range(len(rows)))
    assert [row.url_key for row in rows] == sorted(row.url_key for row in rows)


def test_archives_are_standard_gzip_with_all_payloads_and_resolvable_revisits(
    spark, awkward_corpus, tmp_path
):
    pages = jobs.read_corpus_table(spark, awkward_corpus.dir, "pages")
    captures = read_captures(
        write_archives(pages, str(tmp_path), file_bytes=3000), with_payloads=True
    ).collect()
    assert {row.payload for row in captures} - {None} == {
        (page.html or "").encode() for page in pages.collect()
    }
    for row in captures:
        with open_file(row.archive) as file:
            assert next(read_records(file, row.offset)).http_parts()[1] == (
                row.payload or b""
            )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    referenced_ids = set(re.findall(rb"WARC-Refers-To: (<.*>)", content))
    assert referenced_ids and referenced_ids <= set(
        re.findall(rb"WARC-Record-ID: (<.*>)", content)
    )


def test_skewed_url_spans_range_partitions_and_stays_sorted(spark, tmp_path):
    start = datetime(2025, 3, 9, 6, 58, tzinfo=UTC)
    urls = [
        "http://example.org/hot",
        "https://WWW.example.org/hot/",
        "http://a.example.net/{}",
    ]
    rows = [
        (i, urls[i % 3].format(i), f"v{i % 2}", start + timedelta(seconds=i * 7 % 300))
        for i in range(300)
    ]
    pages = create_small_dataframe(
        spark, rows, "page_id long, url string, html string, fetched timestamp"
    ).repartition(5)
    index = build_capture_index(
        read_captures(write_archives(pages, str(tmp_path), time_column="fetched")), 30
    )
    index_rows = index.select(
        "url_key", "timestamp", spark_partition_id().alias("task")
    ).collect()
    assert index_rows == sorted(index_rows) and len(index_rows) == 300
    assert (
        len({row.task for row in index_rows if row.url_key == "org,example)/hot"}) > 4
    )
    history = summarize_capture_histories(index).filter("n_captures > 1")
    assert_same_rows(
        history, [("org,example)/hot", 100, 200, 2, "20250309065800", "20250309070258")]
    )


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "a b.warc").write_bytes(THIRD_PARTY_ARCHIVE)
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_ARCHIVE * 2))
    captures = read_captures(find_archives(spark, str(tmp_path)), with_payloads=True)
    assert_same_rows(
        captures.select("url", "page_id", "payload"),
        [("http://example.org/", None, b"abc")] * 3,
    )


def make_third_party_record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type:\r\n\tresponse\r\nWARC-Target-URI: <http://example.org/>\r\n"
    return header + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)


def test_reads_folded_headers_bracketed_urls_and_chunked_bodies(spark, tmp_path):
    payloads = {
        b"2;x=y\r\nab\r\nA\r\n\r\n0\r\nfghij\r\n0\r\n\r\n": b"ab\r\n0\r\nfghij",
        b"0\r\n\r\n": b"",
    }
    payloads |= {
        body: body for body in (b"<p>joined already</p>", b"f" * 30 + b"\r\ncut off")
    }
    records = [
        make_third_party_record(
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
        )
        for body in payloads
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    captures = read_captures(find_archives(spark, str(tmp_path)), with_payloads=True)
    assert_same_rows(
        captures.select("url", "payload"),
        [("http://example.org/", body) for body in payloads.values()],
    )


def test_single_member_gzip_archive_is_streamed_with_bounded_memory():
    archive = io.BytesIO(gzip.compress(make_third_party_record(b"x" * 100_000) * 300))
    tracemalloc.start()
    try:
        sizes = [len(record.block) for record in read_records(archive)]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == [100_000] * 300 and peak_bytes < 1_000_000


@pytest.mark.parametrize(
    "damaged",
    [THIRD_PARTY_ARCHIVE[:-9], gzip.compress(THIRD_PARTY_ARCHIVE)[:-9], b"<html>"],
    ids=len,
)
def test_corrupt_archive_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damaged)))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@www2.Example.org:443/A/b/?z=1&a=2#top": "org,example)/a/b?a=2&z=1",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.org./?": "org,example)/",
        None: ")/",
    }
    urls = create_small_dataframe(
        spark, [(url,) for url in expected_keys], "url string"
    )
    assert dict(urls.select("url", url_key("url")).collect()) == expected_keys


@settings(database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree.merge_sorted_runs(runs)) == sorted(
        item for run in runs for item in run
    )
