"""Tests that hot keys are spread across tasks when a table is too large to broadcast and AQE is disabled."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, when

from millwatch.llm import jobs
from millwatch.llm.components import find_component_roots
from millwatch.llm.lookup import MAX_BROADCAST_BYTES_SETTING, lookup_join
from millwatch.runtime import create_small_dataframe
from tests.compare import assert_same_rows


@pytest.fixture
def cluster(spark):
    """Return a session with AQE disabled that treats every table as too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "0")
    return session


@pytest.mark.parametrize("hot_key", [4, 5, None], ids=["known", "unknown", "null"])
def test_hot_key_does_not_skew_partitions(cluster, hot_key):
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    df = cluster.range(0, 9000, 1, 8).select("id", join_key.alias("key"))
    lookup = {None: -1} | {key: 10 * key for key in range(0, 1000, 2)}
    joined = lookup_join(
        df,
        create_small_dataframe(cluster, lookup.items(), "key long, value long"),
        "key",
    )
    partitions = joined.rdd.glom().collect()
    assert_same_rows(
        sum(partitions, []), [(*row, lookup.get(row.key)) for row in df.collect()]
    )
    assert max(map(len, partitions)) < 9000 / 8


def test_broadcast_threshold_is_measured_in_bytes(cluster, capsys):
    cluster.conf.set(MAX_BROADCAST_BYTES_SETTING, "1000")
    df = create_small_dataframe(cluster, [("a",)], "key string")
    for key, is_shuffled in (("a", False), ("a" * 1000, True)):
        lookup_join(
            df,
            create_small_dataframe(cluster, [(key, 1)], "key string, value long"),
            "key",
        ).explain()
        assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled


def test_finds_components_when_hub_has_min_or_max_id(cluster):
    edges = [(0, node) for node in range(1, 500)] + [
        (node, 2000) for node in range(1000, 1500)
    ]
    expected = [(node, 0) for node in range(1, 500)] + [
        (node, 1000) for node in [*range(1001, 1500), 2000]
    ]
    assert_same_rows(
        find_component_roots(create_small_dataframe(cluster, edges, "a long, b long")),
        expected,
    )


def test_source_mix_is_identical_with_and_without_broadcast(spark, cluster):
    rows = [
        (i, "w " * (i % 5), [None, "large", f"site-{i % 200}"][i % 3])
        for i in range(1200)
    ]

    def sample_mix(session):
        docs = create_small_dataframe(
            session, rows, "doc_id long, text string, source string"
        )
        return jobs.plan_production_mix(docs).take(docs, jobs.MIX_BUDGET)

    assert_same_rows(sample_mix(cluster), sample_mix(spark).collect())
