"""Distributed connected components, computed without collecting the edges on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit

from millwatch.llm.frames import materialize
from millwatch.llm.lookup import lookup_join


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is the smallest node in its component.

    ``edges_df`` has two columns, one per endpoint. In each iteration, every node keeps its smallest
    parent, links its other parents to that one, and is repointed to its grandparent, which halves long
    paths (pointer jumping). Iteration stops when every component is a star. The edges of high-degree nodes
    stay distributed across tasks to avoid skew.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges_df = materialize(edges_df.filter("node != parent"), "links")
    while True:
        parent_bounds_df = edges_df.groupBy("node").agg(
            F.min("parent").alias("best"), F.max("parent").alias("worst")
        )
        parents_df = materialize(parent_bounds_df, "parents")
        relinked_df = (
            lookup_join(
                edges_df,
                parents_df.filter("best != worst").select("node", "best"),
                "node",
            )
            .filter("parent != best")
            .select(
                col("parent").alias("node"),
                col("best").alias("parent"),
                lit(True).alias("is_new"),
            )
            .distinct()
        )
        grandparents_df = parents_df.select(
            col("node").alias("best"), col("best").alias("grandparent")
        )
        compressed_df = lookup_join(parents_df, grandparents_df, "best").select(
            "node",
            coalesce("grandparent", "best").alias("parent"),
            isnotnull("grandparent").alias("is_new"),
        )
        edges_df = materialize(compressed_df.unionByName(relinked_df), "links")
        if edges_df.filter("is_new").isEmpty():
            return edges_df.select("node", col("parent").alias("root"))
