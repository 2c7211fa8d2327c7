"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.tables import skew_join_aggregate, stage


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    edges_df = skew_join_aggregate(edges_df, grandparents_df, "parent", "left")
    return edges_df.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    edges_df = skew_join_aggregate(edges_df, _min_parents(edges_df), "node")
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges_df.select(
        node.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.select("node").union(edges_df.select("parent").distinct())
    return endpoints_df.groupBy("node").count().filter("count > 1").count() == 0


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the graph with edges ``(a, b)``.

    The root is the smallest node in its component. Convergence takes O(log n) iterations, or
    O(log^2 n) at worst, where n is the size of the largest component. Each iteration is staged in
    the shared directory. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    edges_df = pairs_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges_df = stage(edges_df.filter("node > parent").distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = stage(_large_star(_small_star(edges_df)), "links")
    return edges_df.withColumnRenamed("parent", "root")
