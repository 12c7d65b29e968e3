"""Union-find on DataFrames.

A forest is a table that maps each `node` to its `root`, the smallest node in its set. Roots have no row of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.execution import materialize_and_count
from landfall.operators.joins import lookup_join
from landfall.storage import create_empty_df


def create_empty_forest(spark: SparkSession) -> DataFrame:
    """Create a forest in which every node is a singleton set."""
    return create_empty_df(spark, "node long, root long")


def find(df: DataFrame, forest: DataFrame, node_col: str, root_col: str) -> DataFrame:
    """Look up the root of each node in `node_col` and add it as `root_col`."""
    joined = lookup_join(
        df,
        forest.select(F.col("node").alias(node_col), F.col("root").alias(root_col)),
        node_col,
        "left",
    )
    return joined.withColumn(root_col, F.coalesce(root_col, node_col))


def filter_unconnected_pairs(pairs: DataFrame, forest: DataFrame) -> DataFrame:
    """Keep pairs whose nodes `a` and `b` are in different sets, adding `root_a` and `root_b`."""
    pairs_with_roots = find(find(pairs, forest, "a", "root_a"), forest, "b", "root_b")
    return pairs_with_roots.filter(F.col("root_a") != F.col("root_b"))


def union_sets(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the sets containing `a` and `b` for each edge.

    Each iteration attaches every root to its smallest adjacent root, then compresses paths. The number of sets
    with remaining edges at least halves every two iterations.
    """
    while True:
        root_edges = filter_unconnected_pairs(edges, forest).select(
            F.least("root_a", "root_b").alias("a"),
            F.greatest("root_a", "root_b").alias("b"),
        )
        edges, n_edges = materialize_and_count(root_edges.distinct())
        if not n_edges:
            return forest
        new_parents = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        forest = _compress_paths(forest.unionByName(new_parents))


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Replace each node's parent with its grandparent until every node points to a root."""
    n_updated = None
    while n_updated != 0:
        with_grandparents = find(parents, parents, "root", "higher")
        parents, n_updated = materialize_and_count(
            with_grandparents, F.col("higher") != F.col("root")
        )
        parents = parents.select("node", F.col("higher").alias("root"))
    return parents
