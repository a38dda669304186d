"""Find the connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.operators.tuning import join_skewed
from spotgrid.workspace import checkpoint, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is its component's minimum.

    ``edges`` must have two columns of the same orderable type. Implements the alternating large-star
    and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The iteration count grows with the logarithm of a component's size rather than with its diameter,
    the edge count never grows, and no task collects a node's adjacency list.
    """
    endpoint_columns = edges.columns
    parent_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    parent_edges = checkpoint(parent_edges.filter("node != root").distinct())
    while not _has_converged(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the smallest node in the component of each row's ``node_col``."""
    roots = find_connected_components(edges).select(
        F.col("node").alias(node_col), F.col("root").alias(output_col)
    )
    return df.join(roots, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_skewed(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        join_skewed(edges, _min_neighbours(edges), "node")
        .select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("lowest").alias("root"),
        )
        .filter("node != root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_leaf)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return node_stats.filter("is_leaf = 1 AND links > 1").isEmpty()
