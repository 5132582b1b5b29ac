"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases
the edge count, and a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tarmac.llm.groups import with_group_minimum
from tarmac.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edge_list`` has two columns of node ids. Edges are treated as undirected. Duplicate edges,
    self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    high = greatest("one", "other").alias("high")
    low = least("one", "other").alias("low")
    edges = materialize(valid_edges.select(high, low).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_minimum(_symmetrize_edges(edges), "node", "neighbour")
    return edges_with_min.filter(col("neighbour") > col("node")).select(
        col("neighbour").alias("high"), least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = with_group_minimum(edges, "high", "low")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    not_converged = (count("*") > 1) & (F.min("neighbour") < col("node"))
    return (
        by_node.agg(not_converged.alias("unsettled")).filter("unsettled").count() == 0
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = [
        struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
        for node, neighbour in (("high", "low"), ("low", "high"))
    ]
    return edges.select(inline(array(*directed_edges)))
