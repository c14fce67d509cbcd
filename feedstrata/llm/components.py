"""Connected components of a graph with 64-bit integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from feedstrata.operators.skew import HotKeys, join_skewed_left
from feedstrata.storage.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each row of ``edges`` has a ``node`` and a smaller ``other``. Large-star and small-star steps
    alternate until every component is a star (Kiveris et al., 2014). The number of steps is roughly
    logarithmic in the component size, and the edge count never grows. Each step is materialized to
    shared storage and uses sort-merge joins, so the graph never passes through the driver.
    """
    edges = materialize(edges.select("node", "other").distinct(), "links")
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        nodes = symmetric_edges.groupBy("node").agg(
            least(F.min("other"), col("node")).alias("least"),
            count("*").alias("degree"),
        )
        nodes = materialize(nodes, "neighbourhoods")
        if nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty():
            return edges.withColumnRenamed("other", "root")
        edges = materialize(_small_star(_large_star(edges, nodes)), "links")


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge per non-root node, to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    node_stats = nodes.select(col("node").alias("other"), "least", "degree")
    hot_keys = HotKeys.find(node_stats, ["other"], "degree")
    min_neighbours = node_stats.drop("degree").hint("merge")
    joined_df = join_skewed_left(
        edges, min_neighbours, ["other"], ["node"], "inner", hot=hot_keys
    )
    return materialize(
        joined_df.select("node", col("least").alias("other")).distinct(), "links"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("other").alias("least")).hint("merge")
    )
    joined_df = join_skewed_left(edges, min_neighbours, ["node"], ["other"], "inner")
    src_node = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return joined_df.select(
        src_node.alias("node"), col("least").alias("other")
    ).distinct()
