"""Shortest distances in a directed graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from feedstrata.storage.batches import BatchTable
from feedstrata.storage.folders import new_temp_path
from feedstrata.storage.tables import materialize

LEVELS_PER_STEP = 6


def compute_shortest_distances(roots_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``depth`` and nearest ``root`` (smallest on ties).

    ``roots_df`` has a string column ``node``; ``edges_df`` has edges from ``node`` to ``target``.
    Runs a multi-source breadth-first search until the frontier is empty. Each step expands several
    levels in one query plan, reusing one shuffle of the edges, and is written to shared storage.
    Edges into visited nodes are then pruned, so later steps need not re-read earlier ones.
    """
    spark = edges_df.sparkSession
    steps_table = BatchTable(
        spark, new_temp_path(spark, "levels"), "node string, depth int, root string"
    )
    initial_df = roots_df.distinct().select(
        "node", lit(0).alias("depth"), col("node").alias("root")
    )
    steps_table.append(initial_df, 0)
    for step in count():
        visited_df = steps_table.read(step)
        depth = step * LEVELS_PER_STEP
        frontier_df = visited_df.filter(col("depth") == depth)
        if frontier_df.isEmpty():
            return steps_table.read()
        visited_targets_df = visited_df.select(col("node").alias("target"))
        edges_df = materialize(
            edges_df.join(visited_targets_df, "target", "anti"), "edges"
        )
        steps_table.append(_expand_frontier(frontier_df, edges_df, depth), step + 1)


def _expand_frontier(
    frontier_df: DataFrame, edges_df: DataFrame, depth: int
) -> DataFrame:
    """Return the nodes of the next levels. Zero-length self-loops carry visited nodes forward."""
    forward_edges_df = edges_df.select("node", "target", lit(1).alias("length"))
    all_edges_df = forward_edges_df.union(
        edges_df.select("target", "target", lit(0)).distinct()
    )
    visited_df = frontier_df
    for level in range(depth, depth + LEVELS_PER_STEP):
        nearest_root = F.min(
            struct((col("depth") + col("length")).alias("depth"), "root")
        )
        visited_df = (
            visited_df.join(all_edges_df, "node")
            .filter((col("length") == 0) | (col("depth") == level))
            .groupBy(col("target").alias("node"))
            .agg(nearest_root.alias("nearest"))
            .select("node", "nearest.*")
        )
    return visited_df
