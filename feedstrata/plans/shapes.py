"""Similarity search and clustering of series by recent shape, independent of level and scale."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
)

from feedstrata.functions.vectors import rescale, squared_distance, vector_sum
from feedstrata.model.observations import points
from feedstrata.operators.clustering import cluster_vectors
from feedstrata.operators.neighbours import find_nearest_neighbours
from feedstrata.sources.tables import read_table

FIRST_YEAR = 2016
LAST_YEAR = 2023
QUARTER_COUNT = 4 * (LAST_YEAR - FIRST_YEAR + 1)

# A neighbour is acceptable if its correlation is at most this far below the true k-th neighbour's.
CORRELATION_TOLERANCE = 0.02
TARGET_RECALL = 0.97


def build_shape_vectors(series_points: DataFrame) -> DataFrame:
    """Build a standardised ``vector`` for each non-constant series that covers the whole window."""
    values = sort_array(collect_list(struct("quarter", "value")))["value"]
    sum_of_squares = squared_distance("values", array_repeat("mean", QUARTER_COUNT))
    # Min-max scale to [0, 1] first to avoid overflow and underflow when squaring.
    return (
        series_points.filter(col("year").between(FIRST_YEAR, LAST_YEAR))
        .groupBy("series_id")
        .agg(
            values.alias("values"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .filter((size("values") == QUARTER_COUNT) & (col("low") < col("high")))
        .withColumn("values", rescale("values", col("low"), col("high") - col("low")))
        .withColumn("mean", vector_sum("values") / QUARTER_COUNT)
        .withColumn("deviation", sqrt(sum_of_squares / QUARTER_COUNT))
        .select(
            "series_id",
            rescale("values", col("mean"), col("deviation")).alias("vector"),
        )
    )


def similar_series_search(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Find the nearest neighbours of each series by correlation over recent quarters."""
    # The dot product of two unit-length shape vectors is the correlation of their series.
    unit_vectors = build_shape_vectors(
        points(read_table(spark, data_dir, "obs_current"))
    ).select(
        col("series_id").alias("id"),
        rescale("vector", lit(0), lit(math.sqrt(QUARTER_COUNT))).alias("vector"),
    )
    matches = find_nearest_neighbours(
        unit_vectors, neighbours, CORRELATION_TOLERANCE, TARGET_RECALL
    )
    return matches.select(
        col("id").alias("series_id"),
        "place",
        "neighbour_id",
        col("similarity").alias("correlation"),
    )


def series_shape_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 8
) -> DataFrame:
    """Cluster series by shape and report each one's squared distance to its centroid."""
    shape_vectors = build_shape_vectors(
        points(read_table(spark, data_dir, "obs_current"))
    )
    return cluster_vectors(shape_vectors, clusters).select(
        "series_id", "cluster", "squared_distance"
    )
