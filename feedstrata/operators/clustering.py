"""K-means clustering for a DataFrame of vectors."""

from functools import partial
from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    element_at,
    lit,
    map_from_arrays,
)

from feedstrata.functions.vectors import vector_dedup_key, squared_distance
from feedstrata.session import run_concurrently
from feedstrata.storage.tables import materialize

NUM_RESTARTS = 3

# Convergence tolerance (maximum centroid movement) and iteration limit for the first attempt.
# Each retry divides the tolerance by four and multiplies the iteration limit by four.
INITIAL_TOLERANCE = 0.02
FIRST_ITERATIONS = 50

_EPSILON = 1e-9


def cluster_vectors(
    df: DataFrame, num_clusters: int, min_converged_fraction: float = 0.97
) -> DataFrame:
    """Add the ``cluster`` of each ``vector`` and its ``squared_distance`` to the centroid.

    Duplicate vectors are fitted as one weighted point so they cannot become multiple initial
    centroids. The best of several restarts is kept. Fitting is retried until at least
    ``min_converged_fraction`` of the rows are assigned to their nearest centroid.
    """
    features = array_to_vector("vector").alias("features")
    vectors_df = materialize(df, "vectors")
    points_df = materialize(
        vectors_df.groupBy(vector_dedup_key("vector").alias("vector")).count(), "points"
    )
    num_distinct = points_df.count()
    if num_distinct < 2:
        return vectors_df.withColumns({"cluster": lit(0), "squared_distance": lit(0.0)})
    # An initialisation step may add only one centroid, so run one step per cluster.
    kmeans = KMeans(
        k=min(num_clusters, num_distinct),
        weightCol="count",
        predictionCol="cluster",
        initSteps=num_clusters,
    )
    for attempt in count():
        kmeans.setTol(INITIAL_TOLERANCE / 4**attempt).setMaxIter(
            FIRST_ITERATIONS * 4**attempt
        )
        model = _fit_best_model(kmeans, points_df.select(features, "count"))
        distances_df = _with_distances(
            model.transform(vectors_df.select("*", features))
        )
        if (
            distances_df.agg(avg(col("settled").cast("int"))).first()[0]
            >= min_converged_fraction
        ):
            return distances_df.select(*df.columns, "cluster", "squared_distance")


def _with_distances(predictions_df: DataFrame) -> DataFrame:
    """Add ``squared_distance`` to the assigned centroid and ``settled``, true if none is closer."""
    mean_vector = vector_to_array(Summarizer.mean(col("features")))
    # Safe to collect: there is one centroid per cluster, regardless of table size.
    centroids = dict(predictions_df.groupBy("cluster").agg(mean_vector).collect())
    distances = array(
        *[squared_distance("vector", lit(centroid)) for centroid in centroids.values()]
    )
    assigned_distance = element_at(
        map_from_arrays(lit(list(centroids)), "distances"), col("cluster")
    )
    is_converged = assigned_distance <= array_min("distances") + _EPSILON
    distances_df = predictions_df.withColumn("distances", distances)
    return distances_df.withColumns(
        {"squared_distance": assigned_distance, "settled": is_converged}
    )


def _fit_best_model(kmeans: KMeans, points_df: DataFrame) -> KMeansModel:
    """Fit with several seeds and pick the model with fewest empty clusters, then lowest cost."""

    def fit(seed: int) -> tuple[int, float, KMeansModel]:
        model = kmeans.fit(points_df, {kmeans.seed: seed})
        return model.summary.clusterSizes.count(0), model.summary.trainingCost, model

    results = run_concurrently(
        points_df.sparkSession, [partial(fit, seed) for seed in range(NUM_RESTARTS)]
    )
    *_, model = min(results, key=lambda result: result[:2])
    return model
