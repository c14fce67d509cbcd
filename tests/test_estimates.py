"""Validate approximate jobs against exact values, brute-force results or a holdout year."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from feedstrata.model.shared_sql import CURRENT_CTES, HISTORY_CTES
from feedstrata.operators.clustering import cluster_vectors
from feedstrata.operators.median_line import fit_lines
from feedstrata.operators.neighbours import find_nearest_neighbours
from feedstrata.plans import profiling, profiling_sql
from feedstrata.plans.forecasting import series_forecast
from feedstrata.plans.series_models import series_robust_trend
from feedstrata.plans.shapes import series_shape_clusters, similar_series_search
from feedstrata.sources.tables import read_table
from tests.comparing import collect_sorted_rows, run_sql, table

parametrize_feeds = pytest.mark.parametrize(
    "feed", ["awkward_feed", "sample_feed", "large_feed"], indirect=True
)


@pytest.fixture
def feed(request):
    return request.getfixturevalue(request.param)


@parametrize_feeds
def test_distinct_counts_are_within_five_percent(spark, feed):
    exact_counts = run_sql(profiling_sql.EXACT_SERIES_COUNTS, feed).to_pylist()
    estimates = {
        row.scope: row for row in profiling.approx_series_counts(spark, feed).collect()
    }
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["scope"]]
        assert estimate.row_count == expected["row_count"]
        assert estimate.series_estimate == pytest.approx(
            expected["series_count"], rel=0.05, abs=2
        )
        assert estimate.key_estimate == pytest.approx(
            expected["key_count"], rel=0.05, abs=2
        )


@parametrize_feeds
def test_quantiles_are_within_rank_error_tolerance(spark, feed):
    groups = run_sql(profiling_sql.SORTED_VALUES, feed).to_pylist()
    estimates = {
        row[:2]: row for row in profiling.approx_value_quantiles(spark, feed).collect()
    }
    assert len(estimates) == len(groups)
    for group in groups:
        values = group["sorted_values"]
        estimate = estimates[group["duration_code"], group["year"]]
        assert estimate.point_count == len(values)
        for probability, quantile in zip([0.05, 0.5, 0.95], estimate[3:], strict=True):
            ranks = np.flatnonzero(np.array(values) == quantile) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.01 * len(values) + 1
            )


@parametrize_feeds
def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, feed):
    total_rows = read_table(spark, feed, "obs_alldata").count()
    count_rows = run_sql(profiling_sql.EXACT_VALUE_COUNTS, feed).to_pylist()
    exact_counts = {
        (row["column_name"], row["item"]): row["row_count"] for row in count_rows
    }
    estimates = {
        row[:2]: row[2] for row in profiling.approx_heavy_values(spark, feed).collect()
    }
    assert {
        item for item, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= set(estimates)
    for item, estimate in estimates.items():
        assert exact_counts[item] >= 0.008 * total_rows
        assert abs(estimate - exact_counts[item]) <= 0.002 * total_rows


def min_mean_absolute_error(times: np.ndarray, values: np.ndarray) -> float:
    """Brute-force the minimum MAE over point pairs, as some optimal line passes through a pair."""
    i, j = np.array(list(itertools.combinations(range(len(times)), 2))).T
    slopes = (values[j] - values[i]) / (times[j] - times[i])
    predictions = values[i, None] + slopes[:, None] * (times - times[i, None])
    return np.abs(values - predictions).mean(axis=1).min()


@pytest.mark.parametrize("feed", ["awkward_feed", "sample_feed"], indirect=True)
def test_robust_trends_minimize_mean_absolute_error(spark, feed):
    points = run_sql(f"WITH {HISTORY_CTES} FROM history_points", feed).to_pandas()
    eligible_series = {
        series_id: rows
        for series_id, rows in points.groupby("series_id")
        if len(rows) >= 12
    }
    trends = series_robust_trend(spark, feed).collect()
    assert sorted(trend.series_id for trend in trends) == sorted(eligible_series)
    for trend in trends:
        rows = eligible_series[trend.series_id]
        times = rows["t"].values / 4 - 2010
        values = rows["value"].values
        mae = np.abs(values - trend.intercept - trend.slope * times).mean()
        assert (trend.point_count, trend.mean_abs_error) == (
            len(rows),
            pytest.approx(mae),
        )
        assert mae == pytest.approx(min_mean_absolute_error(times, values), abs=1e-9)


def test_median_regression_is_robust_to_extreme_outlier():
    times = np.arange(13.0)[None, :]
    values = 3 + 2 * times
    values[0, 5] = 1e200
    assert fit_lines(times, values)[0, :2] == pytest.approx([3, 2])


@parametrize_feeds
def test_forecasts_cover_complete_series_and_outperform_seasonal_naive_baseline(
    spark, feed
):
    expected = run_sql(
        f"""
        WITH {HISTORY_CTES}
        SELECT series_id, period, max(value) FILTER (year = 2022), max(value) FILTER (year = 2023)
        FROM (FROM history_points
              QUALIFY count(*) FILTER (year BETWEEN 2020 AND 2022)
                      OVER (PARTITION BY series_id) = 12)
        GROUP BY ALL ORDER BY ALL
        """,
        feed,
    )
    forecasts_df = series_forecast(spark, feed)
    assert collect_sorted_rows(forecasts_df.drop("forecast")) == [
        tuple(r.values()) for r in expected.to_pylist()
    ]

    forecasts_pdf = forecasts_df.toPandas()
    assert np.isfinite(forecasts_pdf["forecast"]).all()
    if forecasts_pdf["actual"].count() >= 400:
        median_errors = (
            forecasts_pdf[["forecast", "baseline"]]
            .sub(forecasts_pdf["actual"], axis=0)
            .abs()
            .median()
        )
        assert median_errors["forecast"] <= 0.8 * median_errors["baseline"]


def test_forecasts_are_independent_of_holdout_data_and_partitioning(
    spark, sample_feed, tmp_path, configure
):
    columns = ("series_id", "period", "forecast")
    expected = collect_sorted_rows(series_forecast(spark, sample_feed), *columns)

    observations_df = read_table(spark, sample_feed, "obs_alldata")
    train_df = observations_df.where(col("year").try_cast("int") <= 2022)
    train_df.repartition(5).write.parquet(str(tmp_path / "obs_alldata.parquet"))
    read_table(spark, sample_feed, "series_raw").write.parquet(
        str(tmp_path / "series_raw.parquet")
    )
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    assert (
        collect_sorted_rows(series_forecast(spark, str(tmp_path)), *columns) == expected
    )


def standardize_recent_series(feed: str) -> pd.DataFrame:
    query = f"WITH {CURRENT_CTES} FROM current_points WHERE year BETWEEN 2016 AND 2023"
    series_pdf = (
        run_sql(query, feed)
        .to_pandas()
        .pivot(index="t", columns="series_id", values="value")
    )
    series_pdf = series_pdf.loc[
        :, (series_pdf.count() == 32) & (series_pdf.nunique() > 1)
    ]
    return ((series_pdf - series_pdf.mean()) / series_pdf.std(ddof=0)).T


def compute_match_recall(matches: list[tuple], vectors: pd.DataFrame) -> float:
    """Validate (id, rank, neighbour, similarity) rows and return recall against exact search."""
    similarity = vectors @ vectors.T
    k = min(5, len(vectors) - 1)
    assert [row[:2] for row in matches] == [
        (query_id, rank)
        for query_id in sorted(vectors.index)
        for rank in range(1, k + 1)
    ]
    hits = 0
    for query_id, rows in itertools.groupby(matches, key=lambda row: row[0]):
        _, _, neighbours, scores = map(list, zip(*rows, strict=True))
        exact_scores = similarity[query_id].drop(query_id)
        assert len(set(neighbours)) == k and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(exact_scores[neighbours].tolist(), abs=1e-9)
        hits += sum(np.array(scores) >= exact_scores.nlargest(k).min() - 0.02)
    return hits / len(matches)


@parametrize_feeds
def test_similar_series_search_meets_recall_threshold(spark, feed):
    matches = collect_sorted_rows(similar_series_search(spark, feed))
    assert (
        compute_match_recall(matches, standardize_recent_series(feed) / np.sqrt(32))
        >= 0.93
    )


def test_neighbour_recall_on_random_vectors_with_duplicates_and_tiling(spark):
    noise = np.random.default_rng(4).normal(size=(900, 32))
    noise[:300] = noise[0]
    vectors = pd.DataFrame(noise / np.linalg.norm(noise, axis=1, keepdims=True)).rename(
        index=str
    )
    vectors_df = table(
        spark, "id string, vector array<double>", zip(vectors.index, vectors.values)
    )
    matches_df = find_nearest_neighbours(
        vectors_df, 5, tolerance=0.02, recall=0.97, tile_rows=150
    )
    matches = collect_sorted_rows(
        matches_df, "id", "place", "neighbour_id", "similarity"
    )
    assert compute_match_recall(matches, vectors) >= 0.93


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


def compute_kmeans_cost(vectors: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(vectors, 1)
    while len(centroids) < 8:
        distances = squared_distances(vectors, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(vectors, 1, p=distances / distances.sum())]
        )
    for _ in range(40):
        labels = squared_distances(vectors, centroids).argmin(axis=1)
        centroids = np.array(
            [vectors[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
    return squared_distances(vectors, centroids).min(axis=1).sum()


@parametrize_feeds
def test_clusters_converge_with_cost_close_to_reference_kmeans(spark, feed):
    vectors = standardize_recent_series(feed)
    clusters_pdf = (
        series_shape_clusters(spark, feed)
        .toPandas()
        .set_index("series_id")
        .sort_index()
    )
    assert clusters_pdf.index.tolist() == vectors.index.tolist()
    assert set(clusters_pdf["cluster"]) == set(range(min(8, len(vectors))))

    distances = squared_distances(
        vectors.values, vectors.groupby(clusters_pdf["cluster"]).mean().values
    )
    assigned_distances = distances[np.arange(len(vectors)), clusters_pdf["cluster"]]
    assert clusters_pdf["squared_distance"].tolist() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    if len(vectors) >= 100:
        assert assigned_distances.sum() <= 1.15 * min(
            compute_kmeans_cost(vectors.values, seed) for seed in range(10)
        )


def test_clustering_refits_until_convergence(spark, monkeypatch):
    monkeypatch.setattr("feedstrata.operators.clustering.FIRST_ITERATIONS", 1)
    vectors = np.random.default_rng(2).uniform(size=(400, 6))
    clusters_pdf = cluster_vectors(
        table(spark, "vector array<double>", zip(vectors)), 8
    ).toPandas()
    vectors = np.stack(clusters_pdf["vector"])
    centroids = pd.DataFrame(vectors).groupby(clusters_pdf["cluster"]).mean().values
    assert (
        squared_distances(vectors, centroids).argmin(axis=1) == clusters_pdf["cluster"]
    ).mean() >= 0.97


def test_rare_vectors_get_separate_clusters_despite_many_duplicates(spark):
    vectors = [[0.0, 0.0]] * 2000 + [[float(n), 1e-3] for n in range(7)]
    clusters_df = cluster_vectors(table(spark, "vector array<double>", zip(vectors)), 8)
    assert clusters_df.agg(
        count_distinct("cluster"), F.max("squared_distance")
    ).first() == (8, 0.0)
