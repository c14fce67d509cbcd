"""Forecast the next four quarters of each series with a model trained across all series.

A single series is too short to train on, but series of the same kind behave similarly once each
is centred on its median and scaled by its median absolute deviation (MAD). Each window of four
consecutive complete years becomes a training example, with twelve scaled quarters as features and
four as targets. One ridge regression per kind (index or growth rate, seasonally adjusted or not)
is fitted in a single pass over all examples.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    get,
    lead,
    lit,
    pandas_udf,
    posexplode,
    size,
    when,
)

from feedstrata import feed
from feedstrata.functions.numbers import finite_or_null
from feedstrata.model.observations import points, value_in
from feedstrata.model.series import get_latest_series_codes
from feedstrata.session import pickle_module_by_value
from feedstrata.sources.tables import read_table
from feedstrata.storage.tables import materialize

pickle_module_by_value(__name__)

FORECAST_YEAR = 2023
LOOKBACK_YEARS = 3
NUM_FEATURES = 4 * LOOKBACK_YEARS + 1

# Scaled values beyond these limits are treated as data errors, such as a misplaced decimal point.
FEATURE_LIMIT = 10
TARGET_LIMIT = 20

# Regularisation strength: the prior carries roughly the weight of this many examples.
RIDGE_PENALTY = 5.0

# Examples are quantised to fixed-point integers at this scale. Integer sums are exact, so the
# model does not depend on how the data is partitioned.
QUANTISATION_SCALE = 1024


def forecast_series(series_points: DataFrame, codes: DataFrame, year: int) -> DataFrame:
    """Forecast the four quarters of ``year`` for each series with a complete lookback window."""
    history = series_points.where(col("year") <= year)
    examples = materialize(_build_lookback_windows(history, codes), "examples")
    is_complete = size(array_compact("outcome")) == 4
    weights = _fit(examples.where((col("last_year") < year - 1) & is_complete))
    baseline = get("seen", col("at") + 4 * (LOOKBACK_YEARS - 1))
    return (
        examples.where(col("last_year") == year - 1)
        .select(
            "*", posexplode(_build_prediction_column(weights)).alias("at", "prediction")
        )
        .select(
            "series_id",
            get(lit(list(feed.QUARTERS)), "at").alias("period"),
            coalesce(finite_or_null(col("prediction")), baseline).alias("forecast"),
            baseline.alias("baseline"),
            get("outcome", "at").alias("actual"),
        )
    )


def series_forecast(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast a year's quarters from earlier years only, with prior-year and actual values."""
    history = points(read_table(spark, data_dir, "obs_alldata"))
    return forecast_series(
        history,
        get_latest_series_codes(read_table(spark, data_dir, "series_raw")),
        year,
    )


def _build_lookback_windows(series_points: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each complete window (``seen``) up to ``last_year`` and the next year's ``outcome``."""
    series_window = Window.partitionBy("series_id").orderBy("year")

    def get_quarters(offset: int) -> Column:
        is_expected_year = (
            lead("year", offset).over(series_window)
            == col("year").cast("bigint") + offset
        )
        return when(is_expected_year, lead("quarters", offset).over(series_window))

    def normalise_code(column: str, *valid_codes: str) -> Column:
        return when(col(column).isin(*valid_codes), col(column)).otherwise("?")

    kind = concat(
        normalise_code("duration_code", *feed.GROWTH_DURATIONS, feed.INDEX_DURATION),
        normalise_code("seasonal_code", feed.ADJUSTED, feed.UNADJUSTED),
    )
    return (
        series_points.repartition("series_id")
        .groupBy("series_id", "year")
        .agg(array(*map(value_in, feed.QUARTERS)).alias("quarters"))
        .select(
            "series_id",
            col("year").alias("last_year"),
            concat(*map(get_quarters, range(1 - LOOKBACK_YEARS, 1))).alias("seen"),
            get_quarters(1).alias("outcome"),
        )
        .where(size(array_compact("seen")) == 4 * LOOKBACK_YEARS)
        .join(codes, "series_id", "left")
        .select("series_id", "last_year", "seen", "outcome", kind.alias("kind"))
    )


def _fit(examples: DataFrame) -> dict[str | None, np.ndarray]:
    """Fit ridge weights per series kind, plus global weights under the key ``None``.

    Only cross-product sums reach the driver: a few hundred values for each of twelve kinds.
    The global model is regularised towards a seasonal naive forecast (repeating the last year),
    and each per-kind model towards the global model.
    """
    cross_products = (
        examples.mapInPandas(
            _compute_cross_products, "kind string, cell int, total bigint"
        )
        .groupBy("kind", "cell")
        .agg(F.sum(col("total").cast("decimal(28,0)")))
        .collect()
    )
    moments: dict[str, np.ndarray] = {}
    for kind, flat_index, total in sorted(cross_products):
        matrix = moments.setdefault(kind, np.zeros((NUM_FEATURES, NUM_FEATURES + 4)))
        matrix.flat[flat_index] = int(total) / QUANTISATION_SCALE**2

    def solve_ridge(matrix: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            matrix[:, :NUM_FEATURES] + RIDGE_PENALTY * np.eye(NUM_FEATURES),
            matrix[:, NUM_FEATURES:] + RIDGE_PENALTY * prior,
        )

    seasonal_naive_prior = np.eye(NUM_FEATURES, 4, k=-4 * (LOOKBACK_YEARS - 1))
    global_weights = solve_ridge(
        sum(moments.values(), np.zeros((NUM_FEATURES, NUM_FEATURES + 4))),
        seasonal_naive_prior,
    )
    return {
        None: global_weights,
        **{
            kind: solve_ridge(matrix, global_weights)
            for kind, matrix in moments.items()
        },
    }


def _compute_cross_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for kind, group in batch.groupby("kind"):
            features, centre, scale = _scale_features(np.stack(group["seen"].values))
            with np.errstate(all="ignore"):
                targets = (np.stack(group["outcome"].values) - centre) / scale
            inlier_mask = (np.abs(targets) <= TARGET_LIMIT).all(axis=1)
            quantised = np.rint(
                np.hstack([features, targets])[inlier_mask] * QUANTISATION_SCALE
            )
            quantised = quantised.astype(np.int64)
            totals = (quantised[:, :NUM_FEATURES].T @ quantised).ravel()
            yield pd.DataFrame(
                {"kind": kind, "cell": np.arange(totals.size), "total": totals}
            )


def _build_prediction_column(weights: dict[str | None, np.ndarray]) -> Column:
    def predict(lookback: pd.Series, kinds: pd.Series) -> pd.Series:
        features, centre, scale = _scale_features(np.stack(lookback.values))
        models = np.stack([weights.get(kind, weights[None]) for kind in kinds])
        return pd.Series(
            list(centre + scale * (features[:, :, None] * models).sum(axis=1))
        )

    return pandas_udf(predict, "array<double>")("seen", "kind")


def _scale_features(lookback: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return scaled features (outliers zeroed, intercept last) and each row's median and MAD."""
    with np.errstate(all="ignore"):
        centre = np.median(lookback, axis=1, keepdims=True)
        scale = np.median(np.abs(lookback - centre), axis=1, keepdims=True)
        scaled = (lookback - centre) / scale
    features = np.where(np.abs(scaled) <= FEATURE_LIMIT, scaled, 0.0)
    return np.column_stack([features, np.ones(len(lookback))]), centre, scale
