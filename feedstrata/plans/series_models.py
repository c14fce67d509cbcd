"""Per-series models: outlier detection, seasonal adjustment, smoothing and trend fitting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    least,
    lit,
    median,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from feedstrata.feed import QUARTERS, UNADJUSTED
from feedstrata.functions.numbers import round_for_report
from feedstrata.model.observations import KEY_COLUMNS, points, value_at_offset
from feedstrata.model.series import get_latest_series_codes
from feedstrata.operators.median_line import fit_median_line
from feedstrata.sources.tables import read_table

MIN_POINTS = 12
MIN_POINTS_PER_QUARTER = 3
OUTLIER_DEVIATIONS = 10
SMOOTHING_FACTOR = 0.3

# Trend lines measure time in years from the first quarter of this year.
TIME_ORIGIN = 2010


def detect_outliers(
    series_points: DataFrame, deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return points more than ``deviations`` median absolute deviations from the series median."""
    series_window = Window.partitionBy("series_id")
    abs_deviation = F.abs(col("value") - col("median_value"))
    return (
        series_points.withColumns(
            {
                "points": count("*").over(series_window),
                "median_value": median("value").over(series_window),
            }
        )
        .filter(col("points") >= MIN_POINTS)
        .withColumn("median_deviation", median(abs_deviation).over(series_window))
        .filter(
            round_for_report(abs_deviation)
            > round_for_report(deviations * col("median_deviation"))
        )
        .select(*KEY_COLUMNS, "value", "median_value", "median_deviation")
    )


def adjust_for_seasonality(series_points: DataFrame) -> DataFrame:
    """Subtract each quarter's seasonal effect, estimated against a centred moving average.

    A series is dropped unless each of the four quarters has at least one trend value.
    """
    series_window = Window.partitionBy("series_id")
    value = col("value")
    trend = (
        value_at_offset(-2)
        + 2 * value_at_offset(-1)
        + 2 * value
        + 2 * value_at_offset(1)
        + value_at_offset(2)
    ) / 8
    raw_effects = {
        period: avg(when(col("period") == period, col("departure"))).over(series_window)
        for period in QUARTERS
    }
    quarter_effect = coalesce(
        *[when(col("period") == name, col(name)) for name in QUARTERS]
    )
    return (
        series_points.withColumn("departure", value - trend)
        .withColumns(raw_effects)
        .withColumn("seasonal_effect", quarter_effect - sum(map(col, QUARTERS)) / 4)
        .filter(col("seasonal_effect").isNotNull())
        .select(*KEY_COLUMNS, value, "seasonal_effect")
        .withColumn("adjusted", value - col("seasonal_effect"))
    )


def apply_exponential_smoothing(
    series_points: DataFrame, weight: float = SMOOTHING_FACTOR
) -> DataFrame:
    """Compute each point's exponentially smoothed level and one-step-ahead forecast error."""

    def append_level(levels: Column, value: Column) -> Column:
        smoothed = weight * value + (1 - weight) * try_element_at(levels, lit(-1))
        return concat(levels, array(coalesce(smoothed, value)))

    initial_levels = array().cast("array<double>")
    return (
        _collect_sorted_points(series_points, "year", "period", "value")
        .withColumn("levels", aggregate("path.value", initial_levels, append_level))
        .select("series_id", "levels", posexplode("path").alias("at", "point"))
        .select(
            "series_id",
            "point.*",
            get("levels", "at").alias("smoothed"),
            (col("point.value") - get("levels", col("at") - 1)).alias("surprise"),
        )
    )


def fit_robust_trends(series_points: DataFrame) -> DataFrame:
    """Fit a least absolute deviations line to each series with at least ``MIN_POINTS`` points."""
    return (
        _collect_sorted_points(_with_time(series_points), "time", "value")
        .withColumn("point_count", size("path").cast("bigint"))
        .filter(col("point_count") >= MIN_POINTS)
        .withColumn("line", fit_median_line(col("path.time"), col("path.value")))
        .select("series_id", "point_count", "line.*")
    )


def fit_trend_and_seasonality(series_points: DataFrame) -> DataFrame:
    """Fit a least-squares slope and four quarterly intercepts per series, and report the RMSE.

    With a separate intercept per quarter, the slope can be computed from time and value demeaned
    within each quarter, which avoids solving a system of equations.
    """
    series_window = Window.partitionBy("series_id")
    quarter_window = Window.partitionBy("series_id", "period")
    demeaned_time = col("time") - col("mean_time")
    demeaned_value = col("value") - col("mean_value")
    slope = try_divide(
        F.sum(demeaned_time * demeaned_value).over(series_window),
        F.sum(demeaned_time * demeaned_time).over(series_window),
    )
    intercept = col("mean_value") - col("slope") * col("mean_time")
    quarter_conditions = [col("period") == period for period in QUARTERS]
    return (
        _with_time(series_points)
        # Repartition up front so that both windows and the aggregation share one shuffle.
        .repartition("series_id")
        .withColumns(
            {
                "mean_time": avg("time").over(quarter_window),
                "mean_value": avg("value").over(quarter_window),
            }
        )
        .withColumn("slope", slope)
        .groupBy("series_id")
        .agg(
            count("*").alias("point_count"),
            F.max("slope").alias("slope"),
            *[
                F.max(when(condition, intercept)).alias(f"level_q{quarter}")
                for quarter, condition in enumerate(quarter_conditions, 1)
            ],
            sqrt(avg((demeaned_value - col("slope") * demeaned_time) ** 2)).alias(
                "rmse"
            ),
            least(*map(count_if, quarter_conditions)).alias("thinnest_quarter"),
        )
        .filter(col("thinnest_quarter") >= MIN_POINTS_PER_QUARTER)
        .drop("thinnest_quarter")
    )


def series_outliers(
    spark: SparkSession, data_dir: str, deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find outliers in each series, such as values with a misplaced decimal point."""
    return detect_outliers(
        points(read_table(spark, data_dir, "obs_alldata")), deviations
    )


def series_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust the series that are published unadjusted."""
    codes = get_latest_series_codes(
        read_table(spark, data_dir, "series_raw"), ["seasonal_code"]
    )
    unadjusted = codes.filter(col("seasonal_code") == UNADJUSTED)
    history = points(read_table(spark, data_dir, "obs_alldata"))
    return adjust_for_seasonality(history.join(unadjusted, "series_id", "semi"))


def series_exponential_smoothing(
    spark: SparkSession, data_dir: str, weight: float = SMOOTHING_FACTOR
) -> DataFrame:
    """Apply exponential smoothing to each series and report each point's forecast error."""
    return apply_exponential_smoothing(
        points(read_table(spark, data_dir, "obs_alldata")), weight
    )


def series_robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust trend line to each series."""
    return fit_robust_trends(points(read_table(spark, data_dir, "obs_alldata")))


def series_trend_season_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one slope and four quarterly intercepts to each series by least squares."""
    return fit_trend_and_seasonality(points(read_table(spark, data_dir, "obs_alldata")))


def _with_time(series_points: DataFrame) -> DataFrame:
    return series_points.withColumn("time", col("quarter") / 4 - TIME_ORIGIN)


def _collect_sorted_points(series_points: DataFrame, *fields: str) -> DataFrame:
    """Collect each series' points (at most four per year) into ``path``, sorted by ``fields``."""
    sorted_points = sort_array(collect_list(struct(*fields)))
    return series_points.groupBy("series_id").agg(sorted_points.alias("path"))
