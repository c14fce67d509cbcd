"""Population statistics by nation, and reports that relate series to population."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    explode,
    lead,
    lit,
    ln,
    max_by,
    min_by,
    regr_slope,
    sequence,
    stddev_pop,
    stddev_samp,
    try_divide,
    try_subtract,
    try_sum,
    when,
    zeroifnull,
)

from feedstrata import feed
from feedstrata.functions.paths import volume_of
from feedstrata.model.observations import KEY_COLUMNS, points
from feedstrata.model.population import get_valid_landed_records, get_latest_populations
from feedstrata.operators.skew import HotKeys, join_skewed_left
from feedstrata.sources.tables import read_table

MAX_INTERPOLATION_GAP = 10
PROJECTED_YEARS = 3
MIN_YEARS_TO_FIT = 5


def compute_nation_stats(
    populations: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute each nation's mean, sample stddev and growth over an inclusive year range."""
    growth = try_subtract(max_by("population", "year"), min_by("population", "year"))
    return (
        populations.filter(col("year").between(first_year, last_year))
        .groupBy("nation_id")
        .agg(
            count("*").cast("int").alias("year_count"),
            avg("population").alias("mean_population"),
            stddev_samp("population").alias("stddev_population"),
            growth.alias("growth"),
        )
    )


def interpolate_gaps(
    populations: DataFrame, longest_gap: int = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Fill each nation's gaps of up to ``longest_gap`` years by linear interpolation."""
    nation_window = Window.partitionBy("nation_id").orderBy("year")
    population = col("population").cast("double")
    span = col("span")
    step = col("step")
    next_row_deltas = {
        "span": lead("year").over(nation_window).cast("bigint") - col("year"),
        "rise": lead(population).over(nation_window) - population,
    }
    years_to_fill = when(span - 1 <= longest_gap, span - 1).otherwise(0).cast("int")
    return (
        populations.withColumns(next_row_deltas)
        .withColumn("step", explode(sequence(lit(0), years_to_fill)))
        .select(
            "nation_id",
            (col("year") + step).alias("year"),
            (population + zeroifnull(col("rise") * step / span)).alias("population"),
            (step > 0).alias("interpolated"),
        )
    )


def project_populations(
    populations: DataFrame, years_ahead: int = PROJECTED_YEARS
) -> DataFrame:
    """Project each nation's population past its last year with a log-linear least-squares fit."""
    if years_ahead < 1:
        raise ValueError("A projection needs at least one year ahead.")
    fits = (
        populations.filter(col("population") > 0)
        .withColumn("log", ln("population"))
        .groupBy("nation_id")
        .agg(
            count("*").cast("int").alias("year_count"),
            regr_slope("log", "year").alias("slope"),
            avg("log").alias("mean_log"),
            avg("year").alias("mean_year"),
            F.max("year").cast("bigint").alias("last_year"),
        )
        .filter(col("year_count") >= MIN_YEARS_TO_FIT)
    )
    future_years = sequence(col("last_year") + 1, col("last_year") + years_ahead)
    log_prediction = col("mean_log") + col("slope") * (col("year") - col("mean_year"))
    return fits.withColumn("year", explode(future_years)).select(
        "nation_id",
        col("year").try_cast("int"),
        "year_count",
        exp("slope").alias("growth_factor"),
        exp(log_prediction).alias("projected_population"),
    )


def sum_population_by_volume(records: DataFrame) -> DataFrame:
    """Sum population by volume and year, using the maximum value reported for each nation."""
    return (
        records.dropna(subset=["nation_id"])
        .groupBy(volume_of("path").alias("volume"), "year", "nation_id")
        .agg(F.max("population").alias("population"))
        .groupBy("volume", "year")
        .agg(try_sum("population").alias("population"))
    )


def compute_per_capita(lines: DataFrame, volume_populations: DataFrame) -> DataFrame:
    """Parse points from raw lines and express them per million people in their source volume."""
    lines = lines.withColumn("volume", volume_of("source_file"))
    hot_keys = HotKeys.find(lines, ["volume"])
    series_points = points(lines, keep=["volume"])
    joined = join_skewed_left(
        series_points,
        volume_populations,
        ["volume", "year"],
        ["series_id"],
        hot=hot_keys,
    )
    population = col("population")
    per_million = when(population > 0, col("value") * 1_000_000 / population)
    return joined.select(
        *KEY_COLUMNS,
        "volume",
        "value",
        population,
        per_million.alias("value_per_million"),
    )


def compute_correlations(
    series_points: DataFrame, nation_populations: DataFrame
) -> DataFrame:
    """Correlate each series with one nation's population, returning null if either is constant."""
    both_vary = (F.min("value") < F.max("value")) & (
        F.min("population") < F.max("population")
    )
    # Computed manually because corr raises an error for a constant series in ANSI mode.
    correlation = try_divide(
        covar_pop("value", "population"), stddev_pop("value") * stddev_pop("population")
    )
    return (
        # A nation has one row per year, so AQE broadcasts it, avoiding skew on the year join key.
        series_points.join(nation_populations, "year")
        .groupBy("series_id")
        .agg(
            count("*").cast("int").alias("year_count"),
            when(both_vary, correlation).alias("correlation"),
        )
        .filter(col("year_count") >= MIN_YEARS_TO_FIT)
    )


def population_stats_by_nation(
    spark: SparkSession,
    data_dir: str,
    first_year: int = feed.FIRST_REPORT_YEAR,
    last_year: int = feed.LAST_REPORT_YEAR,
) -> DataFrame:
    """Report each nation's mean, stddev and growth over a year range, using the latest values."""
    return compute_nation_stats(
        _read_populations(spark, data_dir), first_year, last_year
    )


def population_gap_fill(
    spark: SparkSession, data_dir: str, longest_gap: int = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Interpolate short runs of missing years so that yearly reports need no placeholders."""
    return interpolate_gaps(_read_populations(spark, data_dir), longest_gap)


def population_projection(
    spark: SparkSession, data_dir: str, years_ahead: int = PROJECTED_YEARS
) -> DataFrame:
    """Fit a constant growth rate to each nation and extrapolate past its last year."""
    return project_populations(_read_populations(spark, data_dir), years_ahead)


def series_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each point per million people in its reporting area for that year."""
    volume_populations = sum_population_by_volume(
        get_valid_landed_records(read_table(spark, data_dir, "landed_files"))
    )
    return compute_per_capita(
        read_table(spark, data_dir, "obs_current"), volume_populations
    )


def series_population_correlation(
    spark: SparkSession,
    data_dir: str,
    nation_id: str = feed.DEFAULT_NATION_ID,
    period: str = feed.DEFAULT_PERIOD,
) -> DataFrame:
    """Correlate each series' values for one quarter with one nation's population across years."""
    return compute_correlations(
        points(read_table(spark, data_dir, "obs_current")).filter(
            col("period") == period
        ),
        _read_populations(spark, data_dir).filter(col("nation_id") == nation_id),
    )


def _read_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_populations(read_table(spark, data_dir, "api_responses"))
