"""Raw table profiling: exact column statistics and estimates from fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    percentile_approx,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from feedstrata.feed import OBSERVATION_TYPES, UNKNOWN
from feedstrata.functions.numbers import is_integer
from feedstrata.model.observations import KEY_COLUMNS, parse_observations, points
from feedstrata.model.series import get_latest_series_codes
from feedstrata.operators.cleaning import trim_string_columns
from feedstrata.operators.frequent import find_frequent_items
from feedstrata.operators.stacking import unpivot_columns, union_tables
from feedstrata.sources.tables import LINE_TABLES, read_all_columns, read_table

# 2^14 registers give a standard error of 0.8% at 8 KB per sketch.
HLL_PRECISION = 14

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def profile_string_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank, padded, integer and distinct counts and max length per string column.

    Values are pre-aggregated, so each check runs once per distinct value.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    item, trimmed = col("item"), trim("item")
    checks = {
        "null_count": item.isNull(),
        "blank_count": trimmed == "",
        "padded_count": trimmed != item,
        "integer_count": is_integer(trimmed),
    }
    value_counts = (
        unpivot_columns(df, string_columns).groupBy("column_name", "item").count()
    )
    # Add a zero-count row per column so that an empty table's columns still appear in the profile.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(string_columns)), lit(None), lit(0)
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            *[
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ],
            count_distinct(trimmed).alias("distinct_count"),
            F.max(length(item)).alias("max_length"),
        )
    )


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and keys with HLL, per year and overall (``all``)."""
    yearly_sketches = (
        parse_observations(lines)
        .groupBy("year")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("series_id"), HLL_PRECISION).alias("series"),
            hll_sketch_agg(xxhash64(*KEY_COLUMNS), HLL_PRECISION).alias("keys"),
        )
    )
    merged_sketches = yearly_sketches.agg(
        lit("all"), F.sum("rows"), hll_union_agg("series"), hll_union_agg("keys")
    )
    return (
        yearly_sketches.withColumn("year", col("year").cast("string"))
        .union(merged_sketches)
        .select(
            col("year").alias("scope"),
            zeroifnull("rows").alias("row_count"),
            hll_sketch_estimate("series").alias("series_estimate"),
            hll_sketch_estimate("keys").alias("key_estimate"),
        )
    )


def estimate_quantiles(
    series_points: DataFrame, duration_codes: DataFrame
) -> DataFrame:
    """Count points and estimate their p05, p50 and p95 per ``duration_code`` and year."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = percentile_approx(
        "value", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        series_points.join(duration_codes, "series_id", "left")
        .fillna({"duration_code": UNKNOWN})
        .groupBy("duration_code", "year")
        .agg(
            count("*").alias("point_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the line tables to help choose types and validation rules."""
    profiles = {
        name: profile_string_columns(read_all_columns(spark, data_dir, name))
        for name in LINE_TABLES
    }
    return union_tables(profiles, "table_name")


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and observation keys in the full history, per year and overall."""
    return estimate_distinct_counts(read_table(spark, data_dir, "obs_alldata"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of point values per duration code and year."""
    duration_codes = get_latest_series_codes(
        read_table(spark, data_dir, "series_raw"), ["duration_code"]
    )
    return estimate_quantiles(
        points(read_table(spark, data_dir, "obs_alldata")), duration_codes
    )


def approx_heavy_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: values making up at least ``min_share`` of a raw observation column."""
    lines = read_table(spark, data_dir, "obs_alldata").select(*OBSERVATION_TYPES)
    return find_frequent_items(trim_string_columns(lines), min_share)
