"""Data quality checks on raw tables: rule failures, key integrity, gaps and reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lead,
    lit,
    map_from_arrays,
    struct,
    trim,
    xxhash64,
)

from feedstrata import feed
from feedstrata.functions.numbers import round_for_report
from feedstrata.functions.periods import quarter_period, quarter_year
from feedstrata.model.observations import (
    KEY_COLUMNS,
    parse_observations,
    union_current_and_history,
    get_latest_observations,
    latest_value_where,
    observations,
    points,
    value_in,
)
from feedstrata.model.population import parse_landed_records
from feedstrata.model.series import clean_series_lines
from feedstrata.operators.cleaning import trim_string_columns, cast_columns
from feedstrata.operators.rules import rejected, compute_rule_metrics
from feedstrata.operators.skew import HotKeys, join_skewed_left
from feedstrata.operators.stacking import unpivot_columns, union_tables
from feedstrata.session import run_concurrently
from feedstrata.sources.tables import read_table
from feedstrata.storage.folders import new_temp_path
from feedstrata.storage.tables import materialize, publish

# The earliest year covered by the current file.
CURRENT_FILE_START_YEAR = 2010

# The foreign key columns of each raw table, mapped to the dimensions they reference.
FOREIGN_KEYS = {
    "obs_current": {"series_id": "series_raw", "period": "code_labels.period"},
    "series_raw": {
        "sector_code": "code_labels.sector",
        "class_code": "code_labels.class",
        "measure_code": "code_labels.measure",
        "duration_code": "code_labels.duration",
        "seasonal_code": "code_labels.seasonal",
    },
}


def union_dimensions(series_lines: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Union all dimension rows as ``dimension``, non-null ``key_value`` and ``content``."""
    series = clean_series_lines(series_lines).select(
        lit("series_raw"), "series_id", array(*feed.SERIES_CODES)
    )
    codes = trim_string_columns(code_labels).select(
        concat(lit("code_labels."), "list_name"), "code", array("label")
    )
    return series.union(codes).toDF("dimension", "key_value", "content").dropna()


def find_duplicate_keys(dimensions: DataFrame) -> DataFrame:
    """Find duplicate dimension keys, with their total and distinct row counts."""
    return (
        dimensions.groupBy("dimension", "key_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("content").alias("variant_count"),
        )
        .filter(col("row_count") > 1)
    )


def find_orphan_keys(
    lines: DataFrame, foreign_keys: Mapping[str, str], dimensions: DataFrame
) -> DataFrame:
    """Find foreign key values missing from their dimension, with row and file counts."""
    dimension_map = map_from_arrays(
        lit(list(foreign_keys)), lit(list(foreign_keys.values()))
    )
    join_keys = ["dimension", "key_value"]
    return (
        unpivot_columns(lines, list(foreign_keys), keep=["source_file"])
        .dropna(subset=["item"])
        .groupBy("column_name", trim("item").alias("key_value"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
        )
        .withColumn("dimension", dimension_map[col("column_name")])
        .join(dimensions.select(*join_keys).distinct(), join_keys, "anti")
        .select(
            "column_name",
            col("key_value").alias("missing_value"),
            "row_count",
            "file_count",
        )
    )


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Find keys with multiple line ids within one release of a file, with their value range."""
    key_columns = ["source_file", "release_no", *KEY_COLUMNS]
    # Conflicts are rare, so find candidates by key hash and run the full aggregation only on those.
    hashed_df = parse_observations(lines).withColumn("key_hash", xxhash64(*key_columns))
    candidates = materialize(
        hashed_df.groupBy("key_hash")
        .agg(
            count("*").alias("rows"),
            (F.min("line_id") < F.max("line_id")).alias("is_suspect"),
        )
        .filter("is_suspect"),
        "suspects",
    )
    hot_keys = HotKeys.find(candidates, ["key_hash"], "rows")
    return (
        join_skewed_left(
            hashed_df, candidates, ["key_hash"], ["line_id"], "semi", hot=hot_keys
        )
        .groupBy(*key_columns)
        .agg(
            count_distinct("line_id").alias("line_count"),
            count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("line_count") > 1)
    )


def reconcile_figures(combined_df: DataFrame) -> DataFrame:
    """Count the keys per series that match, differ or appear in only one of the two files."""
    current = col("current")
    history = col("history")
    in_both = current.isNotNull() & history.isNotNull()
    values_match = current["value"].eqNullSafe(history["value"])
    return (
        combined_df.groupBy(*KEY_COLUMNS)
        .agg(
            latest_value_where(col("is_current")).alias("current"),
            latest_value_where(~col("is_current")).alias("history"),
        )
        .groupBy("series_id")
        .agg(
            count_if(in_both & values_match).alias("equal_keys"),
            count_if(in_both & ~values_match).alias("different_keys"),
            count_if(history.isNull()).alias("only_current"),
            count_if(current.isNull()).alias("only_alldata"),
            round_for_report(F.max(F.abs(current["value"] - history["value"]))).alias(
                "max_difference"
            ),
        )
    )


def find_coverage_gaps(series_points: DataFrame) -> DataFrame:
    """Find each range of missing quarters between consecutive points of a series."""
    series_window = Window.partitionBy("series_id").orderBy("quarter")
    gap_start = col("quarter") + 1
    gap_end = col("next_quarter") - 1
    return (
        series_points.withColumn("next_quarter", lead("quarter").over(series_window))
        .filter(gap_start <= gap_end)
        .select(
            "series_id",
            quarter_year(gap_start).alias("from_year"),
            quarter_period(gap_start).alias("from_period"),
            quarter_year(gap_end).alias("to_year"),
            quarter_period(gap_end).alias("to_period"),
            (gap_end - gap_start + 1).alias("missing_quarters"),
        )
    )


def find_annual_mean_mismatches(
    latest_observations: DataFrame, tolerance: float
) -> DataFrame:
    """Find complete years whose published and computed means differ by more than ``tolerance``."""
    published = value_in(feed.ANNUAL_MEAN)
    computed = sum(value_in(quarter) for quarter in feed.QUARTERS) / 4
    return (
        latest_observations.groupBy("series_id", "year")
        .agg(
            published.alias("published"),
            round_for_report(computed).alias("computed"),
            round_for_report(published - computed).alias("difference"),
        )
        .filter(F.abs("difference") > tolerance)
    )


def expectation_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the checked, failed and dropped rows for each dataset and quality rule."""

    def compute_observation_metrics(table: str) -> DataFrame:
        typed_df = cast_columns(
            read_table(spark, data_dir, table), feed.OBSERVATION_TYPES
        )
        return compute_rule_metrics(typed_df, feed.OBSERVATION_RULES)

    records = parse_landed_records(read_table(spark, data_dir, "landed_files"))
    metrics = {
        "obs_current": compute_observation_metrics("obs_current"),
        "obs_alldata": compute_observation_metrics("obs_alldata"),
        "series_raw": compute_rule_metrics(
            read_table(spark, data_dir, "series_raw"), feed.SERIES_RULES
        ),
        "population": compute_rule_metrics(records, feed.POPULATION_RULES),
    }
    return publish(union_tables(metrics, "dataset"), "rule_metrics", folder)


def observation_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split observations into typed and quarantine tables; return quarantined rows as raw text."""
    folder = folder or new_temp_path(spark, "quarantine")
    lines = read_table(spark, data_dir, "obs_current").select(
        "line_id", "source_file", *feed.OBSERVATION_TYPES
    )
    typed_df = cast_columns(
        lines.withColumn("raw", struct("*")), feed.OBSERVATION_TYPES
    )
    invalid_df = rejected(typed_df, feed.OBSERVATION_RULES).select(
        "raw.*", "failed_rules"
    )
    _, quarantined_df = run_concurrently(
        spark,
        [
            lambda: publish(observations(lines), "accepted", folder),
            lambda: publish(invalid_df, "quarantined", folder),
        ],
    )
    return quarantined_df


def dimension_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate series ids and codes, which would cause join fan-out."""
    return find_duplicate_keys(_read_dimensions(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series ids and codes that are referenced but missing from their dimension."""
    dimensions = _read_dimensions(spark, data_dir)
    orphans_by_table = {
        table: find_orphan_keys(
            read_table(spark, data_dir, table), foreign_keys, dimensions
        )
        for table, foreign_keys in FOREIGN_KEYS.items()
    }
    return union_tables(orphans_by_table, "table_name")


def observation_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys within a file release and report how their values differ."""
    return find_key_conflicts(read_table(spark, data_dir, "obs_alldata"))


def current_alldata_reconciliation(
    spark: SparkSession, data_dir: str, first_year: int = CURRENT_FILE_START_YEAR
) -> DataFrame:
    """Reconcile the latest observations in the current and full-history files for each series."""
    combined_df = union_current_and_history(
        read_table(spark, data_dir, "obs_current"),
        read_table(spark, data_dir, "obs_alldata"),
    )
    return reconcile_figures(combined_df.filter(col("year") >= first_year))


def series_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of quarters with no valid value within each series."""
    return find_coverage_gaps(points(read_table(spark, data_dir, "obs_alldata")))


def annual_average_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Find the years whose published mean differs from the mean of their four quarters."""
    return find_annual_mean_mismatches(
        get_latest_observations(read_table(spark, data_dir, "obs_alldata")), tolerance
    )


def _read_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_dimensions(
        read_table(spark, data_dir, "series_raw"),
        read_table(spark, data_dir, "code_labels"),
    )
