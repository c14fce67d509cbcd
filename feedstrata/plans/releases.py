"""Snapshots, change feeds and revision statistics from the append-only release history."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from feedstrata.feed import OBSERVATION_TYPES, SERIES_CODES, UNKNOWN
from feedstrata.functions.numbers import round_for_report
from feedstrata.model.observations import (
    KEY_COLUMNS,
    PRECEDENCE_COLUMNS,
    parse_observations,
    latest_value_where,
    observations,
)
from feedstrata.model.series import get_codes_by_release, get_latest_series_codes
from feedstrata.operators.skew import HotKeys, join_skewed_left
from feedstrata.sources.tables import read_table
from feedstrata.storage.tables import materialize, publish

DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=UTC)

_RELEASE_KEY = ["source_file", "release_no"]


def get_latest_releases(lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return the observations in each landed file's latest release, dropping duplicate lines."""
    lines = lines.select("line_id", *_RELEASE_KEY, *OBSERVATION_TYPES)
    landed_paths = landed_files.select(col("path").alias("source_file"))
    releases = _build_release_index(lines)
    latest_releases = releases.filter(col("release_after").isNull()).join(
        landed_paths, "source_file", "semi"
    )
    hot_keys = HotKeys.find(releases, _RELEASE_KEY, "rows")
    snapshot = join_skewed_left(
        lines, latest_releases, _RELEASE_KEY, ["line_id"], "semi", hot=hot_keys
    )
    return observations(snapshot.distinct())


def diff_releases(lines: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between consecutive releases of each file.

    Each observation is compared with the previous and next rows for its key. It is an insert if
    the key is missing from the file's previous release, and an update if its value changed. A
    delete is emitted for the file's next release if the key is missing from that release.
    """
    parsed = parse_observations(lines)
    releases = _build_release_index(parsed)
    hot_keys = HotKeys.find(releases, _RELEASE_KEY, "rows")
    release_values = parsed.groupBy(*_RELEASE_KEY, *KEY_COLUMNS).agg(
        max_by("value", "line_id").alias("value")
    )

    key_window = Window.partitionBy("source_file", *KEY_COLUMNS).orderBy("release_no")
    release = col("release_no")
    prev_release = col("release_before")
    next_release = col("release_after")
    history = join_skewed_left(
        release_values, releases, _RELEASE_KEY, KEY_COLUMNS, hot=hot_keys
    ).withColumns(
        {
            "was_there": lag(release).over(key_window).eqNullSafe(prev_release),
            "stays": lead(release).over(key_window).eqNullSafe(next_release),
            "last_value": lag("value").over(key_window),
        }
    )
    value = col("value")
    prev_value = col("last_value")
    null_value = lit(None).cast("double")
    upsert_change = when(
        ~col("was_there"),
        _build_change_struct("insert", prev_release, release, null_value, value),
    ).when(
        prev_release.isNotNull() & ~value.eqNullSafe(prev_value),
        _build_change_struct("update", prev_release, release, prev_value, value),
    )
    delete_change = when(
        ~col("stays"),
        _build_change_struct("delete", release, next_release, value, null_value),
    )
    changes = history.select(
        "source_file", *KEY_COLUMNS, inline(array(upsert_change, delete_change))
    )
    return changes.dropna(subset=["change"]).select(
        *_RELEASE_KEY,
        *KEY_COLUMNS,
        "previous_release_no",
        "change",
        "old_value",
        "new_value",
    )


def compare_figures_as_of(lines: DataFrame, moment: datetime) -> DataFrame:
    """Return each key's latest value ingested before ``moment`` and its latest value overall."""
    return (
        parse_observations(lines)
        .groupBy(*KEY_COLUMNS)
        .agg(
            latest_value_where(col("ingested_at") < moment).alias("then"),
            latest_value_where(lit(True)).alias("now"),
        )
        .filter(col("then").isNotNull())
        .select(
            *KEY_COLUMNS,
            col("then.value").alias("value_then"),
            col("then.release_no").alias("release_then"),
            col("now.value").alias("value_now"),
            col("now.release_no").alias("release_now"),
        )
    )


def compute_revision_sizes(lines: DataFrame, sector_codes: DataFrame) -> DataFrame:
    """Aggregate revisions (latest minus first value) of republished keys by sector and year."""
    precedence = struct(*PRECEDENCE_COLUMNS)
    revision = max_by("value", precedence) - min_by("value", precedence)
    revisions = (
        parse_observations(lines)
        .filter(col("value").isNotNull())
        .groupBy(*KEY_COLUMNS)
        .agg(
            round_for_report(revision).alias("revision"),
            (F.min("release_no") < F.max("release_no")).alias("republished"),
        )
        .filter("republished")
    )
    return (
        revisions.join(sector_codes, "series_id", "left")
        .fillna({"sector_code": UNKNOWN})
        .groupBy("sector_code", "year")
        .agg(
            count("*").alias("key_count"),
            count_if(col("revision") != 0).alias("revised_count"),
            avg("revision").alias("mean_revision"),
            avg(F.abs("revision")).alias("mean_abs_revision"),
            F.max(F.abs("revision")).alias("max_abs_revision"),
        )
    )


def build_series_versions(series_lines: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each series' codes; ``to_release`` is exclusive."""
    series_window = Window.partitionBy("series_id").orderBy("release_no")
    codes = struct(*SERIES_CODES)
    return (
        get_codes_by_release(series_lines)
        .withColumn("is_unchanged", lag(codes).over(series_window).eqNullSafe(codes))
        .filter(~col("is_unchanged"))
        .select(
            "series_id",
            row_number().over(series_window).alias("version_no"),
            *SERIES_CODES,
            col("release_no").alias("from_release"),
            lead("release_no").over(series_window).alias("to_release"),
        )
    )


def latest_release_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot from the latest release of each file still in ``landed_files``."""
    lines = read_table(spark, data_dir, "obs_current")
    return get_latest_releases(lines, read_table(spark, data_dir, "landed_files"))


def release_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the inserts, updates and deletes between consecutive releases of each file."""
    return diff_releases(read_table(spark, data_dir, "obs_current"))


def observations_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each observation's value as of ``moment`` alongside its current value."""
    return compare_figures_as_of(read_table(spark, data_dir, "obs_current"), moment)


def revision_size_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and size of revisions to initial values, per sector and year."""
    sector_codes = get_latest_series_codes(
        read_table(spark, data_dir, "series_raw"), ["sector_code"]
    )
    return compute_revision_sizes(
        read_table(spark, data_dir, "obs_current"), sector_codes
    )


def series_dimension_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 series dimension, with the valid release range of each version."""
    history = build_series_versions(read_table(spark, data_dir, "series_raw"))
    return publish(history, "series_history", folder)


def _build_release_index(lines: DataFrame) -> DataFrame:
    """Return one row per file and release, with its row count and previous and next release.

    Materialized so that Spark knows its size and, while it is small, can broadcast it instead of
    shuffling the lines.
    """
    file_window = Window.partitionBy("source_file").orderBy("release_no")
    releases = lines.groupBy(*_RELEASE_KEY).agg(
        count("*").alias("rows"),
        lag("release_no").over(file_window).alias("release_before"),
        lead("release_no").over(file_window).alias("release_after"),
    )
    return materialize(releases, "releases")


def _build_change_struct(
    change_type: str,
    old_release: Column,
    new_release: Column,
    old_value: Column,
    new_value: Column,
) -> Column:
    return struct(
        new_release.alias("release_no"),
        old_release.alias("previous_release_no"),
        lit(change_type).alias("change"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
    )
