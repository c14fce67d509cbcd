"""Silver-layer jobs that convert raw text into trimmed, typed and validated tables."""

from pyspark.sql import Column, DataFrame, SparkSession

from feedstrata import feed
from feedstrata.functions.paths import (
    folder_of,
    has_parent_folder,
    table_name,
    table_name_for_file,
)
from feedstrata.layers.clean import CleanLayer
from feedstrata.layers.columns import LINEAGE_COLUMNS, serialize_fields
from feedstrata.layers.raw import RawLayer
from feedstrata.model.population import is_population_file
from feedstrata.model.series import clean_series_lines
from feedstrata.operators.cleaning import cast_columns
from feedstrata.operators.rules import enforce_rules
from feedstrata.plans.landing import restore_landing_area
from feedstrata.sources.tables import LINE_AUDIT_COLUMNS, read_all_columns, stream_table
from feedstrata.storage.folders import new_temp_path
from feedstrata.storage.tables import publish, read_or_empty
from feedstrata.streaming.runs import append_stream


def append_clean_observations(lines: DataFrame, folder: str) -> DataFrame:
    """Cast a raw stream, drop its audit columns and append the valid rows to a table."""
    typed_df = cast_columns(
        lines.select(*feed.OBSERVATION_TYPES), feed.OBSERVATION_TYPES
    )
    path = append_stream(enforce_rules(typed_df, feed.OBSERVATION_RULES), folder)
    return read_or_empty(lines.sparkSession, path, typed_df.schema)


def silver_observations_current(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the raw lines of the current files into a clean table."""
    lines = stream_table(spark, data_dir, "obs_current")
    return append_clean_observations(lines, folder or new_temp_path(spark, "silver"))


def silver_observations_alldata(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the raw lines of the full-history files into a clean table."""
    lines = stream_table(spark, data_dir, "obs_alldata")
    return append_clean_observations(lines, folder or new_temp_path(spark, "silver"))


def silver_series_snapshot(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the clean series table, keeping all source columns and trimming their values."""
    lines = read_all_columns(spark, data_dir, "series_raw").drop(*LINE_AUDIT_COLUMNS)
    return publish(clean_series_lines(lines), "series", folder)


def silver_population(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream population documents through the raw layer into a table of yearly records."""
    raw, clean = _prepare_layers(spark, data_dir, folder, is_population_file("path"))
    clean.load_population(raw)
    return clean.population().drop(*LINEAGE_COLUMNS)


def silver_reference_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream code lists and free-text files into nine trimmed tables and return their rows."""
    tables = [table_name_for_file(name) for name in feed.PASS_THROUGH_FILES]
    file_filter = has_parent_folder("path", feed.FEED_FOLDER) & table_name("path").isin(
        *tables
    )
    raw, clean = _prepare_layers(spark, data_dir, folder, file_filter)
    clean.load_pass_through(raw)
    lines = clean.pass_through_lines()
    folder_name = folder_of("source_file").alias("folder")
    return lines.select("table_name", folder_name, serialize_fields().alias("record"))


def _prepare_layers(
    spark: SparkSession, data_dir: str, folder: str | None, file_filter: Column
) -> tuple[RawLayer, CleanLayer]:
    folder = folder or new_temp_path(spark, "silver")
    raw = RawLayer(spark, f"{folder}/raw")
    raw.load(
        restore_landing_area(
            spark, data_dir, f"{folder}/landing", only=file_filter
        ).stream()
    )
    return raw, CleanLayer(spark, f"{folder}/clean")
