"""Ingestion of landed files into the raw (bronze) layer."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    json_array_length,
    lit,
    lower,
    map_filter,
    map_keys,
    sort_array,
    transform,
    try_element_at,
)

from feedstrata.feed import FEED_FOLDER
from feedstrata.functions.paths import has_parent_folder
from feedstrata.functions.text import strip_white_space
from feedstrata.layers.catalog import build_raw_table_comments, register_raw_tables
from feedstrata.layers.columns import serialize_fields
from feedstrata.layers.raw import RawLayer
from feedstrata.model.population import RECORDS_KEY, is_population_file
from feedstrata.plans.landing import restore_landing_area
from feedstrata.storage.folders import new_temp_path

logger = logging.getLogger(__name__)


def load_feed_folders(files: DataFrame, raw_folder: str) -> RawLayer:
    """Load the feed's TSV files from a stream with strict header validation."""
    raw = RawLayer(files.sparkSession, raw_folder, strict_headers=True)
    raw.load(files.filter(has_parent_folder("path", FEED_FOLDER)))
    rejected_count = raw.log.read().filter(col("outcome") == "rejected").count()
    if rejected_count:
        logger.warning(
            "%d files have been rejected; %s says why.", rejected_count, raw.log.folder
        )
    return raw


def get_raw_records(raw: RawLayer) -> DataFrame:
    """Return the lines of all raw tables as ``table_name``, ``source_file`` and ``record``."""
    return raw.lines.read().select(
        "table_name", "source_file", serialize_fields().alias("record")
    )


def compute_column_usage(files: DataFrame, lines: DataFrame) -> DataFrame:
    """For each raw table column, count the files that contain it and its non-null values."""
    group_cols = ["table_name", lower("name").alias("column_name")]
    header_names = files.select("table_name", explode("header").alias("name"))
    cells = lines.select("table_name", explode("fields").alias("name", "value"))
    file_counts = header_names.groupBy(*group_cols).agg(count("*").alias("file_count"))
    non_null_counts = cells.groupBy(*group_cols).agg(
        count("value").alias("filled_count")
    )
    return file_counts.join(
        non_null_counts, ["table_name", "column_name"], "left"
    ).fillna(0)


def bronze_tsv_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load new TSV files into one all-string table per file name and return the records."""
    return get_raw_records(_build_raw_layer(spark, data_dir, folder))


def bronze_table_catalog(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register the raw tables in a catalog database and report column usage."""
    raw = _build_raw_layer(spark, data_dir, folder)
    lines = spark.table(register_raw_tables(raw, database or f"raw_{uuid.uuid4().hex}"))
    return compute_column_usage(raw.loaded_files(), lines).join(
        build_raw_table_comments(raw), "table_name"
    )


def bronze_load_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load all landed files and report whether each was loaded, rejected or ignored."""
    folder = folder or new_temp_path(spark, "bronze")
    raw = RawLayer(spark, f"{folder}/raw", strict_headers=True)
    raw.load(restore_landing_area(spark, data_dir, f"{folder}/landing").stream())
    return raw.log.read().select("source_file", "table_name", "outcome", "reason")


def bronze_population_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load new population documents, including malformed ones, and summarise each stored row."""
    folder = folder or new_temp_path(spark, "bronze")
    landing_area = restore_landing_area(
        spark, data_dir, f"{folder}/landing", only=is_population_file("path")
    )
    raw = RawLayer(spark, f"{folder}/raw")
    raw.load(landing_area.stream())

    non_null_fields = map_keys(map_filter("fields", lambda _, value: value.isNotNull()))
    field_names = sort_array(
        array_distinct(transform(non_null_fields, strip_white_space))
    )
    data = try_element_at("fields", lit(RECORDS_KEY))
    return raw.documents.read().select(
        "source_file",
        col("fields").isNotNull().alias("is_valid"),
        array_join(field_names, ",").alias("field_names"),
        data.alias("data"),
        json_array_length(data).alias("record_count"),
    )


def _build_raw_layer(
    spark: SparkSession, data_dir: str, folder: str | None
) -> RawLayer:
    folder = folder or new_temp_path(spark, "bronze")
    in_feed_folder = has_parent_folder("path", FEED_FOLDER)
    landing_area = restore_landing_area(
        spark, data_dir, f"{folder}/landing", only=in_feed_folder
    )
    return load_feed_folders(landing_area.stream(), f"{folder}/raw")
