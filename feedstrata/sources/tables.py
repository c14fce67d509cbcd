"""Input table schemas and readers. Each table is a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from feedstrata.storage.folders import is_file
from feedstrata.storage.tables import FILES_PER_BATCH, column_names, stream_parquet

_REQUEST_SCHEMA = "fetch_id bigint, source_id bigint, run_no int, url string, status int, fetched_at timestamp"
_RELEASE_SCHEMA = (
    "source_file string, release_no int, released_at timestamp, ingested_at timestamp"
)
_OBSERVATION_SCHEMA = (
    "line_id bigint, series_id string, year string, period string, value string, "
    f"footnote_codes string, {_RELEASE_SCHEMA}"
)

SCHEMAS = {
    "source_list": "source_id bigint, source_type string, source_url string, target_path string",
    "listing_pages": f"{_REQUEST_SCHEMA}, html string",
    "file_fetches": f"{_REQUEST_SCHEMA}, content string",
    "api_responses": f"{_REQUEST_SCHEMA}, body string",
    "landed_files": "path string, modified_at timestamp, content string",
    "obs_current": _OBSERVATION_SCHEMA,
    "obs_alldata": _OBSERVATION_SCHEMA,
    "series_raw": (
        "line_id bigint, series_id string, sector_code string, class_code string, "
        "measure_code string, duration_code string, seasonal_code string, "
        f"footnote_codes string, {_RELEASE_SCHEMA}"
    ),
    "code_labels": "line_id bigint, list_name string, code string, label string",
    "column_specs": (
        "spec_id bigint, file_name string, column_name string, data_type string, required boolean"
    ),
}

# Request logs for directory pages, listed files and API documents.
REQUEST_TABLES = ("listing_pages", "file_fetches", "api_responses")

# The append-only tables of text lines from earlier releases.
LINE_TABLES = ("obs_current", "obs_alldata", "series_raw")

# Ingestion metadata columns of the line tables, as opposed to source data columns.
LINE_AUDIT_COLUMNS = (
    "line_id",
    "source_file",
    "release_no",
    "released_at",
    "ingested_at",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.select(*column_names(SCHEMAS[name]))


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the merged schema of its files, including undeclared columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet", mergeSchema=True)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream."""
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # A file stream treats a plain path as a folder, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    df = stream_parquet(spark, path, SCHEMAS[name], files_per_batch)
    return df.select(*column_names(SCHEMAS[name]))
