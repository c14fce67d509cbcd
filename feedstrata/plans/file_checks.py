"""Pre-load data quality checks for landed files and API responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    map_from_entries,
    map_keys,
    octet_length,
    size,
    struct,
    trim,
    try_element_at,
    when,
)

from feedstrata.feed import FEED_FOLDER
from feedstrata.functions import json_text
from feedstrata.functions.numbers import finite_or_null, to_double, to_int
from feedstrata.functions.paths import (
    file_name,
    folder_of,
    has_parent_folder,
    table_name,
)
from feedstrata.functions.text import sha256_hex
from feedstrata.model.population import DECLARED_TYPES, RECORDS_KEY
from feedstrata.operators.skew import join_skewed_left
from feedstrata.sources import delimited
from feedstrata.sources.listings import request_succeeded
from feedstrata.sources.tables import read_table
from feedstrata.storage.tables import materialize, publish


def build_file_inventory(landed_files: DataFrame) -> DataFrame:
    """Return each file with its checksum, number of copies and table name collision flag."""
    # Materialize so that file contents are read and hashed only once.
    files = materialize(
        landed_files.select(
            "path",
            file_name("path").alias("file_name"),
            table_name("path").alias("table_name"),
            octet_length("content").cast("bigint").alias("size_bytes"),
            sha256_hex("content").alias("sha256"),
        ),
        "fingerprints",
    )
    copy_counts = files.groupBy("sha256").agg(count("*").alias("copies"))
    table_window = Window.partitionBy(folder_of("path"), "table_name")
    return join_skewed_left(
        files, copy_counts, ["sha256"], spread_by=["path"]
    ).withColumn("name_clash", count("*").over(table_window) > 1)


def detect_header_drift(landed_files: DataFrame, column_specs: DataFrame) -> DataFrame:
    """Return missing, duplicate and unexpected header columns, flagging those that block a load."""
    specs_by_file = (
        column_specs.groupBy("file_name", "column_name")
        .agg(bool_or("required").alias("required"))
        .groupBy("file_name")
        .agg(
            map_from_entries(collect_list(struct("column_name", "required"))).alias(
                "specs"
            )
        )
    )
    headers = landed_files.select(
        "path",
        file_name("path").alias("file_name"),
        delimited.parse_header().alias("header"),
    )
    occurrences = size("header") - size(array_remove("header", col("column_name")))
    required = try_element_at("specs", "column_name")
    issue = (
        when(occurrences == 0, "missing")
        .when(occurrences > 1, "repeated")
        .when(required.isNull(), "unexpected")
    )
    is_blocking = when(occurrences == 0, required).otherwise(occurrences > 1)
    return (
        headers.join(specs_by_file, "file_name")
        .withColumn("column_name", explode(array_union("header", map_keys("specs"))))
        .select(
            "path", "column_name", issue.alias("issue"), is_blocking.alias("blocking")
        )
        .dropna(subset=["issue"])
    )


def validate_values(landed_files: DataFrame, column_specs: DataFrame) -> DataFrame:
    """Count empty values and type mismatches per file and column spec, with a ``passed`` flag."""
    spec = struct("spec_id", "column_name", "data_type", "required")
    specs_by_file = column_specs.groupBy("file_name").agg(
        collect_list(spec).alias("specs")
    )
    named_files = landed_files.withColumn("file_name", file_name("path"))
    files = delimited.filter_files_with_unique_columns(
        named_files.join(specs_by_file, "file_name")
    )
    cells = delimited.parse_data_lines(files).select(
        "path", "header", "fields", inline("specs")
    )
    value = col("value")
    is_type_mismatch = when(col("data_type") == "int", to_int(value).isNull()).when(
        col("data_type") == "double", finite_or_null(to_double(value)).isNull()
    )
    counts = (
        cells.withColumn("value", trim(delimited.get_field_by_name(col("column_name"))))
        .groupBy("path", "spec_id")
        .agg(
            count("*").alias("line_count"),
            count_if(value.isNull() | (value == "")).alias("empty_count"),
            count_if((value != "") & is_type_mismatch).alias("bad_type_count"),
        )
    )
    passed = (col("bad_type_count") == 0) & ~(
        col("required") & (col("empty_count") > 0)
    )
    return (
        files.select("path", inline("specs"))
        .join(counts, ["path", "spec_id"], "left")
        .fillna(0)
        .withColumn("passed", passed)
        .drop("data_type", "required")
    )


def find_ragged_lines(files: DataFrame) -> DataFrame:
    """Return lines whose field count differs from the header's, with any surplus text."""
    lines = delimited.parse_data_lines(
        files.withColumn("header", delimited.parse_header())
    )
    return lines.filter(size("fields") != size("header")).select(
        "path",
        "line_no",
        size("header").alias("expected_fields"),
        size("fields").alias("found_fields"),
        "line",
        delimited.get_surplus_text().alias("surplus"),
    )


def profile_record_fields(responses: DataFrame) -> DataFrame:
    """Count each field name and JSON type in the records of successful responses."""
    declared_fields = [
        f"{dtype}:{name}" for name, dtypes in DECLARED_TYPES.items() for dtype in dtypes
    ]
    return (
        responses.filter(request_succeeded())
        .withColumn("data", json_text.get_field(col("body"), RECORDS_KEY))
        .withColumn("record", explode(json_text.array_elements(col("data"))))
        .select(
            "fetch_id", "fetched_at", inline(json_text.object_entries(col("record")))
        )
        .groupBy(
            col("key").alias("field_name"),
            json_text.json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("record_count"),
            count_distinct("fetch_id").alias("response_count"),
            F.min("fetched_at").alias("first_seen_at"),
        )
        .withColumn(
            "declared", concat_ws(":", "json_type", "field_name").isin(*declared_fields)
        )
    )


def landed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its size, checksum, number of copies and name collision flag."""
    return build_file_inventory(read_table(spark, data_dir, "landed_files"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header columns that are missing, duplicated or not registered for their file name."""
    specs = read_table(spark, data_dir, "column_specs")
    return detect_header_drift(read_table(spark, data_dir, "landed_files"), specs)


def landed_value_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the values in landed files against the registered types and required flags."""
    specs = read_table(spark, data_dir, "column_specs")
    return validate_values(read_table(spark, data_dir, "landed_files"), specs)


def ragged_line_rescue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save lines with the wrong field count, including the text that loading would drop."""
    files = read_table(spark, data_dir, "landed_files").filter(
        has_parent_folder("path", FEED_FOLDER)
    )
    return publish(find_ragged_lines(files), "rescued_lines", folder)


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the declared and undeclared fields and JSON types returned by the population API."""
    return profile_record_fields(read_table(spark, data_dir, "api_responses"))
