"""Map file header names to table columns.

Lines are stored with a ``fields`` map from header name to value, so files with different headers
load in a single write. A table's columns are projected from that map and keep their header names,
including dots and brackets. Underscores are appended only if a name is empty or collides with
another column under Spark's case-insensitive name resolution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    map_entries,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from feedstrata.functions.text import literal, quote_identifier

# Identify the source file and version of each row. Retained in the clean layer.
LINEAGE_COLUMNS = ("source_file", "delivery")

# Surplus fields and ingestion time. Retained only in the raw layer.
LOAD_COLUMNS = ("rescued_data", "ingested_at")

# Each free-text file adds a new header name, so only a table's most frequent names become
# columns. The remaining fields go into a single map column.
MAX_NAMED_COLUMNS = 1000
OTHER_FIELDS = "other_fields"


def select_by_header(lines: DataFrame, header_names: Sequence[str]) -> DataFrame:
    """Select the lineage columns and the given fields. Fields missing from a file are null."""
    fields = [try_element_at("fields", lit(name)).alias(name) for name in header_names]
    return lines.select(*LINEAGE_COLUMNS, *fields)


def serialize_fields() -> Column:
    """Serialize a line's non-null fields as tab-separated ``name=value`` pairs, sorted by name."""
    entries = sort_array(map_entries("fields"))
    pairs = transform(
        entries, lambda entry: concat(entry["key"], lit("="), entry["value"])
    )
    return array_join(pairs, "\t")


def infer_table_layouts(files: DataFrame) -> DataFrame:
    """Infer the column ``names`` per ``table_name``, with ``has_others`` set if fields remain.

    ``files`` has a ``delivery`` and a ``header`` for each file. Names are ordered by the delivery
    they first appeared in, then by average header position.
    """
    header_stats = (
        files.select(
            "table_name", "delivery", posexplode("header").alias("position", "name")
        )
        .groupBy("table_name", "name")
        .agg(
            count("*").alias("files"),
            struct(F.min("delivery"), avg("position"), "name").alias("column"),
        )
    )
    # Exclude names containing "${", which would trigger Spark SQL variable substitution.
    sql_safe_names = header_stats.filter(~col("name").contains("${"))
    rank = row_number().over(
        Window.partitionBy("table_name").orderBy(desc("files"), "name")
    )
    top_names = sql_safe_names.withColumn("rank", rank).filter(
        col("rank") <= MAX_NAMED_COLUMNS
    )
    names = sort_array(collect_list("column"))["name"].alias("names")
    return (
        header_stats.groupBy("table_name")
        .count()
        .join(top_names.groupBy("table_name").agg(names), "table_name", "left")
        .withColumn("names", coalesce("names", array()))
        .select(
            "table_name", "names", (col("count") > size("names")).alias("has_others")
        )
    )


def column_expressions(names: Sequence[str], has_others: bool) -> list[str]:
    """Build the SQL expressions that project ``fields`` for an :func:`infer_table_layouts` row."""
    used_names = {"", OTHER_FIELDS, *LINEAGE_COLUMNS, *LOAD_COLUMNS}
    expressions = []
    for name in names:
        column_name = name
        while column_name.casefold() in used_names:
            column_name += "_"
        used_names.add(column_name.casefold())
        expressions.append(
            f"try_element_at(fields, {literal(name)}) AS {quote_identifier(column_name)}"
        )
    if has_others:
        names_sql = f"CAST(array({', '.join(map(literal, names))}) AS ARRAY<STRING>)"
        other_fields_sql = f"map_filter(fields, (name, value) -> NOT array_contains({names_sql}, name))"
        expressions.append(f"{other_fields_sql} AS {OTHER_FIELDS}")
    return expressions


def with_named_columns(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Expand one table's ``fields`` map into columns, using the layout inferred from ``files``."""
    layout = infer_table_layouts(files).first()
    expressions = column_expressions(layout.names, layout.has_others) if layout else []
    return lines.selectExpr(*lines.drop("table_name", "fields").columns, *expressions)
