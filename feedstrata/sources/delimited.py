"""Parsing of tab-separated files stored one per row in a ``content`` column.

Spark's CSV reader applies one schema to all files by position. Here each file has its own
header and column order, so lines are split with expressions and columns are resolved by name.
Lines end in LF or CRLF, whitespace-only lines are skipped, and quotes are treated as literal
characters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    col,
    get,
    lit,
    lower,
    map_from_arrays,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    replace,
    size,
    split,
    transform,
    when,
)

from feedstrata.functions.text import WHITE_SPACE, is_blank, strip_white_space

# Captures a file's leading blank lines (group 1) and its header line (group 2).
_HEADER_PATTERN = rf"\A((?:[{WHITE_SPACE}&&[^\n]]*+\n)*+)([^\n]*+)"


def parse_header() -> Column:
    """Return a file's stripped column names, or an empty array if the file is blank."""
    line = regexp_extract("content", _HEADER_PATTERN, 2)
    names = transform(split(line, "\t"), strip_white_space)
    return when(is_blank(line), array()).otherwise(names)


def get_header_error(names: Column, strict: bool) -> Column:
    """Return the validation error for a header, or null if it is valid.

    ``strict`` also rejects names that a table could not store without renaming: empty
    names, and names that differ only in case.
    """
    error = when(size(names) == 0, "no header")
    if strict:
        error = error.when(array_contains(names, ""), "empty column name")
        names = transform(names, lambda name: lower(name))
    return error.when(_has_duplicates(names), "repeated column name")


def filter_files_with_unique_columns(files: DataFrame) -> DataFrame:
    """Add a ``header`` column and drop files with duplicate column names."""
    return files.withColumn("header", parse_header()).filter(
        ~_has_duplicates(col("header"))
    )


def parse_data_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per data line, with ``line_no`` (1-based), ``line`` and ``fields``.

    All columns of ``files`` except ``content`` are kept on each row.
    """
    header_index = regexp_count(
        regexp_extract("content", _HEADER_PATTERN, 1), lit("\n")
    )
    lines = split(replace("content", lit("\r\n"), lit("\n")), "\n")
    return (
        files.withColumn("_header_at", header_index)
        .select("*", posexplode(lines).alias("_at", "line"))
        .filter((col("_at") > col("_header_at")) & ~is_blank(col("line")))
        .withColumns({"line_no": col("_at") + 1, "fields": split("line", "\t")})
        .drop("content", "_header_at", "_at")
    )


def get_field_by_name(name: Column | str) -> Column:
    """Return a field by column name, or null if it is empty or the column or field is missing."""
    index = (array_position("header", name) - 1).cast("int")
    return nullif(get("fields", index), lit(""))


def build_field_map() -> Column:
    """Map header names, which must be unique, to a line's fields. Empty fields become null."""
    values = transform("header", lambda _, index: nullif(get("fields", index), lit("")))
    return map_from_arrays("header", values)


def get_surplus_text() -> Column:
    """Return the fields beyond those named in ``header``, tab-joined, or null if there are none."""
    expected = size("header")
    actual = size("fields")
    return when(
        actual > expected, array_join(F.slice("fields", expected + 1, actual), "\t")
    )


def read_columns(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Read the named string columns from every line, keeping the file's metadata columns.

    Files with duplicate column names are skipped.
    """
    metadata_columns = [name for name in files.columns if name != "content"]
    lines = parse_data_lines(filter_files_with_unique_columns(files))
    return lines.select(
        *metadata_columns, *[get_field_by_name(name).alias(name) for name in names]
    )


def _has_duplicates(names: Column) -> Column:
    return size(array_distinct(names)) < size(names)
