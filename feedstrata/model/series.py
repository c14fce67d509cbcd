"""Series metadata and the code lists used to label it."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedstrata.feed import SERIES_CODES, SERIES_RULES, UNKNOWN
from feedstrata.model.observations import PRECEDENCE_COLUMNS
from feedstrata.operators.cleaning import trim_string_columns
from feedstrata.operators.lookups import CodeLists, Lookup
from feedstrata.operators.rules import filter_valid_rows
from feedstrata.operators.versions import get_latest_records

SECTOR = Lookup("sector", "sector_code", "sector_name")
MEASURE = Lookup("measure", "measure_code", "measure_text")
CLASS = Lookup("class", "class_code", "class_text")
DURATION = Lookup("duration", "duration_code", "duration_text")
FOOTNOTE = Lookup("footnote", "footnote_codes", "footnote", UNKNOWN)
SEASONAL = Lookup("seasonal", "seasonal_code", "seasonal", UNKNOWN)

# Lookups for the legacy best-year report. It joins the seasonal label on the sector code, which
# rarely matches. Consumers depend on this behaviour, so the corrected report is a separate one.
BEST_YEAR_LABELS = (
    SECTOR,
    MEASURE,
    FOOTNOTE,
    CLASS,
    DURATION,
    replace(SEASONAL, code_column="sector_code"),
)


def clean_series_lines(lines_df: DataFrame) -> DataFrame:
    """Trim series lines from all releases and keep those that pass the quality rules."""
    return filter_valid_rows(
        trim_string_columns(lines_df, untouched=["source_file"]), SERIES_RULES
    )


def get_latest_series_codes(
    lines_df: DataFrame, code_cols: Sequence[str] = SERIES_CODES
) -> DataFrame:
    """Return the codes from the latest record for each series."""
    series_df = clean_series_lines(
        lines_df.select("series_id", *code_cols, *PRECEDENCE_COLUMNS)
    )
    return get_latest_records(series_df, ["series_id"], PRECEDENCE_COLUMNS).drop(
        *PRECEDENCE_COLUMNS
    )


def get_codes_by_release(
    lines_df: DataFrame, code_cols: Sequence[str] = SERIES_CODES
) -> DataFrame:
    """Return the codes from the last line for each series and ``release_no``."""
    series_df = clean_series_lines(
        lines_df.select("series_id", *code_cols, *PRECEDENCE_COLUMNS)
    )
    return get_latest_records(series_df, ["series_id", "release_no"], ["line_id"]).drop(
        "line_id"
    )


def get_code_lists(code_labels_df: DataFrame) -> CodeLists:
    """Return a function that gets a trimmed code list by name, including duplicate codes."""
    entries_df = trim_string_columns(code_labels_df)
    return lambda name: entries_df.filter(col("list_name") == name)


def get_latest_code_lists(code_labels_df: DataFrame) -> CodeLists:
    """Return a function that gets a trimmed code list by name, with the latest entry per code."""
    entries_df = get_latest_records(
        trim_string_columns(code_labels_df), ["list_name", "code"], ["line_id"]
    )
    return lambda name: entries_df.filter(col("list_name") == name)
