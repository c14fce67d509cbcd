"""Yearly population records, from landed documents and from API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from feedstrata.feed import POPULATION_FILE, POPULATION_RULES
from feedstrata.functions import json_text
from feedstrata.functions.paths import has_file_name
from feedstrata.operators.rules import filter_valid_rows
from feedstrata.operators.versions import get_latest_records
from feedstrata.sources.listings import request_succeeded

# The JSON key that contains a document's records.
RECORDS_KEY = "data"

# The fields of a record and the JSON types that the API declares for them.
DECLARED_TYPES = {
    "Nation ID": ("string",),
    "Nation": ("string",),
    "Year": ("integer",),
    "Population": ("integer", "decimal"),
}

RECORD_SCHEMA = "nation_id string, year int, nation string, population bigint"


def is_population_file(path: Column | str) -> Column:
    """Return whether a landed path is a population document."""
    return has_file_name(path, POPULATION_FILE)


def flatten_records(df: DataFrame, data: Column, *keep: str) -> DataFrame:
    """Explode ``data``, a marked JSON value, into typed rows, preserving the ``keep`` columns.

    No quality rules are applied. A field of the wrong type becomes null without affecting others.
    """
    records = json_text.parse_records(col("_data"), list(DECLARED_TYPES))
    return (
        df.select(*keep, data.alias("_data"))
        .select(
            *keep, inline(records).alias("nation_id", "nation", "year", "population")
        )
        .select(
            *keep,
            json_text.as_text(col("nation_id")).alias("nation_id"),
            json_text.as_int(col("year")).alias("year"),
            json_text.as_text(col("nation")).alias("nation"),
            json_text.as_truncated_bigint(col("population")).alias("population"),
        )
    )


def parse_landed_records(files_df: DataFrame) -> DataFrame:
    """Parse all records from valid landed population documents, with their ``path``."""
    data = json_text.get_field(col("content"), RECORDS_KEY)
    return flatten_records(files_df.filter(is_population_file("path")), data, "path")


def get_valid_landed_records(files_df: DataFrame) -> DataFrame:
    """Return the landed records that pass the quality rules, with their ``path``."""
    return filter_valid_rows(parse_landed_records(files_df), POPULATION_RULES)


def get_valid_fetched_records(responses_df: DataFrame) -> DataFrame:
    """Return valid records that have a nation ID from successful responses, with ``fetch_id``."""
    data = json_text.get_field(col("body"), RECORDS_KEY)
    records_df = flatten_records(
        responses_df.filter(request_succeeded()), data, "fetch_id"
    )
    return (
        filter_valid_rows(records_df, POPULATION_RULES)
        .dropna(subset=["nation_id"])
        .drop("nation")
    )


def get_latest_populations(responses_df: DataFrame) -> DataFrame:
    """Return the last fetched ``population`` per nation and year, taking the largest on ties."""
    return get_latest_records(
        get_valid_fetched_records(responses_df),
        ["nation_id", "year"],
        ["fetch_id", "population"],
    )
