"""Streaming upserts that keep the latest value per key despite late, duplicate or unordered data.

Each table stores merge metadata alongside the current value: the latest record's precedence and
the running minima and maxima. Existing and incoming rows are merged by one aggregation that is
order-independent and idempotent. The streaming state store is not used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct

from feedstrata.model.observations import (
    KEY_COLUMNS,
    PRECEDENCE_COLUMNS,
    parse_observations,
)
from feedstrata.model.population import get_valid_fetched_records
from feedstrata.sources.tables import stream_table
from feedstrata.storage.folders import new_temp_path
from feedstrata.storage.keyed import KeyedTable
from feedstrata.streaming.runs import aggregate_stream

_FIGURE_SCHEMA = (
    "series_id string, year int, period string, value double, footnote_codes string, "
    "release_no int, line_id bigint, first_release_no int"
)
_POPULATION_SCHEMA = (
    "nation_id string, year int, population bigint, fetch_id bigint, first_population bigint, "
    "first_fetch_id bigint, revised boolean"
)


def upsert_figures(
    lines_df: DataFrame, folder: str, buckets: int | None = None
) -> DataFrame:
    """Upsert a stream of raw lines into a table of the latest value per key, and return it."""
    table = KeyedTable(
        lines_df.sparkSession,
        folder,
        _FIGURE_SCHEMA,
        KEY_COLUMNS,
        ["series_id"],
        buckets,
    )
    latest_record = max_by(
        struct("value", "footnote_codes", *PRECEDENCE_COLUMNS),
        struct(*PRECEDENCE_COLUMNS),
    )

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*KEY_COLUMNS)
            .agg(
                latest_record.alias("winner"),
                F.min("first_release_no").alias("first_release_no"),
            )
            .select(*KEY_COLUMNS, "winner.*", "first_release_no")
        )

    aggregate_stream(
        parse_observations(lines_df).withColumn("first_release_no", col("release_no")),
        table,
        aggregate_by_key,
    )
    return table.read().drop("line_id")


def upsert_populations(
    responses_df: DataFrame, folder: str, buckets: int | None = None
) -> DataFrame:
    """Upsert a stream of API responses into a table keyed by nation and year, and return it."""
    key_columns = ["nation_id", "year"]
    table = KeyedTable(
        responses_df.sparkSession,
        folder,
        _POPULATION_SCHEMA,
        key_columns,
        ["nation_id"],
        buckets,
    )
    is_revised = bool_or("revised") | (F.min("population") < F.max("population"))

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key_columns)
            .agg(
                F.max(struct("fetch_id", "population")).alias("last"),
                F.min(struct("first_fetch_id", "first_population")).alias("first"),
                is_revised.alias("revised"),
            )
            .select("nation_id", "year", "last.*", "first.*", "revised")
        )

    records_df = get_valid_fetched_records(responses_df).withColumns(
        {
            "first_fetch_id": col("fetch_id"),
            "first_population": col("population"),
            "revised": lit(False),
        }
    )
    aggregate_stream(records_df, table, aggregate_by_key)
    return table.read().drop("first_fetch_id")


def observations_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain a table of the latest value per series, year and period from the raw stream."""
    lines_df = stream_table(spark, data_dir, "obs_current")
    return upsert_figures(lines_df, folder or new_temp_path(spark, "figures"), buckets)


def population_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain a table of the current population per nation and year from the API responses."""
    responses_df = stream_table(spark, data_dir, "api_responses")
    return upsert_populations(
        responses_df, folder or new_temp_path(spark, "populations"), buckets
    )
