"""Incremental tables built from the directory listing and download streams.

Requests are logged out of order, and a late arrival can change an earlier result. Each batch is
therefore appended to a narrow log table, from which the affected part of the result is
recomputed. Response bodies are read only in the batch in which they arrive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    timestamp_add,
    when,
)

from feedstrata.functions.periods import utc_date, utc_hour
from feedstrata.functions.text import sha256_hex
from feedstrata.operators.versions import get_change_history
from feedstrata.sources.listings import extract_listed_files, request_succeeded
from feedstrata.sources.tables import stream_table
from feedstrata.storage.batches import BatchTable
from feedstrata.storage.folders import new_temp_path
from feedstrata.storage.keyed import KeyedTable
from feedstrata.storage.tables import rebalance_by, read_or_empty, replace_partitions
from feedstrata.streaming.runs import for_each_batch

_DOWNLOAD_SCHEMA = (
    "fetch_id bigint, fetched_at timestamp, size_bytes bigint, sha256 string"
)
_EVENT_SCHEMA = (
    "file_url string, at timestamp, day date, listing_fetch_id bigint, served boolean"
)
_MATCH_SCHEMA = "listing_fetch_id bigint, file_url string, attempt_count bigint, downloaded_at timestamp"


def get_content_archive(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of each archived version's ``content``, deduplicated by ``sha256``."""
    return BatchTable(spark, f"{folder}/contents", "sha256 string, content string")


def archive_versions(
    fetches_df: DataFrame, folder: str, buckets: int | None = None
) -> DataFrame:
    """Archive the content of a stream of downloads and return each URL's version history."""
    spark = fetches_df.sparkSession
    archive = get_content_archive(spark, folder)

    def create_url_table(name: str, columns_ddl: str, id_column: str) -> KeyedTable:
        schema = f"url string, {columns_ddl}"
        return KeyedTable(
            spark, f"{folder}/{name}", schema, ["url", id_column], ["url"], buckets
        )

    download_log = create_url_table("downloads", _DOWNLOAD_SCHEMA, "fetch_id")
    versions_table = create_url_table(
        "versions", f"version_no int, {_DOWNLOAD_SCHEMA}", "version_no"
    )

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Most downloads are duplicates. Unlike dropDuplicates, distinct drops them without a sort.
        distinct_df = batch_df.select("sha256", "content").distinct()
        archive.append(distinct_df.join(archive.read(), "sha256", "anti"), batch_id)

        # A new download can add or renumber a URL's versions, but never reduces their count.
        history_df = download_log.groups_of(
            download_log.upsert(batch_df.drop("content"), batch_id)
        )
        order_by = ["fetched_at", "fetch_id"]
        hour = utc_hour("fetched_at")
        versions_table.upsert(
            get_change_history(history_df, "url", order_by, "sha256", stretch=hour),
            batch_id,
        )

    downloads_df = fetches_df.filter(request_succeeded()).select(
        "url",
        "fetch_id",
        "fetched_at",
        octet_length("content").cast("bigint").alias("size_bytes"),
        sha256_hex("content").alias("sha256"),
        "content",
    )
    for_each_batch(downloads_df, folder, archive_batch)
    download_log.compact()
    versions_table.compact()
    return versions_table.read()


def count_attempts_within_hour(events_df: DataFrame) -> DataFrame:
    """Count download attempts for each listed URL in the hour after its listing, bounds inclusive.

    This avoids a range join of listings and downloads. The interval spans two clock hours, so a
    boundary row is emitted at each end. Running totals per URL and clock hour then cover the
    attempts after the start boundary and before the end boundary.
    """
    is_listing = col("listing_fetch_id").isNotNull()
    is_end = col("is_end")
    timeline_df = events_df.withColumn(
        "is_end", explode(when(is_listing, lit([False, True])).otherwise(lit([False])))
    ).withColumn("at", timestamp_add("HOUR", is_end.cast("int"), "at"))

    hour_window = Window.partitionBy("file_url", "hour")
    asc_window = hour_window.orderBy("at")
    desc_window = hour_window.orderBy(desc("at"))
    attempts = count("served")
    first_success = F.min(when(col("served"), col("at")))
    return (
        timeline_df.withColumn("hour", utc_hour("at"))
        .withColumns(
            {
                name: when(is_end, agg.over(asc_window)).otherwise(
                    agg.over(desc_window)
                )
                for name, agg in {
                    "attempts": attempts,
                    "first_success": first_success,
                }.items()
            }
        )
        .filter(is_listing)
        .groupBy("listing_fetch_id", "file_url", "day")
        .agg(
            F.sum("attempts").alias("attempt_count"),
            F.min("first_success").alias("downloaded_at"),
        )
    )


def match_downloads(
    pages_df: DataFrame, fetches_df: DataFrame, folder: str
) -> DataFrame:
    """Match streamed listings to downloads in a table partitioned by listing day, and return it."""
    spark = pages_df.sparkSession
    event_log = BatchTable(spark, f"{folder}/events", _EVENT_SCHEMA)
    day = col("day")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sort by day so that date filters can skip the Parquet pages of other days.
        event_log.append(batch_df.sortWithinPartitions("day"), batch_id)
        # A download just after midnight can match a listing from the previous day.
        candidate_days = explode(
            array(day, utc_date(timestamp_add("HOUR", lit(-1), "at")))
        )
        affected_days = [
            row[0]
            for row in event_log.read(batch_id)
            .select(candidate_days)
            .distinct()
            .collect()
        ]
        input_days = {
            *affected_days,
            *(affected_day + timedelta(days=1) for affected_day in affected_days),
        }
        matches_df = count_attempts_within_hour(
            event_log.read().filter(day.isin(*input_days))
        )
        updates_df = rebalance_by(matches_df.filter(day.isin(*affected_days)), "day")
        replace_partitions(updates_df, f"{folder}/matches", "day")

    listings_df = extract_listed_files(pages_df.filter(request_succeeded())).select(
        "file_url", "fetched_at", col("fetch_id").alias("listing_fetch_id")
    )
    attempts_df = fetches_df.select(
        col("url").alias("file_url"), "fetched_at", request_succeeded().alias("served")
    )
    events_df = listings_df.unionByName(attempts_df, allowMissingColumns=True)
    events_df = events_df.withColumnRenamed("fetched_at", "at").withColumn(
        "day", utc_date("at")
    )
    for_each_batch(events_df, folder, match_batch)
    return read_or_empty(spark, f"{folder}/matches", _MATCH_SCHEMA).drop("day")


def stream_file_versions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Archive a numbered version of each file whenever its downloaded content changes."""
    fetches_df = stream_table(spark, data_dir, "file_fetches")
    return archive_versions(
        fetches_df, folder or new_temp_path(spark, "versions"), buckets
    )


def stream_listing_fetch_match(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report whether and when each listed file was downloaded within an hour of its listing."""
    return match_downloads(
        stream_table(spark, data_dir, "listing_pages"),
        stream_table(spark, data_dir, "file_fetches"),
        folder or new_temp_path(spark, "matches"),
    )
