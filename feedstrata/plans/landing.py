"""Sync the landing area with the latest responses from each source.

A run first plans and logs an action for every file, comparing fingerprints only. It then
writes a single delivery containing the added and changed files along with the removals.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count_if,
    current_timestamp,
    explode,
    left,
    length,
    lit,
    octet_length,
    when,
)

from feedstrata.functions.json_text import normal_form
from feedstrata.functions.text import sha256_hex
from feedstrata.operators.skew import join_skewed_left
from feedstrata.operators.versions import get_latest_records, get_latest_records_by_id
from feedstrata.sources.landing_area import LandingArea
from feedstrata.sources.listings import extract_listed_files, request_succeeded
from feedstrata.sources.tables import REQUEST_TABLES, read_table
from feedstrata.storage.folders import new_temp_path
from feedstrata.storage.tables import rebalance_by, materialize

logger = logging.getLogger(__name__)

WEBSITE = "website"
API = "api"


@dataclass(frozen=True)
class RequestLogs:
    """Request logs for directory listings, file downloads and API documents."""

    listings: DataFrame
    downloads: DataFrame
    responses: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RequestLogs":
        """Read the three request tables from ``data_dir``."""
        return cls(*[read_table(spark, data_dir, name) for name in REQUEST_TABLES])


def plan_website_actions(
    sources: DataFrame, logs: RequestLogs, manifest: DataFrame
) -> DataFrame:
    """Plan an action for each file listed by a website or already landed under its target path.

    A source whose latest listing failed or contains no files gets no actions, so that an outage
    is not mistaken for an emptied directory.
    """
    websites = sources.filter(col("source_type") == WEBSITE)
    downloads = logs.downloads.withColumnRenamed("url", "file_url")
    latest_downloads = downloads.groupBy("file_url").agg(
        F.max("fetch_id").alias("fetch_id")
    )
    listed = _get_listed_paths(websites, logs.listings).join(
        latest_downloads, "file_url", "left"
    )
    listed = materialize(listed, "listed-files")
    landed = join_skewed_left(
        _explode_path_prefixes(manifest, websites),
        listed.select("source_id", "target_path").distinct(),
        ["target_path"],
        spread_by=["path"],
        how="inner",
    )
    # Skip runs that no listed file needs at scan time, and hash the content before the shuffle.
    min_fetch_id = listed.agg(F.min("fetch_id")).first()[0]
    fingerprints = downloads.filter(
        request_succeeded() & (col("fetch_id") >= min_fetch_id)
    ).select("file_url", "fetch_id", *_build_fingerprint_columns(col("content")))
    incoming = listed.join(fingerprints, ["file_url", "fetch_id"], "left")
    files = incoming.join(landed, ["source_id", "path"], "full")
    return _assign_actions(
        files, WEBSITE, col("sha256"), is_gone=col("file_url").isNull()
    )


def plan_api_actions(
    sources: DataFrame, logs: RequestLogs, manifest: DataFrame
) -> DataFrame:
    """Plan an action for each API document, ignoring whitespace and escaping differences."""
    responses = logs.responses.select(
        "source_id", "fetch_id", when(request_succeeded(), col("body")).alias("body")
    )
    fingerprints = (
        get_latest_records_by_id(responses, "source_id", "fetch_id")
        .withColumn("document", normal_form(col("body")))
        .select("source_id", "fetch_id", *_build_fingerprint_columns(col("document")))
    )
    files = (
        sources.filter(col("source_type") == API)
        .select("source_id", col("target_path").alias("path"))
        .join(fingerprints, "source_id", "left")
        .join(manifest, "path", "left")
    )
    return _assign_actions(files, API, col("json_sha256"), is_gone=lit(False))


def apply_actions(
    area: LandingArea, actions: DataFrame, logs: RequestLogs
) -> DataFrame:
    """Log the actions, apply them in a single delivery, and return this run's log.

    If sources conflict on a path, the latest fetch takes precedence, and the file is removed
    only if no source lists it. Reruns are therefore idempotent and deliver nothing.
    """
    batch_id = area.log.next_batch()
    area.log.append(actions.withColumn("logged_at", current_timestamp()), batch_id)
    action_log = area.log.read(batch_id)

    action = col("action")
    priority = when(action == "removed", 0).when(action == "failed", 1).otherwise(2)
    prioritised = action_log.withColumn("claim", priority)
    resolved = get_latest_records(
        prioritised, ["path"], ["claim", "fetch_id", "source_id"]
    )
    changes = resolved.filter(action.isin("added", "changed", "removed"))
    min_fetch_ids = dict(
        changes.groupBy("source_type").agg(F.min("fetch_id")).collect()
    )
    if min_fetch_ids:
        area.deliver(rebalance_by(_with_content(changes, logs, min_fetch_ids), "path"))
    return action_log


def land_sources(area: LandingArea, sources: DataFrame, logs: RequestLogs) -> DataFrame:
    """Land each source according to its type, and return its outcome and file counts."""
    unknown_count = sources.filter(~col("source_type").isin(WEBSITE, API)).count()
    if unknown_count:
        logger.error(
            "%d sources are of an unknown type and were not landed.", unknown_count
        )
    manifest = area.manifest()
    actions = plan_website_actions(sources, logs, manifest).union(
        plan_api_actions(sources, logs, manifest)
    )
    return _summarise_outcomes(sources, apply_actions(area, actions, logs))


def mirror_files(area: LandingArea, files: DataFrame) -> None:
    """Sync the landing area to match ``files`` exactly, delivering only the differences.

    Empty input is treated as an outage, so nothing is removed.
    """
    if files.isEmpty():
        return
    existing = area.manifest().select("path", "sha256")
    upserts = files.withColumn("sha256", sha256_hex("content")).join(
        existing, existing.columns, "anti"
    )
    removals = existing.join(files, "path", "anti").withColumn(
        "modified_at", current_timestamp()
    )
    changes = upserts.unionByName(removals, allowMissingColumns=True)
    if not changes.isEmpty():
        area.deliver(rebalance_by(changes, "path"))


def restore_landing_area(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    only: Column | str = "true",
) -> LandingArea:
    """Open the landing area in ``folder``. If new, seed it with ``landed_files`` matching ``only``."""
    area = LandingArea(spark, folder or new_temp_path(spark, "landing"))
    area.deliver(read_table(spark, data_dir, "landed_files").filter(only), delivery=0)
    return area


def land_website_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Mirror each web directory: save new and changed files and remove those no longer listed."""
    area = restore_landing_area(spark, data_dir, folder)
    logs = RequestLogs.read(spark, data_dir)
    actions = plan_website_actions(
        read_table(spark, data_dir, "source_list"), logs, area.manifest()
    )
    return apply_actions(area, actions, logs).select(
        "source_id", "path", "action", "size_bytes"
    )


def land_api_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save each API's latest document as normalised JSON, if it is valid and has changed."""
    area = restore_landing_area(spark, data_dir, folder)
    logs = RequestLogs.read(spark, data_dir)
    actions = plan_api_actions(
        read_table(spark, data_dir, "source_list"), logs, area.manifest()
    )
    return apply_actions(area, actions, logs).select(
        "source_id", "path", "fetch_id", "action"
    )


def land_all_sources(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land every configured source in the landing folder and return the outcome per source."""
    return land_sources(
        restore_landing_area(spark, data_dir, folder),
        read_table(spark, data_dir, "source_list"),
        RequestLogs.read(spark, data_dir),
    )


def _get_listed_paths(websites: DataFrame, listings: DataFrame) -> DataFrame:
    pages = get_latest_records_by_id(
        listings.select("url", "fetch_id", "status", "html"), "url", "fetch_id"
    )
    source_pages = websites.join(
        pages.filter(request_succeeded()), col("source_url") == col("url")
    )
    return extract_listed_files(source_pages).select(
        "source_id",
        "target_path",
        concat("target_path", "file_name").alias("path"),
        "file_url",
    )


def _explode_path_prefixes(manifest: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one row per landed file and path prefix that could match a ``target_path``.

    Truncating paths to the few distinct target path lengths turns a prefix match into an equi-join.
    """
    prefix_lengths = sources.agg(collect_set(length("target_path"))).scalar()
    return (
        manifest.withColumn("lengths", prefix_lengths)
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("path"))
        .select(
            left("path", "length").alias("target_path"), "path", "sha256", "size_bytes"
        )
    )


def _build_fingerprint_columns(content: Column) -> list[Column]:
    return [
        sha256_hex(content).alias("offered_sha256"),
        octet_length(content).cast("bigint").alias("offered_bytes"),
    ]


def _assign_actions(
    files: DataFrame, source_type: str, landed_sha256: Column, is_gone: Column
) -> DataFrame:
    action = (
        when(is_gone, "removed")
        .when(col("offered_sha256").isNull(), "failed")
        .when(col("size_bytes").isNull(), "added")
        .when(col("offered_sha256") == landed_sha256, "unchanged")
        .otherwise("changed")
    )
    resulting_size = when(
        col("action").isin("added", "changed"), col("offered_bytes")
    ).when(col("action") != "removed", col("size_bytes"))
    return files.withColumn("action", action).select(
        "source_id",
        lit(source_type).alias("source_type"),
        "path",
        "fetch_id",
        "action",
        resulting_size.alias("size_bytes"),
    )


def _with_content(
    changes: DataFrame, logs: RequestLogs, min_fetch_ids: dict[str, int]
) -> DataFrame:
    """Join changes to their content for delivery. ``min_fetch_ids`` lets scans skip old runs."""

    def get_upserts(
        source_type: str, requests: DataFrame, content: Column
    ) -> DataFrame:
        changed_files = changes.filter(col("source_type") == source_type).select(
            "fetch_id", "path"
        )
        recent_requests = requests.filter(
            col("fetch_id") >= min_fetch_ids.get(source_type)
        )
        return recent_requests.join(changed_files, "fetch_id").select(
            "path", "fetched_at", content
        )

    removals = changes.filter(col("action") == "removed").select(
        "path", "logged_at", lit(None)
    )
    return (
        get_upserts(WEBSITE, logs.downloads, col("content"))
        .union(get_upserts(API, logs.responses, normal_form(col("body"))))
        .union(removals)
        .toDF("path", "modified_at", "content")
    )


def _summarise_outcomes(sources: DataFrame, action_log: DataFrame) -> DataFrame:
    action = col("action")
    counts = action_log.groupBy("source_id").agg(
        count_if(action.isin("added", "changed")).alias("saved"),
        count_if(action == "unchanged").alias("skipped"),
        count_if(action == "removed").alias("removed"),
        count_if(action == "failed").alias("failed"),
    )
    outcome = (
        when(~col("source_type").isin(WEBSITE, API), "unknown_type")
        .when(col("failed").isNull(), "no_listing")
        .when(col("failed") > 0, "failed")
        .otherwise("ok")
    )
    return (
        sources.join(counts, "source_id", "left")
        .select(
            "source_id", "source_type", outcome.alias("outcome"), *counts.columns[1:]
        )
        .fillna(0)
    )
