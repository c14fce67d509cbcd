"""Fetch directory listings and API documents from all sources, then download the listed files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, octet_length

from feedstrata.operators.stacking import union_tables
from feedstrata.plans.landing import API, WEBSITE, RequestLogs
from feedstrata.sources.listings import extract_listed_files, request_succeeded
from feedstrata.sources.tables import REQUEST_TABLES, SCHEMAS
from feedstrata.sources.web import WebClient, download
from feedstrata.storage.batches import BatchTable

# A fetch ID is the run number followed by 14 bits for the task and 33 bits for the row within it.
MAX_TASKS = 1 << 14
_IDS_PER_RUN = MAX_TASKS << 33


def fetch_sources(
    sources: DataFrame, client: WebClient, folder: str, tasks: int | None = None
) -> RequestLogs:
    """Download all source content into request logs in ``folder`` and return this run's logs.

    Each of the three steps is persisted on completion, so an interrupted run resumes from the
    first incomplete step.
    """
    spark = sources.sparkSession
    tasks = min(tasks or spark.sparkContext.defaultParallelism, MAX_TASKS)
    listing_log, download_log, response_log = (
        BatchTable(spark, f"{folder}/{name}.parquet", SCHEMAS[name])
        for name in REQUEST_TABLES
    )
    run_id = download_log.next_batch()

    def fetch_and_log(requests: DataFrame, log: BatchTable) -> DataFrame:
        results = download(requests.toDF("source_id", "url"), client, tasks).select(
            monotonically_increasing_id() + run_id * _IDS_PER_RUN,
            "source_id",
            lit(run_id),
            "url",
            "status",
            "fetched_at",
            "body",
        )
        log.append(results.toDF(*log.schema().names), run_id)
        return log.read(run_id)

    def get_source_urls(source_type: str) -> DataFrame:
        return sources.filter(col("source_type") == source_type).select(
            "source_id", "source_url"
        )

    listings = fetch_and_log(get_source_urls(WEBSITE), listing_log)
    responses = fetch_and_log(get_source_urls(API), response_log)
    listed_files = extract_listed_files(listings.filter(request_succeeded())).select(
        "source_id", "file_url"
    )
    return RequestLogs(listings, fetch_and_log(listed_files, download_log), responses)


def get_request_outcomes(logs: RequestLogs) -> DataFrame:
    """Return one row per request with its ``kind``, ``succeeded`` flag and response body size."""

    def select_outcomes(requests: DataFrame, body_col: str) -> DataFrame:
        size = octet_length(body_col).cast("bigint").alias("size_bytes")
        return requests.select(
            "source_id", "url", "status", request_succeeded().alias("succeeded"), size
        )

    outcomes_by_kind = {
        "listing": select_outcomes(logs.listings, "html"),
        "file": select_outcomes(logs.downloads, "content"),
        "document": select_outcomes(logs.responses, "body"),
    }
    return union_tables(outcomes_by_kind, "kind")
