"""Extract links, listed files and crawl depths from crawled directory pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, posexplode

from feedstrata.functions.links import anchor_hrefs
from feedstrata.operators.graph import compute_shortest_distances
from feedstrata.operators.versions import get_latest_records_by_id
from feedstrata.plans.landing import WEBSITE
from feedstrata.sources.listings import (
    extract_linked_folders,
    extract_listed_files,
    request_succeeded,
)
from feedstrata.sources.tables import read_table


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return one row per link on each page, numbered from 1 in document order."""
    links = pages.select(
        "fetch_id", posexplode(anchor_hrefs("html")).alias("at", "href")
    )
    return links.select("fetch_id", (col("at") + 1).alias("link_no"), "href")


def summarise_listed_files(pages: DataFrame) -> DataFrame:
    """Summarise how often and when each directory listed each file, and whether it still does."""
    latest_pages = pages.groupBy("url").agg(F.max("fetch_id").alias("last_page"))
    files = (
        extract_listed_files(pages)
        .groupBy("url", "file_name")
        .agg(
            count("*").alias("times_listed"),
            F.min("fetched_at").alias("first_listed_at"),
            F.max("fetched_at").alias("last_listed_at"),
            F.max("fetch_id").alias("last_listed_in"),
        )
    )
    return files.join(latest_pages, "url").select(
        col("url").alias("listing_url"),
        "file_name",
        concat("url", "file_name").alias("file_url"),
        "times_listed",
        "first_listed_at",
        "last_listed_at",
        (col("last_listed_in") == col("last_page")).alias("still_listed"),
    )


def compute_crawl_depths(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each URL's link distance from the nearest website source, using the latest pages."""
    latest_pages = get_latest_records_by_id(
        pages.select("url", "fetch_id", "html"), "url", "fetch_id"
    )
    roots = sources.filter(col("source_type") == WEBSITE).select(
        col("source_url").alias("node")
    )
    # Roots and link targets without a page have no outgoing edges; the final join drops them.
    distances = compute_shortest_distances(
        roots, extract_linked_folders(latest_pages).toDF("node", "target")
    )
    return (
        pages.select("url")
        .distinct()
        .join(
            distances.withColumnsRenamed({"node": "url", "root": "root_url"}),
            "url",
            "left",
        )
        .select("url", "depth", "root_url")
    )


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every link target on successfully fetched pages, numbered in document order."""
    return extract_page_links(_read_successful_pages(spark, data_dir))


def listing_file_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a download list from the directory pages, including when each file was listed."""
    return summarise_listed_files(_read_successful_pages(spark, data_dir))


def listing_crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each directory page's crawl depth, in folder links from the nearest website source."""
    return compute_crawl_depths(
        _read_successful_pages(spark, data_dir),
        read_table(spark, data_dir, "source_list"),
    )


def _read_successful_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages").filter(request_succeeded())
