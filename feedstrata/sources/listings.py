"""Extraction of file and subfolder links from crawled directory listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, concat, explode, length, substr

from feedstrata.functions.links import anchor_hrefs
from feedstrata.functions.paths import url_origin, url_path


def request_succeeded() -> Column:
    """Check whether a logged request returned HTTP 200. A null status counts as a failure."""
    return col("status").eqNullSafe(200)


def extract_listed_files(pages: DataFrame) -> DataFrame:
    """Return one row per page and distinct listed file, with ``file_name`` and ``file_url``.

    A link counts as a file if it starts with the page's path and does not end in a slash. All
    columns of ``pages`` except ``html`` are kept.
    """
    prefix = col("_prefix")
    links = F.filter(
        anchor_hrefs("html"), lambda href: href.startswith(prefix) & ~href.endswith("/")
    )
    return (
        pages.withColumn("_prefix", url_path("url"))
        .withColumn("_link", explode(array_distinct(links)))
        .withColumn("file_name", substr("_link", length(prefix) + 1))
        .withColumn("file_url", concat("url", "file_name"))
        .drop("html", "_prefix", "_link")
    )


def extract_linked_folders(pages: DataFrame) -> DataFrame:
    """Return one row per page ``url`` and distinct linked ``folder_url`` on the same host."""
    links = F.filter(
        anchor_hrefs("html"), lambda href: href.startswith("/") & href.endswith("/")
    )
    return (
        pages.withColumn("origin", url_origin("url"))
        .withColumn("link", explode(array_distinct(links)))
        .select("url", concat("origin", "link").alias("folder_url"))
    )
