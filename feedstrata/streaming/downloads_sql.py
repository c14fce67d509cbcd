"""DuckDB reference queries for the download tables after their streams are fully processed."""

from feedstrata.model.shared_sql import LISTED_FILES_CTES

FILE_VERSIONS = """
WITH changes AS (
    FROM file_fetches WHERE status = 200
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id)
)
SELECT url,
       (row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id))::INTEGER AS version_no,
       fetch_id, fetched_at, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM changes
"""

DOWNLOADS_AFTER_LISTING = f"""
WITH {LISTED_FILES_CTES}
SELECT page.fetch_id AS listing_fetch_id, file_url, count(d.fetch_id) AS attempt_count,
       min(d.fetched_at) FILTER (d.status = 200) AS downloaded_at
FROM listing_pages page
JOIN listed_files USING (fetch_id)
LEFT JOIN file_fetches d ON d.url = file_url
    AND d.fetched_at BETWEEN page.fetched_at AND page.fetched_at + INTERVAL 1 HOUR
GROUP BY ALL
"""
