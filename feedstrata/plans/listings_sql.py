"""DuckDB SQL for page links, listed files and crawl depths."""

from feedstrata.model.shared_sql import LINKS_CTES, LISTED_FILES_CTES

PAGE_LINKS = f"WITH {LINKS_CTES} FROM links"

LISTED_FILE_SUMMARY = f"""
WITH {LISTED_FILES_CTES},
pages AS (
    SELECT *, fetch_id = max(fetch_id) OVER (PARTITION BY url) AS is_last
    FROM listing_pages WHERE status = 200
)
SELECT url AS listing_url, file_name, file_url, count(*) AS times_listed,
       min(fetched_at) AS first_listed_at, max(fetched_at) AS last_listed_at,
       bool_or(is_last) AS still_listed
FROM pages JOIN listed_files USING (fetch_id) GROUP BY ALL
"""

CRAWL_DEPTHS = f"""
WITH RECURSIVE {LINKS_CTES},
pages AS (SELECT url, max(fetch_id) AS fetch_id FROM listing_pages WHERE status = 200 GROUP BY url),
edges AS (
    SELECT url, regexp_extract(url, '^[^/]*//[^/]*') || href AS target
    FROM pages JOIN links USING (fetch_id) WHERE href LIKE '/%' AND href LIKE '%/'
),
reached(url, depth, root_url) USING KEY (url) AS (
    SELECT url, 0, url FROM pages
    WHERE url IN (SELECT source_url FROM source_list WHERE source_type = 'website')
    UNION ALL
    SELECT target, min(depth) + 1, min(root_url) FROM reached JOIN edges USING (url)
    WHERE target NOT IN (SELECT url FROM recurring.reached) GROUP BY target
)
SELECT url, depth, root_url FROM pages LEFT JOIN reached USING (url)
"""
