"""DuckDB SQL for landing actions and outcomes."""

from feedstrata.model.shared_sql import LISTED_FILES_CTES, strict_json_sql

WEBSITE_CTES = f"""
{LISTED_FILES_CTES},
listed AS (
    SELECT s.source_id, target_path, target_path || file_name AS path, file_url
    FROM source_list s
    JOIN (SELECT url, max(fetch_id) AS fetch_id FROM listing_pages GROUP BY url) ON url = source_url
    JOIN listed_files USING (fetch_id)
    WHERE source_type = 'website'
),
website_files AS (
    SELECT f.source_id, f.path,
           CASE WHEN file_url IS NULL THEN 'removed'
                WHEN d.status IS DISTINCT FROM 200 THEN 'failed'
                WHEN held.content IS NULL THEN 'added'
                WHEN held.content <> d.content THEN 'changed' ELSE 'unchanged' END AS action,
           CASE action WHEN 'removed' THEN NULL WHEN 'failed' THEN held.content
                ELSE d.content END AS content
    FROM (
        SELECT source_id, path FROM listed
        UNION
        SELECT source_id, path FROM (SELECT DISTINCT source_id, target_path FROM listed)
        JOIN landed_files ON starts_with(path, target_path)
    ) f
    LEFT JOIN listed USING (source_id, path)
    LEFT JOIN landed_files held USING (path)
    LEFT JOIN (SELECT DISTINCT ON (url) * FROM file_fetches ORDER BY fetch_id DESC) d
        ON d.url = file_url
)"""

API_CTES = f"""
api_files AS (
    SELECT source_id, target_path AS path, fetch_id,
           CASE WHEN status IS DISTINCT FROM 200 OR offered IS NULL THEN 'failed'
                WHEN content IS NULL THEN 'added'
                WHEN offered = json({strict_json_sql("content")})::VARCHAR THEN 'unchanged'
                ELSE 'changed' END AS action
    FROM source_list
    LEFT JOIN (
        SELECT DISTINCT ON (source_id) *, json({strict_json_sql("body")})::VARCHAR AS offered
        FROM api_responses ORDER BY fetch_id DESC
    ) USING (source_id)
    LEFT JOIN landed_files held ON held.path = target_path
    WHERE source_type = 'api'
)"""

WEBSITE_ACTIONS = f"""
WITH {WEBSITE_CTES}
SELECT source_id, path, action, strlen(content) AS size_bytes FROM website_files
"""

API_ACTIONS = f"WITH {API_CTES} FROM api_files"

SOURCE_OUTCOMES = f"""
WITH {WEBSITE_CTES}, {API_CTES}
SELECT source_id, source_type,
       CASE WHEN source_type NOT IN ('website', 'api') THEN 'unknown_type'
            WHEN count(action) = 0 THEN 'no_listing'
            WHEN bool_or(action = 'failed') THEN 'failed' ELSE 'ok' END AS outcome,
       count(*) FILTER (action IN ('added', 'changed')) AS saved,
       count(*) FILTER (action = 'unchanged') AS skipped,
       count(*) FILTER (action = 'removed') AS removed,
       count(*) FILTER (action = 'failed') AS failed
FROM source_list
LEFT JOIN (FROM website_files UNION ALL BY NAME FROM api_files) USING (source_id)
GROUP BY source_id, source_type
"""
