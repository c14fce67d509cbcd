"""DuckDB SQL for the monitoring tables."""

DAILY_LOADS = """
WITH lines AS (
    SELECT *, (epoch_us(ingested_at) - epoch_us(released_at)) / 1e6 AS delay
    FROM (
        SELECT 'obs_current' AS dataset, * FROM obs_current
        UNION ALL BY NAME SELECT 'obs_alldata' AS dataset, * FROM obs_alldata
        UNION ALL BY NAME SELECT 'series_raw' AS dataset, * FROM series_raw
    )
)
SELECT dataset, make_timestamp(epoch_us(ingested_at))::DATE AS load_date,
       count(DISTINCT source_file) AS file_count, count(*) AS row_count,
       count(*) - count(DISTINCT line_id) AS redelivered_rows,
       count(*) FILTER (delay > 604800) AS late_rows,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM lines GROUP BY ALL
"""

SOURCE_HEALTH = """
WITH requests AS (
    SELECT *, status IS DISTINCT FROM 200 AS failed,
           max(fetched_at) FILTER (status = 200) OVER (PARTITION BY source_id) AS last_success
    FROM (FROM listing_pages UNION ALL FROM file_fetches UNION ALL FROM api_responses)
)
SELECT source_id, count(fetch_id) AS request_count, count(*) FILTER (failed) AS failure_count,
       max(last_success) AS last_success_at,
       count(*) FILTER (failed AND (fetched_at > last_success) IS NOT FALSE)
           AS failures_since_success,
       last_success_at IS NULL OR failures_since_success >= 2 AS alert
FROM source_list LEFT JOIN requests USING (source_id) GROUP BY source_id
"""
