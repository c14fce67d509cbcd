"""DuckDB SQL equivalents of the snapshot, change feed and revision queries."""

from feedstrata.model.shared_sql import CURRENT_CTES, SERIES_CTES

LATEST_RELEASES = f"""
WITH {CURRENT_CTES}
SELECT DISTINCT line_id, source_file, release_no, series_id, year, period, value, footnote_codes
FROM current_observations o
WHERE source_file IN (SELECT path FROM landed_files)
  AND release_no = (SELECT max(release_no) FROM obs_current WHERE source_file = o.source_file)
"""

RELEASE_CHANGES = f"""
WITH {CURRENT_CTES},
stated AS (
    SELECT DISTINCT ON (source_file, release_no, series_id, year, period) *
    FROM current_figures ORDER BY line_id DESC
),
steps AS (
    SELECT *, lag(release_no) OVER (PARTITION BY source_file ORDER BY release_no) AS previous
    FROM (SELECT DISTINCT source_file, release_no FROM stated) QUALIFY previous IS NOT NULL
),
newer AS (FROM steps JOIN stated USING (source_file, release_no)),
older AS (
    SELECT steps.*, series_id, year, period, value, line_id
    FROM steps JOIN stated s ON s.source_file = steps.source_file AND s.release_no = previous
)
SELECT source_file, release_no, series_id, year, period, previous AS previous_release_no,
       CASE WHEN older.line_id IS NULL THEN 'insert' WHEN newer.line_id IS NULL THEN 'delete'
            WHEN older.value IS DISTINCT FROM newer.value THEN 'update' END AS change,
       older.value AS old_value, newer.value AS new_value
FROM older FULL JOIN newer USING (source_file, release_no, previous, series_id, year, period)
WHERE change IS NOT NULL
"""

AS_OF_COMPARISON = f"""
WITH {CURRENT_CTES},
known AS (
    SELECT DISTINCT ON (series_id, year, period) *
    FROM current_figures WHERE ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    ORDER BY release_no DESC, line_id DESC
)
SELECT series_id, year, period, known.value AS value_then, known.release_no AS release_then,
       newest.value AS value_now, newest.release_no AS release_now
FROM known JOIN current_newest newest USING (series_id, year, period)
"""

REVISION_SIZES = f"""
WITH {CURRENT_CTES}, {SERIES_CTES},
revisions AS (
    SELECT series_id, year, period,
           round(last(value ORDER BY release_no, line_id)
                 - first(value ORDER BY release_no, line_id), 6) AS revision
    FROM current_figures WHERE value IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT release_no) >= 2
)
SELECT ifnull(sector_code, 'Unknown') AS sector_code, year, count(*) AS key_count,
       count(*) FILTER (revision <> 0) AS revised_count, avg(revision) AS mean_revision,
       avg(abs(revision)) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision
FROM revisions LEFT JOIN series_codes USING (series_id) GROUP BY ALL
"""

SERIES_VERSIONS = f"""
WITH {SERIES_CTES},
per_release AS (
    SELECT DISTINCT ON (series_id, release_no) *, [*COLUMNS('_code')] AS content
    FROM descriptions ORDER BY line_id DESC
),
starts AS (
    FROM per_release
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY series_id ORDER BY release_no)
)
SELECT series_id, (row_number() OVER by_release)::INTEGER AS version_no, COLUMNS('_code'),
       release_no AS from_release, lead(release_no) OVER by_release AS to_release
FROM starts WINDOW by_release AS (PARTITION BY series_id ORDER BY release_no)
"""
