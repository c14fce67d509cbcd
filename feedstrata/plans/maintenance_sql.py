"""DuckDB SQL for merge, backfill and retention results."""

from feedstrata.model.shared_sql import (
    CURRENT_CTES,
    FILE_OBSERVATIONS_CTES,
    HISTORY_CTES,
    LANDED_LINES_CTES,
)

MERGE_OUTCOMES = f"""
WITH {CURRENT_CTES}, {LANDED_LINES_CTES}, {FILE_OBSERVATIONS_CTES},
incoming AS (
    SELECT DISTINCT ON (series_id, year, period) *
    FROM file_figures ORDER BY modified_at DESC, value DESC NULLS LAST
)
SELECT series_id, year, period, s.value AS old_value,
       if(i.path IS NULL, s.value, i.value) AS value,
       CASE WHEN s.line_id IS NULL THEN 'inserted' WHEN i.path IS NULL THEN 'kept'
            WHEN s.value IS DISTINCT FROM i.value THEN 'updated' ELSE 'unchanged' END AS action
FROM current_newest s FULL JOIN incoming i USING (series_id, year, period)
"""

COMBINED_FIGURES = f"""
WITH {CURRENT_CTES}, {HISTORY_CTES},
paired AS (
    SELECT series_id, year, period, c, h,
           coalesce(c.release_no >= h.release_no, h.release_no IS NULL) AS current_wins
    FROM current_newest c FULL JOIN history_newest h USING (series_id, year, period)
)
SELECT series_id, year, period, if(current_wins, c.value, h.value) AS value,
       greatest(c.release_no, h.release_no) AS release_no,
       if(current_wins, 'current', 'alldata') AS origin,
       c.line_id IS NOT NULL AND h.line_id IS NOT NULL AS in_both
FROM paired
"""

BACKFILLED_FIGURES = f"""
WITH {CURRENT_CTES}, {HISTORY_CTES}
SELECT series_id, year, period, value, release_no, 'current' AS origin
FROM current_newest WHERE year NOT BETWEEN 2013 AND 2018
UNION ALL
SELECT series_id, year, period, value, release_no, 'alldata'
FROM history_newest WHERE year BETWEEN 2013 AND 2018
"""

RETAINED_RELEASES = """
SELECT source_file, release_no,
       rank() OVER (PARTITION BY source_file ORDER BY release_no DESC) <= 2 AS retained,
       count(*) AS rows_before, if(retained, count(DISTINCT line_id), 0) AS rows_after,
       if(retained, 0, count(DISTINCT line_id)) AS rows_archived
FROM obs_alldata GROUP BY source_file, release_no
"""
