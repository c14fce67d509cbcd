"""DuckDB reference queries for the upserted tables after their streams are fully processed."""

from feedstrata.model.shared_sql import CURRENT_CTES, FETCHED_RECORDS_CTES

LATEST_FIGURES = f"""
WITH {CURRENT_CTES}
SELECT series_id, year, period, value, footnote_codes, release_no, first_release_no
FROM current_newest
NATURAL JOIN (
    SELECT series_id, year, period, min(release_no) AS first_release_no
    FROM current_figures GROUP BY ALL
)
"""

LATEST_POPULATIONS = f"""
WITH {FETCHED_RECORDS_CTES}
SELECT nation_id, year, population, fetch_id, first_population, revised
FROM populations
NATURAL JOIN (
    SELECT nation_id, year, first(population ORDER BY fetch_id, population) AS first_population,
           count(DISTINCT population) > 1 AS revised
    FROM fetched_records GROUP BY ALL
)
"""
