"""DuckDB reference queries for the observation tables after their stream is fully processed."""

from feedstrata.model.shared_sql import (
    CURRENT_CTES,
    LABELS_CTES,
    SERIES_CTES,
    build_best_year_cte,
)

DISTINCT_LINES = """
SELECT DISTINCT ON (line_id)
       line_id, source_file, release_no, series_id, year, period, value, footnote_codes
FROM obs_alldata
"""

BEST_YEARS = (
    f"WITH {CURRENT_CTES}, {build_best_year_cte('current_observations')} FROM best"
)

LABELLED_OBSERVATIONS = f"""
WITH {CURRENT_CTES}, {SERIES_CTES}, {LABELS_CTES}
SELECT o.line_id, o.series_id, year, period, value, d.release_no AS described_release,
       sector.label AS sector_name, measure.label AS measure_text
FROM current_observations o
ASOF LEFT JOIN (
    SELECT DISTINCT ON (series_id, release_no) * FROM descriptions ORDER BY line_id DESC
) d ON d.series_id = o.series_id AND o.release_no >= d.release_no
LEFT JOIN labels sector ON sector.list_name = 'sector' AND sector.code = sector_code
LEFT JOIN labels measure ON measure.list_name = 'measure' AND measure.code = measure_code
"""

RULE_FAILURES_BY_DAY = f"""
WITH {CURRENT_CTES}
SELECT source_file, to_timestamp(floor(epoch(released_at) / 86400) * 86400) AS window_start,
       count(*) AS total_rows, count(*) - count(series_id) AS null_series_rows,
       count(*) - count(year) AS bad_year_rows,
       count(*) FILTER (series_id IS NULL OR year IS NULL) AS dropped_rows,
       dropped_rows * 100 > total_rows AS alert
FROM current_typed GROUP BY source_file, window_start
"""
