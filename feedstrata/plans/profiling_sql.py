"""DuckDB SQL for the column profile and the exact values that the sketches estimate."""

from feedstrata.model.shared_sql import HISTORY_CTES, SERIES_CTES


def _unpivot_sql(table: str) -> str:
    string_columns = (
        "COLUMNS(* EXCLUDE (line_id, release_no, released_at, ingested_at))"
    )
    return f"""
    SELECT '{table}' AS table_name, column_name, raw, trim(raw, ' ') AS item
    FROM {table} UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({string_columns}))"""


COLUMN_PROFILE = f"""
WITH cells AS (
    {_unpivot_sql("obs_current")} UNION ALL {_unpivot_sql("obs_alldata")} UNION ALL {_unpivot_sql("series_raw")}
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(raw) AS null_count, count(*) FILTER (item = '') AS blank_count,
       count(*) FILTER (item <> raw) AS padded_count,
       count(*) FILTER (regexp_full_match(item, '[+-]?[0-9]+')) AS integer_count,
       count(DISTINCT item) AS distinct_count, max(length(raw))::INTEGER AS max_length
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('obs_current', 'obs_alldata', 'series_raw') AND data_type = 'VARCHAR'
GROUP BY table_name, column_name
"""

EXACT_SERIES_COUNTS = f"""
WITH {HISTORY_CTES}
SELECT ifnull(year::VARCHAR, 'all') AS scope, count(*) AS row_count,
       count(DISTINCT series_id) AS series_count,
       count(DISTINCT (series_id, year, period)) AS key_count
FROM history_figures GROUP BY ROLLUP (year)
"""

SORTED_VALUES = f"""
WITH {HISTORY_CTES}, {SERIES_CTES}
SELECT ifnull(duration_code, 'Unknown') AS duration_code, year,
       list(value ORDER BY value) AS sorted_values
FROM history_points LEFT JOIN series_codes USING (series_id) GROUP BY ALL
"""

EXACT_VALUE_COUNTS = f"""
SELECT column_name, item, count(*) AS row_count
FROM ({_unpivot_sql("obs_alldata")})
WHERE column_name <> 'source_file' AND item IS NOT NULL GROUP BY ALL
"""
