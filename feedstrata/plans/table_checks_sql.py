"""DuckDB SQL for the data quality checks on raw tables."""

from feedstrata.model.shared_sql import (
    CURRENT_CTES,
    HISTORY_CTES,
    LABELS_CTES,
    LANDED_RECORDS_CTES,
    SERIES_CTES,
    to_int_sql,
)

RULE_METRICS = f"""
WITH {CURRENT_CTES}, {HISTORY_CTES}, {LANDED_RECORDS_CTES},
rules(dataset, rule, place) AS (VALUES
    ('obs_current', 'series_id_not_null', 1), ('obs_current', 'year_not_null', 2),
    ('obs_alldata', 'series_id_not_null', 1), ('obs_alldata', 'year_not_null', 2),
    ('series_raw', 'series_id_not_null', 1),
    ('population', 'year_not_null', 1), ('population', 'population_not_null', 2)
),
checked(dataset, failures) AS (
    SELECT 'obs_current', [series_id IS NULL, year IS NULL] FROM current_typed
    UNION ALL SELECT 'obs_alldata', [series_id IS NULL, year IS NULL] FROM history_typed
    UNION ALL SELECT 'series_raw', [series_id IS NULL] FROM series_raw
    UNION ALL SELECT 'population', [year IS NULL, population IS NULL] FROM landed_typed_records
)
SELECT dataset, rule, count(failures) AS total_rows,
       count(*) FILTER (failures[place]) AS failed_rows,
       count(*) FILTER (true IN failures) AS dropped_rows
FROM rules LEFT JOIN checked USING (dataset) GROUP BY ALL
"""

QUARANTINED_LINES = f"""
SELECT line_id, source_file, series_id, year, period, value, footnote_codes,
       concat_ws(',', if(series_id IS NULL, 'series_id_not_null', NULL),
                 if({to_int_sql("trim(year, ' ')")} IS NULL, 'year_not_null', NULL)) AS failed_rules
FROM obs_current WHERE failed_rules <> ''
"""

DUPLICATE_DIMENSION_KEYS = f"""
WITH {SERIES_CTES}, {LABELS_CTES}
SELECT 'series_raw' AS dimension, series_id AS key_value, count(*) AS row_count,
       count(DISTINCT [sector_code, class_code, measure_code, duration_code, seasonal_code,
                       footnote_codes]) AS variant_count
FROM descriptions GROUP BY series_id HAVING count(*) > 1
UNION ALL
SELECT 'code_labels.' || list_name, code, count(*), count(DISTINCT [label])
FROM entries WHERE code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

ORPHANS = f"""
WITH {SERIES_CTES}, {LABELS_CTES},
used(table_name, column_name, missing_value, source_file) AS (
    SELECT 'obs_current', name, trim(item, ' '), source_file
    FROM obs_current UNPIVOT (item FOR name IN (series_id, period))
    UNION ALL
    SELECT 'series_raw', name, trim(item, ' '), source_file
    FROM series_raw UNPIVOT (item FOR name IN (COLUMNS('_code$')))
),
known(column_name, missing_value) AS (
    SELECT 'series_id', series_id FROM descriptions
    UNION ALL
    SELECT if(list_name = 'period', 'period', list_name || '_code'), code FROM entries
)
SELECT table_name, column_name, missing_value, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count
FROM used ANTI JOIN known USING (column_name, missing_value) GROUP BY ALL
"""

KEY_CONFLICTS = f"""
WITH {HISTORY_CTES}
SELECT source_file, release_no, series_id, year, period, count(DISTINCT line_id) AS line_count,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM history_figures GROUP BY ALL HAVING line_count >= 2
"""

RECONCILIATION = f"""
WITH {CURRENT_CTES}, {HISTORY_CTES}
SELECT series_id,
       count(c.line_id & h.line_id) FILTER (c.value IS NOT DISTINCT FROM h.value) AS equal_keys,
       count(c.line_id & h.line_id) FILTER (c.value IS DISTINCT FROM h.value) AS different_keys,
       count(*) - count(h.line_id) AS only_current, count(*) - count(c.line_id) AS only_alldata,
       round(max(abs(c.value - h.value)), 6) AS max_difference
FROM current_newest c FULL JOIN history_newest h USING (series_id, year, period)
WHERE year >= 2010 GROUP BY ALL
"""

COVERAGE_GAPS = f"""
WITH {HISTORY_CTES}
SELECT a.series_id, floor((a.t + 1) / 4)::INTEGER AS from_year,
       'Q0' || (((a.t + 1) & 3) + 1) AS from_period, floor((b.t - 1) / 4)::INTEGER AS to_year,
       'Q0' || (((b.t - 1) & 3) + 1) AS to_period, b.t - a.t - 1 AS missing_quarters
FROM history_points a ASOF JOIN history_points b ON a.series_id = b.series_id AND a.t < b.t
WHERE missing_quarters > 0
"""

ANNUAL_MEAN_MISMATCHES = f"""
WITH {HISTORY_CTES}
SELECT series_id, year, value AS published, round(mean, 6) AS computed,
       round(value - mean, 6) AS difference
FROM (
    SELECT series_id, year, avg(value) AS mean FROM history_points GROUP BY ALL HAVING count(*) = 4
)
JOIN history_newest USING (series_id, year)
WHERE period = 'Q05' AND abs(difference) > 0.1
"""
