"""DuckDB SQL for the series reports."""

from feedstrata.model.shared_sql import (
    CURRENT_CTES,
    HISTORY_CTES,
    LABELS_CTES,
    SERIES_CTES,
    build_best_year_cte,
)


def _label_subquery(list_name: str) -> str:
    return f"(SELECT label FROM labels WHERE list_name = '{list_name}' AND code = {list_name}_code)"


SERIES_CATALOG = f"""
WITH {SERIES_CTES}, {LABELS_CTES},
notes AS (
    SELECT series_id, string_agg(label, '; ' ORDER BY place) AS footnote
    FROM series_codes, unnest(string_split(footnote_codes, ',')) WITH ORDINALITY n(written, place)
    JOIN labels ON list_name = 'footnote' AND code = trim(written, ' ')
    GROUP BY ALL
)
SELECT series_id, {_label_subquery("sector")} AS sector_name, {_label_subquery("measure")} AS measure_text,
       {_label_subquery("class")} AS class_text, {_label_subquery("duration")} AS duration_text,
       ifnull({_label_subquery("seasonal")}, 'Unknown') AS seasonal, ifnull(footnote, 'Unknown') AS footnote
FROM series_codes LEFT JOIN notes USING (series_id)
"""

CORRECTED_BEST_YEARS = f"""
WITH {CURRENT_CTES}, {SERIES_CTES}, {LABELS_CTES}, {build_best_year_cte("current_points")}
SELECT series_id, best_year, value, line_count::INTEGER AS quarters,
       {_label_subquery("sector")} AS sector_name, {_label_subquery("measure")} AS measure_text,
       ifnull({_label_subquery("seasonal")}, 'Unknown') AS seasonal
FROM best LEFT JOIN series_codes USING (series_id)
"""

ANNUAL_SUMMARY = f"""
WITH {HISTORY_CTES},
years AS (
    SELECT series_id, year, max(value) FILTER (period = 'Q01') AS q1,
           max(value) FILTER (period = 'Q02') AS q2, max(value) FILTER (period = 'Q03') AS q3,
           max(value) FILTER (period = 'Q04') AS q4, round(sum(value), 6) AS total, count(*) AS n
    FROM history_points GROUP BY ALL
)
SELECT y.* EXCLUDE (n), if(y.n + p.n = 8, round(y.total - p.total, 6), NULL) AS total_change,
       (SELECT 1 + count(*) FROM years o WHERE o.series_id = y.series_id AND o.total > y.total)
           ::INTEGER AS year_rank
FROM years y LEFT JOIN years p ON p.series_id = y.series_id AND p.year = y.year::BIGINT - 1
"""

TOP_SERIES_BY_SECTOR = f"""
WITH {CURRENT_CTES}, {SERIES_CTES}, {LABELS_CTES},
totals AS (
    SELECT sector_code, year, series_id, round(sum(value), 6) AS total
    FROM current_points JOIN series_codes USING (series_id)
    WHERE duration_code = '3' AND sector_code IS NOT NULL GROUP BY ALL HAVING count(*) = 4
)
SELECT sector_code, year, series_id, {_label_subquery("sector")} AS sector_name, total,
       (rank() OVER (PARTITION BY sector_code, year ORDER BY total DESC))::INTEGER AS place
FROM totals QUALIFY place <= 3
"""

DASHBOARD = f"""
WITH {CURRENT_CTES}, {SERIES_CTES}
SELECT level, year,
       if(level IN ('detail', 'sector'), ifnull(sector_code, 'Unknown'), 'All') AS sector_code,
       if(level IN ('detail', 'measure'), ifnull(measure_code, 'Unknown'), 'All') AS measure_code,
       count(DISTINCT series_id) AS series_count, count(*) AS point_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, unnest(['detail', 'sector', 'measure', 'year']) AS level FROM current_points)
JOIN series_codes USING (series_id)
WHERE duration_code = '3' GROUP BY ALL
"""

QUARTERLY_CHANGES = f"""
WITH {HISTORY_CTES}
SELECT p.series_id, p.year, p.period, p.value,
       round(p.value - max(o.value) FILTER (o.t = p.t - 1), 6) AS quarter_change,
       round(p.value - max(o.value) FILTER (o.t = p.t - 4), 6) AS year_change,
       if(count(*) FILTER (o.t > p.t - 4) = 4, round(avg(o.value) FILTER (o.t > p.t - 4), 6), NULL)
           AS moving_mean
FROM history_points p
JOIN history_points o ON o.series_id = p.series_id AND o.t BETWEEN p.t - 4 AND p.t
GROUP BY p.series_id, p.year, p.period, p.value
"""

REBASED_INDEX = f"""
WITH {HISTORY_CTES}, {SERIES_CTES},
bases AS (
    SELECT series_id, avg(value) AS base_value FROM history_points WHERE year = 2018
    GROUP BY ALL HAVING count(*) = 4 AND min(value) > 0
)
SELECT series_id, year, period, base_value, 100 * value / base_value AS index_value
FROM history_points JOIN bases USING (series_id) JOIN series_codes USING (series_id)
WHERE duration_code = '3'
"""
