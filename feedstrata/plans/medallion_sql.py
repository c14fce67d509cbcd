"""DuckDB SQL for the medallion pipeline's reports, computed directly from the landed files."""

from feedstrata.feed import SERIES_CODES
from feedstrata.model.shared_sql import (
    FILE_OBSERVATIONS_CTES,
    LANDED_LINES_CTES,
    LANDED_RECORDS_CTES,
    to_int_sql,
    build_best_year_cte,
    field_sql,
    build_line_ctes,
    build_record_ctes,
)
from feedstrata.plans.landing_sql import API_CTES, WEBSITE_CTES


def _file_subquery(file_name: str, *columns: str) -> str:
    select_list = ", ".join(
        f"trim({field_sql(repr(column))}, ' ') AS {column}" for column in columns
    )
    return f"(SELECT folder, {select_list} FROM sound_lines WHERE file_name = '{file_name}')"


BEST_YEARS_BY_FOLDER = f"""
WITH {LANDED_LINES_CTES}, {FILE_OBSERVATIONS_CTES}, {build_best_year_cte("file_observations", "folder, series_id")}
SELECT folder, series_id, best_year, value, sector_name, measure_text
FROM best
LEFT JOIN {_file_subquery("pr.series", "series_id", "sector_code", "measure_code")} USING (folder, series_id)
LEFT JOIN {_file_subquery("pr.sector", "sector_code", "sector_name")} USING (folder, sector_code)
LEFT JOIN {_file_subquery("pr.measure", "measure_code", "measure_text")} USING (folder, measure_code)
"""

FULLY_LABELLED_BEST_YEARS_BY_FOLDER = f"""
WITH {LANDED_LINES_CTES}, {FILE_OBSERVATIONS_CTES}, {build_best_year_cte("file_observations", "folder, series_id")}
SELECT best.folder, series_id, best_year, value, sector_name, measure_text,
       ifnull(footnote_text, 'Unknown') AS footnote, class_text, duration_text,
       ifnull(Seasonal_text, 'Unknown') AS seasonal
FROM best
LEFT JOIN {_file_subquery("pr.series", "series_id", *SERIES_CODES)} USING (folder, series_id)
LEFT JOIN {_file_subquery("pr.sector", "sector_code", "sector_name")} USING (folder, sector_code)
LEFT JOIN {_file_subquery("pr.measure", "measure_code", "measure_text")} USING (folder, measure_code)
LEFT JOIN {_file_subquery("pr.class", "class_code", "class_text")} USING (folder, class_code)
LEFT JOIN {_file_subquery("pr.duration", "duration_code", "duration_text")} USING (folder, duration_code)
LEFT JOIN {_file_subquery("pr.footnote", "footnote_code", "footnote_text")} notes
    ON notes.folder = best.folder AND footnote_code = footnote_codes
LEFT JOIN {_file_subquery("pr.seasonal", "Seasonal_code", "Seasonal_text")} seasons
    ON seasons.folder = best.folder AND seasons.Seasonal_code = sector_code
"""

POPULATION_STATS_BY_VOLUME = f"""
WITH {LANDED_RECORDS_CTES}
SELECT split_part(path, '/', 1) AS volume, mean(population) AS mean_population,
       sqrt(var_samp(population)) AS stddev_population
FROM landed_records WHERE year >= 2013 AND year <= 2018 GROUP BY ALL
"""

YEARLY_POPULATION_BY_VOLUME = f"""
WITH {LANDED_LINES_CTES}, {FILE_OBSERVATIONS_CTES}, {LANDED_RECORDS_CTES}
SELECT volume, o.year, value, ifnull(population::VARCHAR, 'not available') AS population
FROM file_observations o
LEFT JOIN landed_records r ON split_part(r.path, '/', 1) = volume AND r.year = o.year
WHERE series_id = 'PRS30006032' AND period = 'Q01'
"""

BEST_YEARS_AFTER_LANDING = f"""
WITH {WEBSITE_CTES},
held_afterwards AS (
    FROM landed_files WHERE path NOT IN (SELECT path FROM website_files)
    UNION BY NAME
    SELECT path, content FROM website_files WHERE content IS NOT NULL
),
{build_line_ctes("held_afterwards")}, {FILE_OBSERVATIONS_CTES},
{build_best_year_cte("file_observations", "path, series_id")}
FROM best
"""

POPULATION_STATS_AFTER_LANDING = f"""
WITH {API_CTES},
winners AS (
    SELECT DISTINCT ON (path) path, action, body
    FROM api_files JOIN api_responses USING (fetch_id)
    WHERE action <> 'failed' ORDER BY fetch_id DESC
),
documents AS (
    SELECT path, action, if(action IN ('added', 'changed'), body, content) AS content
    FROM landed_files FULL JOIN winners USING (path)
    WHERE '/' || path LIKE '%/population.json'
),
{build_record_ctes("held", "documents", "path", "content")}
SELECT split_part(d.path, '/', 1) AS volume,
       bool_or(action IS NOT DISTINCT FROM 'changed') AS revised, count(year) AS record_count,
       mean(population) AS mean_population, sqrt(var_samp(population)) AS stddev_population
FROM documents d LEFT JOIN held_records r ON r.path = d.path AND year BETWEEN 2013 AND 2018
GROUP BY ALL
"""

VOLUME_OVERVIEW = f"""
WITH {LANDED_LINES_CTES}, {FILE_OBSERVATIONS_CTES}, {LANDED_RECORDS_CTES},
{build_best_year_cte("file_observations", "volume, folder, series_id")},
records AS (SELECT *, split_part(path, '/', 1) AS volume FROM landed_records),
headlines AS (
    SELECT DISTINCT volume, year FROM file_observations
    WHERE series_id = 'PRS30006032' AND period = 'Q01'
),
recent AS (FROM records WHERE year BETWEEN 2013 AND 2018)
SELECT volume,
       (SELECT count(*) FROM file_observations WHERE volume = v.volume) AS observation_count,
       (SELECT count(*) FROM records WHERE volume = v.volume) AS record_count,
       (SELECT count(DISTINCT series_id) FROM best WHERE volume = v.volume) AS series_count,
       (SELECT best_year FROM best WHERE volume = v.volume GROUP BY best_year
        ORDER BY count(DISTINCT series_id) DESC, best_year DESC LIMIT 1) AS peak_year,
       (SELECT count(*) FROM headlines WHERE volume = v.volume) AS headline_years,
       (SELECT count(*) FROM headlines ANTI JOIN records USING (volume, year)
        WHERE volume = v.volume) AS years_without_population,
       (SELECT mean(population) FROM recent WHERE volume = v.volume) AS mean_population,
       (SELECT sqrt(var_samp(population)) FROM recent WHERE volume = v.volume) AS stddev_population
FROM (SELECT volume FROM file_observations UNION SELECT volume FROM records) v
"""

_YEAR = f"trim({field_sql(repr('year'))}, ' ')"

RULE_HISTORY = f"""
WITH {LANDED_LINES_CTES}, {LANDED_RECORDS_CTES},
rules(dataset, names) AS (VALUES
    ('pr.data.0.Current', ['series_id_not_null', 'year_not_null']),
    ('pr.data.1.AllData', ['series_id_not_null', 'year_not_null']),
    ('pr.series', ['series_id_not_null']),
    ('population.json', ['year_not_null', 'population_not_null'])
),
checked AS (
    SELECT file_name, modified_at, [
        if({field_sql("'series_id'")} IS NULL, 'series_id_not_null', ''),
        if({to_int_sql(_YEAR)} IS NULL, 'year_not_null', '')] AS failed
    FROM sound_lines WHERE file_name <> 'population.json'
    UNION ALL
    SELECT 'population.json', modified_at, [
        if(year IS NULL, 'year_not_null', ''), if(population IS NULL, 'population_not_null', '')]
    FROM landed_typed_records JOIN landed_files USING (path)
),
checks AS (
    SELECT file_name AS dataset, failed, unnest(
        CASE WHEN modified_at >= TIMESTAMPTZ '2025-04-10 00:00:00+00' THEN [2]
             WHEN file_name = 'pr.series' THEN [1, 2] ELSE [1] END) AS run_no
    FROM checked
)
SELECT run_no, dataset, rule, count(failed) AS total_rows,
       count(*) FILTER (list_contains(failed, rule)) AS failed_rows,
       count(*) FILTER (list_has_any(failed, names)) AS dropped_rows
FROM (SELECT *, unnest(names) AS rule FROM rules, (VALUES (1), (2)) runs(run_no))
LEFT JOIN checks USING (run_no, dataset)
GROUP BY ALL
"""
