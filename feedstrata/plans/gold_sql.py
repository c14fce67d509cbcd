"""DuckDB reference queries that compute the standard reports from the input tables."""

from feedstrata.model.shared_sql import (
    CURRENT_CTES,
    LABELS_CTES,
    LANDED_RECORDS_CTES,
    SERIES_CTES,
    build_best_year_cte,
)

POPULATION_STATS = f"""
WITH {LANDED_RECORDS_CTES}
SELECT mean(population) AS mean_population, sqrt(var_samp(population)) AS stddev_population
FROM landed_records WHERE year >= 2013 AND year <= 2018
"""

LABELLED_BEST_YEARS = f"""
WITH {CURRENT_CTES}, {SERIES_CTES}, {LABELS_CTES}, {build_best_year_cte("current_observations")}
SELECT series_id, best_year, value, a.label AS sector_name, b.label AS measure_text,
       ifnull(c.label, 'Unknown') AS footnote, d.label AS class_text, e.label AS duration_text,
       ifnull(f.label, 'Unknown') AS seasonal
FROM best
LEFT JOIN descriptions USING (series_id)
LEFT JOIN entries a ON a.list_name = 'sector' AND a.code = sector_code
LEFT JOIN entries b ON b.list_name = 'measure' AND b.code = measure_code
LEFT JOIN entries c ON c.list_name = 'footnote' AND c.code = footnote_codes
LEFT JOIN entries d ON d.list_name = 'class' AND d.code = class_code
LEFT JOIN entries e ON e.list_name = 'duration' AND e.code = duration_code
LEFT JOIN entries f ON f.list_name = 'seasonal' AND f.code = sector_code
"""

YEARLY_POPULATION = f"""
WITH {CURRENT_CTES}, {LANDED_RECORDS_CTES}
SELECT o.year, value, ifnull(population::VARCHAR, 'not available') AS population
FROM current_observations o
LEFT JOIN landed_records r
    ON r.year = o.year AND split_part(path, '/', 1) = split_part(source_file, '/', 1)
WHERE series_id = 'PRS30006032' AND period = 'Q01'
"""
