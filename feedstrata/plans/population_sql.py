"""DuckDB SQL equivalents of the population reports."""

from feedstrata.model.shared_sql import (
    CURRENT_CTES,
    FETCHED_RECORDS_CTES,
    LANDED_RECORDS_CTES,
)

STATS_BY_NATION = f"""
WITH {FETCHED_RECORDS_CTES}
SELECT nation_id, count(*)::INTEGER AS year_count, mean(population) AS mean_population,
       sqrt(var_samp(population)) AS stddev_population,
       last(population ORDER BY year) - first(population ORDER BY year) AS growth
FROM populations WHERE year BETWEEN 2013 AND 2018 GROUP BY ALL
"""

INTERPOLATED_YEARS = f"""
WITH {FETCHED_RECORDS_CTES}
SELECT nation_id, year, population::DOUBLE AS population, false AS interpolated FROM populations
UNION ALL
SELECT nation_id, (year + step)::INTEGER, population + rise * step / span, true
FROM (
    SELECT a.*, b.year::BIGINT - a.year AS span, b.population::DOUBLE - a.population AS rise
    FROM populations a ASOF JOIN populations b ON a.nation_id = b.nation_id AND a.year < b.year
    WHERE span <= 11
), range(1, span) steps(step)
"""

PROJECTIONS = f"""
WITH {FETCHED_RECORDS_CTES},
fits AS (
    SELECT nation_id, count(*)::INTEGER AS year_count, max(year) AS last_year,
           regr_slope(ln(population), year) AS slope, regr_intercept(ln(population), year) AS level
    FROM populations WHERE population > 0 GROUP BY ALL HAVING count(*) >= 5
)
SELECT nation_id, last_year + ahead AS year, year_count, exp(slope) AS growth_factor,
       exp(level + slope * year) AS projected_population
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM fits)
"""

PER_CAPITA = f"""
WITH {CURRENT_CTES}, {LANDED_RECORDS_CTES},
nations AS (
    SELECT split_part(path, '/', 1) AS volume, year, nation_id, max(population) AS figure
    FROM landed_records WHERE nation_id IS NOT NULL GROUP BY ALL
),
areas AS (
    SELECT volume, year, try_cast(sum(figure) AS BIGINT) AS population FROM nations GROUP BY ALL
)
SELECT series_id, year, period, volume, value, population,
       if(population > 0, value * 1000000 / population, NULL) AS value_per_million
FROM (SELECT *, split_part(source_file, '/', 1) AS volume FROM current_points)
LEFT JOIN areas USING (volume, year)
"""

POPULATION_CORRELATIONS = f"""
WITH {CURRENT_CTES}, {FETCHED_RECORDS_CTES}
SELECT series_id, count(*)::INTEGER AS year_count,
       if(count(DISTINCT value) > 1 AND count(DISTINCT population) > 1,
          corr(value, population), NULL) AS correlation
FROM current_points JOIN populations USING (year)
WHERE period = 'Q01' AND nation_id = 'N000000000' GROUP BY ALL HAVING count(*) >= 5
"""
