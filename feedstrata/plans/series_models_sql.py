"""DuckDB SQL equivalents of the per-series models that have a unique solution."""

from feedstrata.model.shared_sql import HISTORY_CTES, SERIES_CTES

OUTLIERS = f"""
WITH {HISTORY_CTES},
centres AS (
    SELECT series_id, median(value) AS median_value, mad(value) AS median_deviation
    FROM history_points GROUP BY ALL HAVING count(*) >= 12
)
SELECT series_id, year, period, value, median_value, median_deviation
FROM history_points JOIN centres USING (series_id)
WHERE round(abs(value - median_value), 6) > round(10 * median_deviation, 6)
"""

SEASONALLY_ADJUSTED = f"""
WITH {HISTORY_CTES}, {SERIES_CTES},
departures AS (
    SELECT p.series_id, p.period,
           p.value - sum(o.value * if(abs(o.t - p.t) = 2, 1, 2)) / 8 AS departure
    FROM history_points p
    JOIN history_points o ON o.series_id = p.series_id AND abs(o.t - p.t) <= 2
    GROUP BY p.series_id, p.period, p.t, p.value HAVING count(*) = 5
),
effects AS (
    SELECT series_id, period, raw - avg(raw) OVER series AS seasonal_effect
    FROM (SELECT series_id, period, avg(departure) AS raw FROM departures GROUP BY ALL)
    WINDOW series AS (PARTITION BY series_id) QUALIFY count(*) OVER series = 4
)
SELECT series_id, year, period, value, seasonal_effect, value - seasonal_effect AS adjusted
FROM history_points JOIN effects USING (series_id, period) JOIN series_codes USING (series_id)
WHERE seasonal_code = 'U'
"""

SMOOTHED = f"""
WITH {HISTORY_CTES},
levels AS (
    SELECT *, list_reduce(list(value) OVER (PARTITION BY series_id ORDER BY t),
                          lambda level, x: 0.3 * x + 0.7 * level) AS smoothed
    FROM history_points
)
SELECT series_id, year, period, value, smoothed,
       value - lag(smoothed) OVER (PARTITION BY series_id ORDER BY t) AS surprise
FROM levels
"""

TREND_AND_SEASONALITY = f"""
WITH {HISTORY_CTES},
timed AS (SELECT *, t / 4 - 2010 AS x FROM history_points),
seasons AS (
    SELECT series_id, period,
           sum(regr_sxy(value, x)) OVER series / sum(regr_sxx(value, x)) OVER series AS slope,
           avg(value) - slope * avg(x) AS level
    FROM timed GROUP BY series_id, period HAVING count(*) >= 3
    WINDOW series AS (PARTITION BY series_id) QUALIFY count(*) OVER series = 4
)
SELECT series_id, count(*) AS point_count, max(slope) AS slope,
       max(level) FILTER (period = 'Q01') AS level_q1,
       max(level) FILTER (period = 'Q02') AS level_q2,
       max(level) FILTER (period = 'Q03') AS level_q3,
       max(level) FILTER (period = 'Q04') AS level_q4,
       sqrt(avg((value - slope * x - level) ** 2)) AS rmse
FROM timed JOIN seasons USING (series_id, period) GROUP BY series_id
"""
