"""DuckDB SQL equivalents of the closed-form queries in ``models``."""

from skyledger.queries.common_sql import (
    PLAUSIBLE_TEMPERATURE,
    STATION_VALUES,
    daily_temperatures_cte,
)

SMOOTHED_TEMPERATURE_FORECAST = f"""
WITH RECURSIVE {daily_temperatures_cte(PLAUSIBLE_TEMPERATURE)},
series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY city_name, country_code ORDER BY date) AS step,
           count(*) OVER (PARTITION BY city_name, country_code) AS day_count
    FROM temperatures),
smoothed AS (
    SELECT city_name, country_code, step, unnest(range(1, 10)) / 10 AS alpha, avg_temperature AS level, 0::DOUBLE AS sse
    FROM series WHERE step = 1
    UNION ALL
    SELECT series.city_name, series.country_code, series.step, alpha, level + alpha * (avg_temperature - level),
           sse + (avg_temperature - level) ^ 2
    FROM smoothed JOIN series
      ON series.city_name = smoothed.city_name AND series.country_code = smoothed.country_code
     AND series.step = smoothed.step + 1),
best AS (
    SELECT *, sse / (day_count - 1) AS mse FROM smoothed JOIN series USING (city_name, country_code, step)
    WHERE step = day_count AND day_count > 1
    QUALIFY mse <= min(mse) OVER (PARTITION BY city_name, country_code) + 1e-9)
SELECT city_name, country_code, day_count::INT AS day_count, date AS last_date, alpha, sqrt(mse) AS rmse,
       level AS forecast_temperature
FROM best QUALIFY row_number() OVER (PARTITION BY city_name, country_code ORDER BY alpha) = 1"""

# Orthogonalize the cosine term against the sine term so that two simple regressions give the least-squares fit.
SEASONAL_TEMPERATURE_MODEL = f"""
WITH {STATION_VALUES},
observed AS (
    SELECT station_id, date, value FROM station_values WHERE datatype = 'TMAX' AND date < DATE '2025-03-12'
    QUALIFY count(*) OVER (PARTITION BY station_id) >= 365),
ahead AS (
    SELECT station_id, DATE '2025-03-12' + unnest(range(30))::INT AS date
    FROM (SELECT DISTINCT station_id FROM observed)),
angles AS (
    SELECT *, 2 * pi() * (date - DATE '1970-01-01') / 365.25 AS w FROM (FROM observed UNION ALL BY NAME FROM ahead)),
by_sine AS (
    SELECT *, regr_intercept(value, sin(w)) OVER station + regr_slope(value, sin(w)) OVER station * sin(w) AS first_fit,
           cos(w) - regr_intercept(cos(w), sin(w)) FILTER (WHERE value IS NOT NULL) OVER station
                  - regr_slope(cos(w), sin(w)) FILTER (WHERE value IS NOT NULL) OVER station * sin(w) AS rest
    FROM angles WINDOW station AS (PARTITION BY station_id)),
fitted AS (
    SELECT *, first_fit + regr_slope(value - first_fit, rest) OVER (PARTITION BY station_id) * rest AS predicted_tmax
    FROM by_sine)
SELECT station_id, date, predicted_tmax, (count(value) OVER station)::INT AS record_count,
       sqrt(avg((value - predicted_tmax) ^ 2) OVER station) AS rmse
FROM fitted WINDOW station AS (PARTITION BY station_id) QUALIFY value IS NULL"""
