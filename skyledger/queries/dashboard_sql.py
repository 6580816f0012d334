"""DuckDB reference SQL for the queries in ``dashboard``."""

from skyledger.queries.common_sql import (
    DAYS,
    READINGS,
    REQUESTED_NAMES,
    SLOTS,
    patterns_since,
    trends_since,
)
from skyledger.queries.layers_sql import DAILY_WEATHER


def _round_two_decimals(expr: str) -> str:
    return f"""CASE WHEN abs({expr} * 100 - floor({expr} * 100) - 0.5) <= 1e-7
        THEN round_even(floor({expr} * 100) + 0.5, 0) ELSE round({expr} * 100) END / 100"""


_LATEST = f"""{READINGS}, latest AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY dt DESC, extracted_at DESC, id) = 1)"""
_RECENT = f"{DAYS}, recent AS (SELECT * FROM days WHERE date >= DATE '2025-02-10')"
_TRACKED = f"{_RECENT}, {REQUESTED_NAMES}, tracked AS (FROM recent SEMI JOIN requested_names USING (city_name))"
_FUTURE = f"{SLOTS}, future AS (SELECT * FROM slots WHERE forecast_time >= TIMESTAMP '2025-03-12 12:00:00')"
_TRENDS = f"{DAYS}, trends AS ({trends_since('2024-12-12')})"
_PATTERNS = f"{DAYS}, patterns AS ({patterns_since('2024-03-12')})"

LATEST_OBSERVATIONS = f"""
WITH {_LATEST}
SELECT city_name, country_code, temperature, feels_like, humidity, pressure, wind_speed, weather_main,
       weather_description, dt, (SELECT max(dt) FROM readings) AS last_updated
FROM latest"""

CURRENT_CONDITION_CARDS = rf"""
WITH {_LATEST}
SELECT city_name AS city, temperature AS temp_c, feels_like AS feels_like_c, humidity AS humidity_pct,
       pressure AS pressure_hpa, wind_speed AS wind_ms, weather_description AS conditions,
       printf('%.1f°C', temperature) AS temperature_label, printf('Feels like %.1f°C', feels_like) AS feels_like_label,
       humidity || '%' AS humidity_label, printf('%.1f m/s', wind_speed) AS wind_label,
       array_to_string(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(weather_description, '\pL+|\PL+')], ''
       ) AS caption
FROM latest"""

OBSERVATIONS_ON_DAY = (
    f"WITH {READINGS} SELECT * FROM readings WHERE dt::DATE = DATE '2025-03-12'"
)

DAILY_HISTORY = f"""
WITH {_RECENT}
SELECT date, city_name, avg_temperature, min_temperature, max_temperature, avg_humidity, avg_pressure, avg_wind_speed,
       weather_condition
FROM recent ORDER BY date DESC, city_name"""

SLICE_CITY_DATE = f"SELECT * FROM ({DAILY_WEATHER}) WHERE date = DATE '2025-03-11'"

CITY_PICKER = f"""
WITH {_RECENT}
SELECT *, position <= 3 AS is_default FROM (
    SELECT city_name, max(date) AS latest_date, row_number() OVER (ORDER BY max(date) DESC, city_name) AS position
    FROM recent GROUP BY city_name)"""

CITY_SUMMARY = f"""
WITH {_TRACKED}
SELECT city_name, {_round_two_decimals("avg(avg_temperature)")} AS avg_temp,
       {_round_two_decimals("min(avg_temperature)")} AS min_temp, {_round_two_decimals("max(avg_temperature)")} AS max_temp,
       {_round_two_decimals("avg(avg_humidity)")} AS avg_humidity, {_round_two_decimals("avg(avg_wind_speed)")} AS avg_wind
FROM tracked GROUP BY city_name"""

CONDITION_DISTRIBUTION = f"""
WITH {_TRACKED}
SELECT city_name, weather_condition, count(*) AS day_count
FROM tracked WHERE weather_condition IS NOT NULL GROUP BY ALL"""

TEMPERATURE_BAND = f"""
WITH {_RECENT}
SELECT city_name, (row_number() OVER (PARTITION BY city_name ORDER BY date DESC, country_code) - 1)::INT AS position,
       date, 'max' AS edge, max_temperature AS temperature
FROM recent
UNION ALL
SELECT city_name,
       (count(*) OVER (PARTITION BY city_name)
        + row_number() OVER (PARTITION BY city_name ORDER BY date, country_code DESC) - 1)::INT,
       date, 'min', min_temperature
FROM recent"""

UPCOMING_FORECAST = f"""
WITH {_FUTURE}
SELECT city_name, forecast_time, temperature, weather_main, weather_description, pop AS precipitation_probability,
       wind_speed
FROM future ORDER BY city_name NULLS LAST, forecast_time, forecast_id LIMIT 200"""

FORECAST_DAYS = f"""
WITH {_FUTURE}
SELECT forecast_id, city_name, forecast_time::DATE AS date,
       (dense_rank() OVER (PARTITION BY city_name ORDER BY forecast_time::DATE))::INT AS day_number,
       strftime(forecast_time, '%H:%M') AS clock_time, temperature, weather_description,
       CASE WHEN pop BETWEEN 0 AND 1 THEN round_even(pop * 100, 0)::INT END AS rain_percent
FROM future WHERE city_name IS NOT NULL QUALIFY day_number <= 5"""

FORECAST_OUTLOOK = f"""
WITH {_FUTURE},
times AS (
    SELECT city_name, country_code, forecast_time,
           min(temp_min) AS temp_min, max(COLUMNS(['temp_max', 'pop', 'wind_speed'])),
           avg(COLUMNS(['rain_3h', 'snow_3h']))
    FROM future WHERE city_name IS NOT NULL AND country_code IS NOT NULL GROUP BY 1, 2, 3)
SELECT forecast_time::DATE AS date, city_name, country_code, count(*)::INT AS slot_count,
       min(temp_min) AS min_temperature, max(temp_max) AS max_temperature, sum(rain_3h) AS total_rain,
       sum(snow_3h) AS total_snow, max(pop) AS max_precipitation_probability, max(wind_speed) AS max_wind_speed
FROM times GROUP BY 1, 2, 3"""

DISTINCT_CITIES = f"WITH {_FUTURE} SELECT DISTINCT city_name FROM future WHERE city_name IS NOT NULL ORDER BY 1"

CITY_BASELINE = f"""
WITH {DAYS}
SELECT date, city_name, country_code, avg_temperature, avg(avg_temperature) OVER (PARTITION BY city_name) AS baseline
FROM days WHERE date >= DATE '2024-12-12'
"""

TREND_HISTORY = f"WITH {_TRENDS} SELECT * EXCLUDE (country_code) FROM trends ORDER BY year DESC, month DESC"

VARIANCE_RANKING = f"""
WITH {_TRENDS},
numbered AS (SELECT *, row_number() OVER (ORDER BY year, month, country_code) AS recency FROM trends),
latest AS (
    SELECT city_name, arg_max(COLUMNS(* EXCLUDE (city_name, country_code, recency)), recency)
    FROM numbered GROUP BY city_name)
SELECT row_number() OVER (ORDER BY round(temperature_variance, 9) DESC NULLS LAST, city_name) AS position, *
FROM latest"""

PATTERN_LISTING = f"WITH {_PATTERNS} SELECT * EXCLUDE (country_code) FROM patterns ORDER BY city_name, month"

_MONTH_CELLS = ", ".join(
    f"coalesce(avg(frequency) FILTER (WHERE month = {month}), 0) AS month_{month}"
    for month in range(1, 13)
)

PATTERN_HEATMAP = f"""
WITH {_PATTERNS}
SELECT city_name, weather_condition, {_MONTH_CELLS}
FROM patterns WHERE weather_condition IS NOT NULL GROUP BY city_name, weather_condition"""

DASHBOARD_FROM_STORE = f"""
WITH {DAYS},
served(dataset, label, temperature) AS (
    SELECT 'latest_observations', city_name, temperature FROM ({LATEST_OBSERVATIONS})
    UNION ALL SELECT 'daily_history', city_name, avg_temperature FROM ({DAILY_HISTORY})
    UNION ALL SELECT 'trend_history', city_name, avg_temperature FROM ({TREND_HISTORY})
    UNION ALL SELECT 'pattern_listing', city_name, avg_temperature FROM ({PATTERN_LISTING})
    UNION ALL SELECT 'upcoming_forecast', city_name, temperature FROM ({UPCOMING_FORECAST}))
SELECT dataset, label, count(*) AS row_count, avg(temperature) AS avg_temperature FROM served GROUP BY ALL
UNION ALL SELECT 'layer_status', 'raw', count(*), NULL FROM readings
UNION ALL SELECT 'layer_status', 'clean', count(*), NULL FROM days
UNION ALL SELECT 'layer_status', 'analytics', count(*), NULL FROM served WHERE dataset = 'trend_history'"""
