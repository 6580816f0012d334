"""DuckDB SQL equivalents of the queries in ``layers``."""

from skyledger.queries.common_sql import (
    DAYS,
    DAYS_OF_READINGS,
    READINGS,
    SLOTS,
    patterns_since,
    trends_since,
)
from skyledger.queries.documents_sql import (
    LANDED_READINGS,
    LANDED_RECORDS,
    LOAD_CLIMATE_RECORDS,
    LOAD_CURRENT_WEATHER,
    LOAD_FORECASTS,
)

INITIALIZE_LAYERS = f"""
WITH {READINGS}
SELECT table_name, column_count, if(table_name = 'raw.weather_current', (SELECT count(*) FROM readings), 0) AS row_count
FROM (VALUES ('raw.weather_current', 24), ('raw.weather_forecast', 24), ('raw.climate_data', 10),
             ('clean.weather_daily', 16), ('analytics.temperature_trends', 11), ('analytics.weather_patterns', 8)
) AS layer_tables(table_name, column_count)"""

DAILY_WEATHER = f"""
WITH {DAYS}
SELECT date, city_name, country_code, latitude, longitude, avg_temperature, min_temperature, max_temperature,
       avg_humidity, avg_pressure, 0::DOUBLE AS total_precipitation, avg_wind_speed, weather_condition,
       1::DOUBLE AS data_quality_score, record_count, TIMESTAMP '2025-03-12 12:00:00' AS created_at
FROM days"""

WEATHER_INGESTION_RUN = f"""
WITH {READINGS}, {LANDED_READINGS},
runs(as_of) AS (
    VALUES (TIMESTAMP '2025-03-12 18:00:00'), (TIMESTAMP '2025-03-12 23:59:00'), (TIMESTAMP '2025-03-13 23:59:00')),
loaded AS (SELECT *, (SELECT min(as_of) FROM runs WHERE as_of >= landed_at) AS loaded_at FROM landed_readings),
stored AS (
    SELECT * FROM (FROM readings UNION ALL BY NAME FROM loaded WHERE loaded_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY loaded_at NULLS FIRST, extracted_at, payload_id) = 1),
last_runs AS (SELECT as_of::DATE AS date, max(as_of) AS created_at FROM runs GROUP BY 1)
SELECT date, city_name, country_code, avg(temperature) AS avg_temperature, min(temp_min) AS min_temperature,
       max(temp_max) AS max_temperature, count(*)::INT AS record_count, created_at
FROM stored JOIN last_runs ON dt::DATE = date
WHERE coalesce(loaded_at <= created_at, true) AND city_name IS NOT NULL AND country_code IS NOT NULL
GROUP BY ALL"""

CLIMATE_ANALYSIS_RUN = f"""
WITH {DAYS}, {LANDED_RECORDS},
summaries AS (
    SELECT * FROM landed_records
    WHERE location_id = 'FIPS:UK' AND datatype IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
      AND date BETWEEN DATE '2025-02-12' AND DATE '2025-03-14'),
merged AS (
    SELECT * FROM (FROM climate_data UNION ALL BY NAME FROM summaries)
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY extracted_at DESC, payload_id NULLS FIRST, item_index) = 1)
SELECT 'climate_data' AS table_name, count(*) AS row_count, sum(value) AS value_sum FROM merged
UNION ALL SELECT 'temperature_trends', count(*), sum(avg_temperature) FROM ({trends_since("2024-12-14")})
UNION ALL SELECT 'weather_patterns', count(*), sum(avg_temperature) FROM ({patterns_since("2024-03-14")})"""

REBUILD_ALL_LAYERS = f"""
WITH loaded AS ({LOAD_CURRENT_WEATHER}), readings AS (FROM loaded), {DAYS_OF_READINGS}
SELECT 'raw.weather_current' AS table_name, count(*) AS row_count, count(DISTINCT city_name) AS place_count
FROM readings
UNION ALL SELECT 'raw.weather_forecast', count(*), count(DISTINCT city_name) FROM ({LOAD_FORECASTS})
UNION ALL SELECT 'raw.climate_data', count(*), count(DISTINCT station_id) FROM ({LOAD_CLIMATE_RECORDS})
UNION ALL SELECT 'clean.weather_daily', count(*), count(DISTINCT city_name) FROM days
UNION ALL SELECT 'analytics.temperature_trends', count(*), count(DISTINCT city_name) FROM ({trends_since("2024-12-14")})
UNION ALL
SELECT 'analytics.weather_patterns', count(*), count(DISTINCT city_name) FROM ({patterns_since("2024-03-14")})"""

EXPIRE_DAILY_WEATHER = f"""
WITH {DAYS}
SELECT year(date)::INT AS year, month(date)::INT AS month,
       count(*) FILTER (WHERE date >= DATE '2023-03-12') AS kept_rows,
       count(*) FILTER (WHERE date < DATE '2023-03-12') AS archived_rows
FROM days GROUP BY 1, 2"""

REFRESH_TEMPERATURE_TRENDS = f"""
WITH {DAYS}
SELECT * FROM (
    SELECT *, TIMESTAMP '2025-01-15 02:00:00' AS created_at FROM ({trends_since("2024-10-17")})
    UNION ALL SELECT *, TIMESTAMP '2025-03-12 02:00:00' FROM ({trends_since("2024-12-12")}))
QUALIFY row_number() OVER (PARTITION BY city_name, country_code, year, month ORDER BY created_at DESC) = 1"""

REFRESH_WEATHER_PATTERNS = f"""
WITH {DAYS} SELECT *, TIMESTAMP '2025-03-12 02:00:00' AS created_at FROM ({patterns_since("2024-03-12")})"""

BACKFILL_MONTHLY_TRENDS = f"""
WITH {DAYS}, baselines AS (SELECT city_name, country_code, avg(avg_temperature) AS baseline FROM days GROUP BY ALL)
SELECT city_name, country_code, year(date)::INT AS year, month(date)::INT AS month, count(*)::INT AS day_count,
       baseline, avg(days.avg_temperature) AS avg_temperature, min(min_temperature) AS min_temperature,
       max(max_temperature) AS max_temperature, var_samp(days.avg_temperature) AS temperature_variance,
       (count(*) FILTER (WHERE days.avg_temperature - baseline > 1e-9))::INT AS days_above_avg,
       (count(*) FILTER (WHERE baseline - days.avg_temperature > 1e-9))::INT AS days_below_avg
FROM days JOIN baselines USING (city_name, country_code) GROUP BY 1, 2, 3, 4, baseline"""

LAYER_SQL_QUERY = f"""
WITH {DAYS}
SELECT country_code, count(DISTINCT city_name) AS city_count, count(*) AS day_count,
       sum(record_count)::BIGINT AS reading_count, avg(avg_temperature) AS avg_temperature
FROM days WHERE date >= DATE '2025-01-01' GROUP BY country_code"""


def _column_profile(table_name: str, cte_name: str) -> str:
    return f"""
        SELECT 'raw.{table_name}' AS table_name, column_name, ordinal_position::INT AS position,
               CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                              WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
               (SELECT count(*) FROM {cte_name}) AS row_count, null_count
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM {cte_name}) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
        JOIN (FROM information_schema.columns WHERE table_name = '{table_name}') USING (column_name)"""


LAYER_CATALOG = f"""
WITH {READINGS}, {SLOTS},
records AS (FROM climate_data QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC) = 1)
{_column_profile("weather_current", "readings")}
UNION ALL {_column_profile("weather_forecast", "slots")}
UNION ALL {_column_profile("climate_data", "records")}"""
