"""DuckDB reference SQL for ``streams``: the batch results that the streaming queries must converge to."""

from skyledger.queries.common_sql import (
    DAYS,
    PLAUSIBLE_TEMPERATURE,
    READINGS,
    trends_since,
)
from skyledger.queries.documents_sql import (
    LANDED_READINGS,
    LANDED_RECORDS,
    LANDED_SLOTS,
)

STREAM_INGEST = f"""
WITH {LANDED_READINGS}, {LANDED_SLOTS}, {LANDED_RECORDS}
SELECT 'current' AS kind, id || '_' || epoch(dt)::BIGINT AS record_key, temperature AS value, extracted_at, payload_id
FROM landed_readings QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY extracted_at, payload_id) = 1
UNION ALL
SELECT 'forecast', forecast_id, temperature, extracted_at, payload_id FROM landed_slots
QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY extracted_at DESC, payload_id, item_index) = 1
UNION ALL
SELECT 'climate', record_id, value, extracted_at, payload_id FROM landed_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC, payload_id, item_index) = 1"""

STREAM_DEDUP_OBSERVATIONS = f"""
WITH {READINGS} SELECT id, dt, city_name, country_code, temperature, weather_main, extracted_at FROM readings"""

STREAM_DAILY_WEATHER = f"""
WITH {DAYS}
SELECT date, city_name, country_code, avg_temperature, min_temperature, max_temperature, avg_humidity, avg_pressure,
       avg_wind_speed, weather_condition, record_count
FROM days"""

STREAM_REFRESH_ANALYTICS = f"WITH {DAYS} {trends_since('2024-12-12')}"

STREAM_LATEST_CONDITIONS = """
SELECT city_name, country_code, id, dt, latitude, longitude, temperature, humidity, wind_speed, weather_main
FROM weather_current WHERE city_name IS NOT NULL AND country_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_name, country_code ORDER BY dt DESC, id, extracted_at) = 1"""

STREAM_WEATHER_ALERTS = f"""
WITH {READINGS},
triggers AS (
    SELECT id, dt, 'heat' AS alert_type FROM readings WHERE temperature BETWEEN 32 AND 60
    UNION ALL SELECT id, dt, 'cold' FROM readings WHERE temperature BETWEEN -90 AND -15
    UNION ALL SELECT id, dt, 'gale' FROM readings WHERE wind_speed >= 17.2
    UNION ALL SELECT id, dt, 'thunder' FROM readings WHERE weather_main = 'Thunderstorm'),
marked AS (
    SELECT *, if(dt <= lag(dt) OVER (PARTITION BY id, alert_type ORDER BY dt) + INTERVAL 3 HOUR, 0, 1) AS opens
    FROM triggers),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY id, alert_type ORDER BY dt) AS episode FROM marked)
SELECT id, alert_type, min(dt) AS started_at, max(dt) AS ended_at, count(*) AS reading_count
FROM numbered GROUP BY id, alert_type, episode"""

STREAM_FORECAST_VERIFICATION = f"""
WITH {READINGS},
slots AS (
    SELECT * FROM weather_forecast WHERE extracted_at <= forecast_time
    QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY extracted_at DESC) = 1)
SELECT forecast_id, city_name, country_code, forecast_time, slots.temperature AS forecast_temperature,
       count(*) AS reading_count, avg(seen.temperature) AS observed_temperature,
       slots.temperature - avg(seen.temperature) AS error
FROM slots JOIN (FROM readings WHERE {PLAUSIBLE_TEMPERATURE}) AS seen USING (city_name, country_code)
WHERE slots.temperature IS NOT NULL
  AND dt >= forecast_time - INTERVAL 30 MINUTE AND dt < forecast_time + INTERVAL 30 MINUTE
GROUP BY 1, 2, 3, 4, 5"""

STREAM_FETCH_HEALTH = """
SELECT date_trunc('hour', extracted_at) AS hour, source, count(*) AS row_count,
       count(*) FILTER (WHERE extracted_at::DATE > dt::DATE) AS late_rows,
       count(*) FILTER (
           WHERE city_name IS NULL OR country_code IS NULL OR temperature IS NULL OR weather_main IS NULL
              OR temperature NOT BETWEEN -90 AND 60 OR humidity NOT BETWEEN 0 AND 100
              OR pressure NOT BETWEEN 850 AND 1100 OR wind_speed < 0 OR temp_min > temp_max OR dt > extracted_at
       ) AS faulty_rows,
       max(epoch_us(extracted_at) - epoch_us(dt)) / 1e6 AS max_lag
FROM weather_current GROUP BY 1, 2"""
