"""DuckDB SQL equivalents of the queries in ``quality``."""

from skyledger.queries.common_sql import (
    CITY_READINGS,
    DAYS,
    READINGS,
    RECORDS,
    SLOTS,
    trends_since,
)
from skyledger.queries.documents_sql import ALL_PAYLOADS, json_objects

LAYER_STATUS = f"""
WITH {DAYS}
SELECT 'raw' AS layer, count(*) AS record_count, if(count(*) > 0, 'Active', 'No data') AS status FROM readings
UNION ALL SELECT 'clean', count(*), if(count(*) > 0, 'Active', 'Pending') FROM days
UNION ALL SELECT 'analytics', count(*), if(count(*) > 0, 'Active', 'Pending') FROM ({trends_since("2024-12-12")})"""

DATA_FRESHNESS = f"""
WITH {DAYS}, {SLOTS}
SELECT 'Current Weather' AS data_type, max(dt) AS latest_record, count(*) AS record_count FROM readings
UNION ALL SELECT 'Daily Weather', max(date)::TIMESTAMP, count(*) FROM days
UNION ALL SELECT 'Weather Forecast', max(forecast_time), count(*) FROM slots"""

OBSERVATION_QUALITY_CHECKS = """
WITH totals AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (WHERE city_name IS NULL OR country_code IS NULL) AS missing_city,
           count(*) FILTER (WHERE temperature IS NULL) AS missing_temperature,
           count(*) FILTER (WHERE weather_main IS NULL) AS missing_condition,
           count(*) FILTER (WHERE temperature NOT BETWEEN -90 AND 60) AS temperature_range,
           count(*) FILTER (WHERE humidity NOT BETWEEN 0 AND 100) AS humidity_range,
           count(*) FILTER (WHERE pressure NOT BETWEEN 850 AND 1100) AS pressure_range,
           count(*) FILTER (WHERE wind_speed < 0) AS negative_wind,
           count(*) FILTER (WHERE temp_min > temp_max) AS min_above_max,
           count(*) FILTER (WHERE dt > extracted_at) AS observed_after_fetch,
           count(*) - count(DISTINCT (id, dt)) AS repeated_key
    FROM weather_current)
SELECT rule, total_rows, failed_rows, failed_rows * 100 <= total_rows AS passed
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule VALUE failed_rows)"""

DAILY_QUALITY_SCORES = f"""
WITH {CITY_READINGS},
judged AS (
    SELECT *, temperature BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100 AND pressure BETWEEN 850 AND 1100
              AND wind_speed >= 0 AND temp_min <= temp_max AND weather_main IS NOT NULL
              AND dt <= extracted_at AS is_sound
    FROM city_readings)
SELECT date, city_name, country_code, count(*) AS record_count, count(*) FILTER (WHERE is_sound) AS sound_count,
       sound_count / record_count AS data_quality_score,
       avg(temperature) FILTER (WHERE is_sound) AS sound_avg_temperature
FROM judged GROUP BY date, city_name, country_code"""

SITE_NAME_VARIANTS = f"""
WITH {CITY_READINGS}
SELECT id, city_name, country_code, count(*) AS reading_count, min(dt) AS first_seen, max(dt) AS last_seen,
       first_value(city_name) OVER usual_first AS usual_city_name,
       first_value(country_code) OVER usual_first AS usual_country_code
FROM city_readings GROUP BY 1, 2, 3
WINDOW usual_first AS (PARTITION BY id ORDER BY count(*) DESC, city_name, country_code)
QUALIFY row_number() OVER usual_first > 1"""

PAYLOAD_FIELD_COMPLETENESS = f"""
WITH {ALL_PAYLOADS},
objects AS (SELECT kind, payload_id, doc FROM {json_objects("all_payloads")}),
parents AS (SELECT kind, payload_id, unnest(map_entries(doc::MAP(VARCHAR, JSON))) AS parent FROM objects),
children AS (
    SELECT kind, payload_id, parent.key AS prefix, unnest(map_entries(parent.value::MAP(VARCHAR, JSON))) AS child
    FROM parents WHERE json_type(parent.value) = 'OBJECT'),
fields AS (
    SELECT kind, payload_id, parent.key AS field, json_type(parent.value) AS type FROM parents
    UNION ALL SELECT kind, payload_id, prefix || '.' || child.key, json_type(child.value) FROM children)
SELECT kind, field, document_count, count(DISTINCT payload_id) FILTER (WHERE type <> 'NULL') AS filled_count,
       filled_count / document_count AS filled_share
FROM fields JOIN (SELECT kind, count(*) AS document_count FROM objects GROUP BY kind) USING (kind)
GROUP BY kind, field, document_count"""

STATION_RECORD_QUALITY = f"""
WITH {RECORDS},
versions AS (SELECT station_id, date, datatype, count(DISTINCT value) AS version_count FROM climate_data GROUP BY ALL)
SELECT station_id, datatype, min(date) AS first_date, max(date) AS last_date, count(value) AS value_days,
       count(value) / (max(date) - min(date) + 1) AS coverage,
       count(*) FILTER (WHERE string_split(attributes, ',')[2] <> '') AS flagged_days,
       count(*) FILTER (WHERE version_count > 1) AS revised_days
FROM records JOIN versions USING (station_id, date, datatype) GROUP BY station_id, datatype"""

POLLING_GAPS = """
WITH steps AS (
    SELECT id, dt AS gap_start, lead(dt) OVER (PARTITION BY id ORDER BY dt) AS resumed
    FROM (SELECT DISTINCT id, dt FROM weather_current WHERE dt <= TIMESTAMP '2025-03-12 12:00:00'))
SELECT id, gap_start, coalesce(resumed, TIMESTAMP '2025-03-12 12:00:00') AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours, resumed IS NULL AS is_open
FROM steps WHERE gap_hours > 12"""

STUCK_SENSOR_RUNS = f"""
WITH {READINGS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt)
              - row_number() OVER (PARTITION BY id, temperature ORDER BY dt) AS run
    FROM readings)
SELECT id, min(dt) AS started_at, max(dt) AS ended_at, count(*) AS reading_count, temperature
FROM numbered WHERE temperature IS NOT NULL GROUP BY id, temperature, run HAVING count(*) >= 6"""

DATA_QUALITY_RUN = f"""
WITH {READINGS},
faults AS (
    SELECT *, CASE WHEN temperature IS NULL THEN 'missing' WHEN temperature NOT BETWEEN -90 AND 60 THEN 'range'
                   WHEN dt > extracted_at THEN 'time' END AS fault
    FROM readings),
steps AS (
    SELECT *, round(temperature - lag(temperature) OVER site, 9) AS rise,
           round(temperature - lead(temperature) OVER site, 9) AS fall,
           dt - INTERVAL 12 HOUR <= lag(dt) OVER site AND lead(dt) OVER site <= dt + INTERVAL 12 HOUR AS is_flanked
    FROM faults WINDOW site AS (PARTITION BY id, fault ORDER BY dt)),
screened AS (
    SELECT *, coalesce(fault, CASE WHEN is_flanked AND (rise > 12 AND fall > 12 OR rise < -12 AND fall < -12)
                              THEN 'spike' END) AS reason
    FROM steps),
days AS (
    SELECT dt::DATE AS date, city_name, country_code, list(reason) AS reasons,
           2 * count(reason) <= count(*) AS is_published,
           avg(temperature) FILTER (WHERE reason IS NULL) AS mean
    FROM screened WHERE city_name IS NOT NULL AND country_code IS NOT NULL GROUP BY 1, 2, 3)
SELECT city_name, country_code, year(date)::INT AS year, month(date)::INT AS month,
       sum(len(reasons))::BIGINT AS reading_count,
       sum(len([r FOR r IN reasons IF r = 'missing']))::BIGINT AS missing_count,
       sum(len([r FOR r IN reasons IF r = 'range']))::BIGINT AS range_count,
       sum(len([r FOR r IN reasons IF r = 'time']))::BIGINT AS time_count,
       sum(len([r FOR r IN reasons IF r = 'spike']))::BIGINT AS spike_count,
       count_if(is_published)::INT AS published_days, count_if(NOT is_published)::INT AS withheld_days,
       avg(mean) FILTER (WHERE is_published) AS avg_temperature
FROM days GROUP BY 1, 2, 3, 4"""
