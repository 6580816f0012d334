"""DuckDB reference SQL for the queries in ``weather``. Neighbour searches use brute force."""

from skyledger.queries.common_sql import (
    CITY_READINGS,
    HAS_POSITION,
    PLAUSIBLE_TEMPERATURE,
    READINGS,
    STATION_VALUES,
    daily_temperatures_cte,
    great_circle_km,
)
from skyledger.queries.documents_sql import (
    json_epoch_time,
    json_items,
    json_number,
    json_objects,
    json_whole,
)

_MATCHED = f"""{READINGS}, matched AS (
    SELECT issues.*, readings.temperature AS observed, readings.weather_main AS observed_main,
           ((epoch_us(forecast_time) - epoch_us(issues.extracted_at)) // 86400000000)::INT AS lead_day
    FROM (SELECT DISTINCT * FROM weather_forecast WHERE extracted_at <= forecast_time) AS issues
    JOIN readings USING (city_name, country_code)
    WHERE dt >= forecast_time - INTERVAL 30 MINUTE AND dt < forecast_time + INTERVAL 30 MINUTE)"""

HOURLY_TEMPERATURE_SERIES = f"""
WITH {READINGS},
kept AS (SELECT id, dt, temperature FROM readings WHERE {PLAUSIBLE_TEMPERATURE}),
hours AS (
    SELECT id, unnest(generate_series(date_trunc('hour', min(dt)), max(dt), INTERVAL 1 HOUR)) AS hour
    FROM kept GROUP BY id)
SELECT hours.id, hour,
       if(earlier.dt = hour, earlier.temperature,
          earlier.temperature + (later.temperature - earlier.temperature)
              * (epoch_us(hour) - epoch_us(earlier.dt)) / (epoch_us(later.dt) - epoch_us(earlier.dt))) AS temperature,
       earlier.dt = hour AS is_observed
FROM hours
ASOF JOIN kept AS earlier ON hours.id = earlier.id AND hour >= earlier.dt
ASOF JOIN kept AS later ON hours.id = later.id AND hour <= later.dt
WHERE later.dt <= earlier.dt + INTERVAL 9 HOUR"""

MOVING_AVERAGES = f"""
WITH {daily_temperatures_cte()}
SELECT today.*,
       avg(past.avg_temperature) FILTER (WHERE past.date >= today.date - 6) AS avg_7d,
       (count(*) FILTER (WHERE past.date >= today.date - 6))::INT AS days_7d,
       avg(past.avg_temperature) AS avg_30d, count(*)::INT AS days_30d,
       max(today.avg_temperature - past.avg_temperature) FILTER (WHERE past.date = today.date - 1) AS day_change
FROM temperatures AS today JOIN temperatures AS past USING (city_name, country_code)
WHERE past.date BETWEEN today.date - 29 AND today.date GROUP BY ALL"""

TEMPERATURE_ANOMALIES = f"""
WITH {daily_temperatures_cte()},
compared AS (
    SELECT today.*, avg(past.avg_temperature) AS baseline, stddev_samp(past.avg_temperature) AS deviation
    FROM temperatures AS today JOIN temperatures AS past USING (city_name, country_code)
    WHERE past.date BETWEEN today.date - 30 AND today.date - 1 GROUP BY ALL HAVING count(*) >= 10)
SELECT *, (avg_temperature - baseline) / deviation AS z_score
FROM compared WHERE deviation > 1e-6 AND abs(z_score) > 3"""

DEGREE_DAYS = f"""
WITH {daily_temperatures_cte(PLAUSIBLE_TEMPERATURE)},
months AS (
    SELECT city_name, country_code, year(date)::INT AS year, month(date)::INT AS month, count(*)::INT AS day_count,
           sum(greatest(18 - avg_temperature, 0)) AS heating_degree_days,
           sum(greatest(avg_temperature - 18, 0)) AS cooling_degree_days,
           sum(greatest(avg_temperature - 10, 0)) AS growing_degree_days
    FROM temperatures GROUP BY 1, 2, 3, 4)
SELECT *, sum(growing_degree_days) OVER (PARTITION BY city_name, country_code, year ORDER BY month)
          AS growing_year_to_date
FROM months"""

WEATHER_CORRELATIONS = f"""
WITH {CITY_READINGS},
measures AS (
    SELECT city_name, country_code, id, dt, unnest(['humidity', 'pressure', 'temperature', 'wind_speed']) AS measure,
           unnest([CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END,
                   CASE WHEN pressure BETWEEN 850 AND 1100 THEN pressure END,
                   CASE WHEN {PLAUSIBLE_TEMPERATURE} THEN temperature END,
                   CASE WHEN wind_speed >= 0 THEN wind_speed END]) AS value
    FROM city_readings)
SELECT a.city_name, a.country_code, a.measure AS measure_a, b.measure AS measure_b,
       count(a.value + b.value) AS pair_count,
       CASE WHEN count(DISTINCT a.value) FILTER (WHERE b.value IS NOT NULL) > 1
             AND count(DISTINCT b.value) FILTER (WHERE a.value IS NOT NULL) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM measures AS a JOIN measures AS b USING (id, dt) WHERE a.measure < b.measure GROUP BY 1, 2, 3, 4"""

WIND_ROSE = f"""
WITH {CITY_READINGS},
directed AS (
    SELECT *, CASE WHEN wind_speed < 0.3 THEN 'calm' WHEN wind_deg BETWEEN 0 AND 360
                   THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][1 + (wind_deg + 22) // 45] END AS direction
    FROM city_readings WHERE wind_speed >= 0)
SELECT city_name, country_code, direction, count(*) AS reading_count, avg(wind_speed) AS avg_wind_speed,
       max(wind_speed) AS max_wind_speed, count(*) / sum(count(*)) OVER (PARTITION BY city_name, country_code) AS share
FROM directed WHERE direction IS NOT NULL GROUP BY 1, 2, 3"""

DIURNAL_TEMPERATURE_CYCLE = f"""
WITH {CITY_READINGS},
hours AS (
    SELECT city_name, country_code, date_trunc('hour', dt + to_seconds(timezone)) AS hour, avg(temperature) AS mean
    FROM city_readings WHERE {PLAUSIBLE_TEMPERATURE} GROUP BY 1, 2, 3),
local_days AS (
    SELECT city_name, country_code, hour::DATE AS date, avg(mean) AS day_mean
    FROM hours GROUP BY 1, 2, 3 HAVING count(*) >= 4)
SELECT city_name, country_code, hour(hour)::INT AS local_hour, count(*) AS day_count,
       avg(mean - day_mean) AS avg_departure
FROM hours JOIN local_days USING (city_name, country_code) WHERE hour::DATE = date GROUP BY 1, 2, 3"""

SIMILAR_CITIES = f"""
WITH {daily_temperatures_cte()},
profiles AS (
    SELECT city_name, country_code, list(avg_temperature ORDER BY date) AS profile
    FROM temperatures WHERE date BETWEEN DATE '2025-03-05' AND DATE '2025-03-11' GROUP BY ALL HAVING count(*) = 7),
pairs AS (
    SELECT own.city_name, own.country_code, other.city_name AS other_city_name,
           other.country_code AS other_country_code, list_distance(own.profile, other.profile) AS distance
    FROM profiles AS own JOIN profiles AS other
      ON own.city_name <> other.city_name OR own.country_code <> other.country_code)
SELECT city_name, country_code,
       (row_number() OVER (
           PARTITION BY city_name, country_code ORDER BY distance, other_city_name, other_country_code
       ))::INT AS match_rank,
       other_city_name, other_country_code, distance
FROM pairs QUALIFY match_rank <= 5"""

FORECAST_ACCURACY_BY_LEAD = f"""
WITH {_MATCHED},
errors AS (
    SELECT city_name, country_code, lead_day, temperature - avg(observed) AS error
    FROM matched WHERE temperature IS NOT NULL AND observed BETWEEN -90 AND 60
    GROUP BY forecast_id, extracted_at, city_name, country_code, lead_day, temperature)
SELECT city_name, country_code, lead_day, count(*) AS forecast_count, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL"""

RAIN_PROBABILITY_CALIBRATION = f"""
WITH {_MATCHED},
outcomes AS (
    SELECT lead_day, pop, max((observed_main IN ('Drizzle', 'Rain', 'Snow', 'Thunderstorm'))::INT) AS outcome
    FROM matched WHERE pop BETWEEN 0 AND 1 AND observed_main IS NOT NULL
    GROUP BY forecast_id, extracted_at, lead_day, pop)
SELECT lead_day, least(floor(pop * 10), 9)::INT AS pop_bin, count(*) AS forecast_count, avg(pop) AS mean_pop,
       avg(outcome) AS wet_share, avg((pop - outcome) ^ 2) AS brier_score
FROM outcomes GROUP BY 1, 2"""

FORECAST_REVISIONS = """
WITH steps AS (
    SELECT *, abs(temperature - lag(temperature) OVER issues) AS step,
           weather_main <> lag(weather_main) OVER issues AS has_changed
    FROM (SELECT DISTINCT * FROM weather_forecast WHERE temperature IS NOT NULL)
    WINDOW issues AS (PARTITION BY forecast_id ORDER BY extracted_at))
SELECT forecast_id, count(*) AS issue_count, arg_min(temperature, extracted_at) AS first_temperature,
       arg_max(temperature, extracted_at) AS last_temperature, max(step) AS largest_step,
       count(*) FILTER (WHERE has_changed) AS condition_changes
FROM steps GROUP BY forecast_id HAVING count(*) > 1"""

AIR_QUALITY_DAILY = f"""
WITH {READINGS},
items AS (
    SELECT *, {json_epoch_time("dt", "item")} AS dt, {json_whole("main.aqi", "item")} AS aqi,
           {json_number("components.pm2_5", "item")} AS pm2_5
    FROM {json_items(json_objects("air_payloads"), "list")}),
samples AS (
    SELECT * FROM items WHERE dt IS NOT NULL AND aqi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY extracted_at DESC, payload_id DESC, item_index) = 1),
air AS (
    SELECT id, dt::DATE AS date, count(*) AS sample_count, max(aqi) AS max_aqi, avg(pm2_5) AS avg_pm2_5
    FROM samples GROUP BY ALL),
wind AS (SELECT id, dt::DATE AS date, avg(wind_speed) AS avg_wind_speed FROM readings GROUP BY ALL)
SELECT * FROM air LEFT JOIN wind USING (id, date)"""

WEATHER_MAP_CELLS = f"""
WITH {READINGS},
sized AS (SELECT *, unnest([1, 5, 15]) AS cell_size FROM readings WHERE {HAS_POSITION} AND {PLAUSIBLE_TEMPERATURE})
SELECT cell_size, least(floor(latitude / cell_size) * cell_size, 90 - cell_size)::INT AS cell_lat,
       (floor(if(longitude = 180, -180, longitude) / cell_size) * cell_size)::INT AS cell_lon, dt::DATE AS date,
       count(*) AS reading_count, count(DISTINCT id) AS site_count, avg(temperature) AS avg_temperature,
       max(wind_speed) AS max_wind_speed
FROM sized GROUP BY 1, 2, 3, 4"""

INTERPOLATED_TEMPERATURE_GRID = f"""
WITH {READINGS},
sites AS (
    SELECT * FROM readings
    WHERE {HAS_POSITION} AND {PLAUSIBLE_TEMPERATURE}
      AND dt BETWEEN TIMESTAMP '2025-03-12 06:00:00' AND TIMESTAMP '2025-03-12 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC) = 1),
grid AS (
    SELECT (point // 720) / 2 - 90 AS latitude, (point % 720) / 2 - 180 AS longitude FROM range(361 * 720) t(point)),
near AS (
    SELECT grid.latitude AS grid_lat, grid.longitude AS grid_lon, temperature, {great_circle_km("sites", "grid")} AS km
    FROM sites JOIN grid ON grid.latitude BETWEEN sites.latitude - 1 AND sites.latitude + 1)
SELECT grid_lat, grid_lon, count(*) AS site_count,
       sum(temperature / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS temperature
FROM near WHERE km <= 100 GROUP BY grid_lat, grid_lon"""

CITY_DAILY_PRECIPITATION = f"""
WITH {CITY_READINGS}, {STATION_VALUES},
cities AS (
    SELECT * FROM city_readings WHERE {HAS_POSITION}
    QUALIFY row_number() OVER (PARTITION BY date, city_name, country_code ORDER BY dt, id) = 1),
stations AS (
    SELECT * FROM station_inventory WHERE {HAS_POSITION}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY latitude, longitude) = 1),
near AS (
    SELECT date, city_name, country_code, station_id, {great_circle_km("cities", "stations")} AS distance_km,
           value AS total_precipitation
    FROM cities JOIN station_values USING (date) JOIN stations USING (station_id)
    WHERE station_values.datatype = 'PRCP' AND distance_km <= 50
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY date, city_name, country_code) + 1e-9),
nearest AS (FROM near QUALIFY row_number() OVER (PARTITION BY date, city_name, country_code ORDER BY station_id) = 1)
SELECT * FROM (SELECT DISTINCT date, city_name, country_code FROM city_readings)
LEFT JOIN nearest USING (date, city_name, country_code)"""

STORM_SYSTEMS = f"""
WITH RECURSIVE {READINGS},
severe AS (
    SELECT id, wind_speed, dt::DATE AS date, floor(latitude)::INT AS cell_lat,
           floor(if(longitude = 180, -180, longitude))::INT AS cell_lon
    FROM readings WHERE {HAS_POSITION} AND (wind_speed >= 13.9 OR weather_main = 'Thunderstorm')),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY date, cell_lat, cell_lon) AS cell FROM severe),
cells AS (SELECT DISTINCT cell, date, cell_lat, cell_lon FROM numbered),
touching AS (
    SELECT a.cell, b.cell AS other FROM cells AS a JOIN cells AS b
      ON b.date BETWEEN a.date - 1 AND a.date + 1 AND abs(a.cell_lat - b.cell_lat) <= 1
     AND abs(a.cell_lon - b.cell_lon) IN (0, 1, 359)),
reached(cell, origin) AS (
    SELECT cell, cell FROM cells UNION SELECT other, origin FROM reached JOIN touching USING (cell)),
systems AS (SELECT cell, min(origin) AS system FROM reached GROUP BY cell)
SELECT min(date) AS start_date, arg_min(cell_lat, cell) AS cell_lat, arg_min(cell_lon, cell) AS cell_lon,
       max(date) AS end_date, count(DISTINCT cell) AS cell_days, count(DISTINCT id) AS site_count,
       max(wind_speed) AS peak_wind_speed
FROM numbered JOIN systems USING (cell) GROUP BY system"""
