"""DuckDB reference SQL for the queries in ``climate``."""

from skyledger.queries.common_sql import HAS_POSITION, STATION_VALUES, great_circle_km

_MONTHLY_MEANS = f"""{STATION_VALUES}, monthly_means AS (
    SELECT station_id, datatype, year(date)::INT AS year, month(date)::INT AS month, avg(value) AS monthly_mean
    FROM station_values WHERE datatype IN ('TMAX', 'TMIN', 'PRCP') GROUP BY 1, 2, 3, 4 HAVING count(*) >= 20)"""

STATION_DAILY_WIDE = f"""
WITH {STATION_VALUES},
wide AS (
    SELECT station_id, date, max(value) FILTER (WHERE datatype = 'TMAX') AS tmax,
           max(value) FILTER (WHERE datatype = 'TMIN') AS tmin, max(value) FILTER (WHERE datatype = 'PRCP') AS prcp,
           max(value) FILTER (WHERE datatype = 'SNOW') AS snow
    FROM station_values WHERE datatype IN ('TMAX', 'TMIN', 'PRCP', 'SNOW') GROUP BY ALL)
SELECT *, CASE WHEN tmin <= tmax THEN (tmax + tmin) / 2 END AS tmean,
       CASE WHEN tmin <= tmax THEN tmax - tmin END AS daily_range
FROM wide"""

MONTHLY_PRECIPITATION = f"""
WITH {STATION_VALUES},
dated AS (SELECT *, year(date)::INT AS year, month(date)::INT AS month FROM station_values),
rain AS (
    SELECT station_id, year, month, count(*)::INT AS day_count, sum(value) AS total_precipitation,
           (count(*) FILTER (WHERE value >= 1))::INT AS wet_days, max(value) AS max_daily,
           first(date ORDER BY value DESC, date) AS wettest_date
    FROM dated WHERE datatype = 'PRCP' GROUP BY ALL),
snow AS (SELECT station_id, year, month, sum(value) AS total_snow FROM dated WHERE datatype = 'SNOW' GROUP BY ALL)
SELECT * FROM rain LEFT JOIN snow USING (station_id, year, month)"""

CLIMATE_NORMAL_DEPARTURES = f"""
WITH {_MONTHLY_MEANS},
normals AS (
    SELECT station_id, datatype, month, count(*) AS base_years,
           CASE WHEN count(*) > 1 THEN avg(monthly_mean) END AS normal
    FROM monthly_means WHERE year <= 2024 GROUP BY 1, 2, 3)
SELECT monthly_means.*, coalesce(base_years, 0)::INT AS normal_years, normal, monthly_mean - normal AS departure
FROM monthly_means LEFT JOIN normals USING (station_id, datatype, month)"""

WARMING_TRENDS = f"""
WITH {_MONTHLY_MEANS},
centred AS (
    SELECT *, year - avg(year) OVER calendar_month AS x, monthly_mean - avg(monthly_mean) OVER calendar_month AS y
    FROM monthly_means WHERE datatype <> 'PRCP' WINDOW calendar_month AS (PARTITION BY station_id, datatype, month))
SELECT station_id, datatype, count(*)::INT AS month_count, min(year) AS first_year, max(year) AS last_year,
       10 * sum(x * y) / nullif(sum(x * x), 0) AS trend_per_decade
FROM centred GROUP BY station_id, datatype"""

ANNUAL_CLIMATE_INDICES = f"""
WITH {STATION_VALUES},
dated AS (SELECT *, year(date)::INT AS year FROM station_values WHERE datatype IN ('TMAX', 'TMIN', 'PRCP')),
rain AS (SELECT * FROM dated WHERE datatype = 'PRCP'),
counts AS (
    SELECT station_id, year, (sum((value < 0)::INT) FILTER (WHERE datatype = 'TMIN'))::INT AS frost_days,
           (sum((value > 20)::INT) FILTER (WHERE datatype = 'TMIN'))::INT AS tropical_nights,
           (sum((value > 25)::INT) FILTER (WHERE datatype = 'TMAX'))::INT AS summer_days,
           (sum((value >= 10)::INT) FILTER (WHERE datatype = 'PRCP'))::INT AS heavy_rain_days
    FROM dated GROUP BY station_id, year),
dry_days AS (
    SELECT *, date - (row_number() OVER (PARTITION BY station_id, year ORDER BY date))::INT AS spell
    FROM rain WHERE value < 1),
spells AS (
    SELECT station_id, year, max(length) AS longest
    FROM (SELECT station_id, year, spell, count(*) AS length FROM dry_days GROUP BY ALL) GROUP BY ALL),
fives AS (
    SELECT station_id, year, sum(value) AS amount
    FROM (SELECT *, date - unnest([0, 1, 2, 3, 4]) AS first_date FROM rain)
    GROUP BY station_id, year, first_date HAVING count(*) = 5),
wettest AS (SELECT station_id, year, max(amount) AS max_5day_precipitation FROM fives GROUP BY ALL)
SELECT counts.*, CASE WHEN heavy_rain_days IS NOT NULL THEN coalesce(longest, 0)::INT END AS longest_dry_spell,
       max_5day_precipitation
FROM counts LEFT JOIN spells USING (station_id, year) LEFT JOIN wettest USING (station_id, year)"""

HEAT_WAVES = f"""
WITH {STATION_VALUES},
maxima AS (
    SELECT *, count(*) OVER (PARTITION BY station_id ORDER BY value) AS not_above,
           count(*) OVER (PARTITION BY station_id) AS total
    FROM station_values WHERE datatype = 'TMAX'),
thresholds AS (SELECT station_id, min(value) AS threshold FROM maxima WHERE not_above * 10 >= total * 9 GROUP BY ALL),
hot AS (
    SELECT *, date - (row_number() OVER (PARTITION BY station_id ORDER BY date))::INT AS spell
    FROM maxima JOIN thresholds USING (station_id) WHERE value > threshold)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS day_count, threshold,
       max(value) AS peak_temperature
FROM hot GROUP BY station_id, spell, threshold HAVING count(*) >= 3"""

RAINFALL_RETURN_LEVELS = f"""
WITH {STATION_VALUES},
maxima AS (
    SELECT station_id, max(value) AS annual_max FROM station_values WHERE datatype = 'PRCP'
    GROUP BY station_id, year(date) HAVING count(*) >= 300)
SELECT station_id, count(*)::INT AS year_count, avg(annual_max) AS mean_annual_max,
       avg(annual_max) - stddev_samp(annual_max) * 0.7797 * (0.5772 + ln(ln(10 / 9))) AS level_10y,
       avg(annual_max) - stddev_samp(annual_max) * 0.7797 * (0.5772 + ln(ln(50 / 49))) AS level_50y
FROM maxima GROUP BY station_id"""

BROKEN_TEMPERATURE_RECORDS = f"""
WITH {STATION_VALUES},
compared AS (
    SELECT own.station_id, own.date, own.datatype = 'TMAX' AS is_high, count(past.value) AS rivals,
           bool_and(if(own.datatype = 'TMAX', own.value > past.value, own.value < past.value)) AS is_record
    FROM station_values AS own LEFT JOIN station_values AS past
      ON past.station_id = own.station_id AND past.datatype = own.datatype AND past.date < own.date
     AND month(past.date) = month(own.date) AND day(past.date) = day(own.date)
    WHERE own.datatype IN ('TMAX', 'TMIN') GROUP BY 1, 2, 3)
SELECT station_id, year(date)::INT AS year, (count(*) FILTER (WHERE is_record AND is_high))::INT AS record_highs,
       sum(if(rivals > 0 AND is_high, 1 / (rivals + 1), 0)) AS expected_highs,
       (count(*) FILTER (WHERE is_record AND NOT is_high))::INT AS record_lows,
       sum(if(rivals > 0 AND NOT is_high, 1 / (rivals + 1), 0)) AS expected_lows
FROM compared GROUP BY 1, 2"""

_POSITIONS = f"""positions AS (
    SELECT station_id, latitude, longitude FROM station_inventory WHERE {HAS_POSITION}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY latitude, longitude) = 1)"""

FILL_STATION_GAPS = f"""
WITH {STATION_VALUES}, {_POSITIONS},
series AS (
    SELECT station_id, datatype, min(date) AS since, max(date) AS until
    FROM station_values WHERE datatype IN ('TMAX', 'TMIN') GROUP BY ALL),
placed AS (FROM series JOIN positions USING (station_id)),
neighbours AS (
    SELECT a.station_id, datatype, b.station_id AS neighbour, round({great_circle_km("a", "b")}, 6) AS km
    FROM placed a JOIN placed b USING (datatype) WHERE a.station_id <> b.station_id AND km <= 500
    QUALIFY row_number() OVER (PARTITION BY a.station_id, datatype ORDER BY km, neighbour) <= 5),
theirs AS (SELECT station_id AS neighbour, datatype, date, value AS their_value FROM station_values),
offsets AS (
    SELECT station_id, datatype, neighbour, avg(value - their_value) AS shift
    FROM neighbours JOIN station_values USING (station_id, datatype) JOIN theirs USING (neighbour, datatype, date)
    GROUP BY ALL HAVING count(*) >= 30),
guesses AS (SELECT *, their_value + shift AS guess FROM offsets JOIN theirs USING (neighbour, datatype)),
calendar AS (
    SELECT station_id, datatype, unnest(generate_series(since, until, INTERVAL 1 DAY))::DATE AS date FROM series)
SELECT station_id, datatype, date, count(guess)::INT AS neighbour_count, avg(guess) AS estimated_value
FROM (FROM calendar ANTI JOIN station_values USING (station_id, datatype, date))
LEFT JOIN guesses USING (station_id, datatype, date) GROUP BY ALL"""

GLOBAL_TEMPERATURE_ANOMALIES = f"""
WITH {_POSITIONS},
months AS (
    SELECT station_id, year(date)::INT AS year, month(date)::INT AS month, avg((tmax + tmin) / 2) AS mean
    FROM ({STATION_DAILY_WIDE}) GROUP BY 1, 2, 3 HAVING count(tmax + tmin) >= 20),
normals AS (
    SELECT station_id, month, avg(mean) AS normal FROM months WHERE year <= 2024 GROUP BY ALL HAVING count(*) > 1),
cells AS (
    SELECT if(latitude = 90, 85, floor(latitude / 5) * 5) AS south, floor(if(longitude = 180, -180, longitude) / 5),
           year, month, avg(mean - normal) AS anomaly, count(*) AS stations
    FROM months JOIN normals USING (station_id, month) JOIN positions USING (station_id) GROUP BY 1, 2, 3, 4)
SELECT region, year, month, sum(stations)::BIGINT AS station_count, count(*) AS cell_count,
       sum(anomaly * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))) AS anomaly
FROM (SELECT *, unnest([if(south >= 0, 'north', 'south'), 'global']) AS region FROM cells) GROUP BY ALL"""

SOIL_WATER_BALANCE = f"""
WITH RECURSIVE latitudes AS (
    SELECT station_id, radians(min(latitude)) AS lat FROM station_inventory WHERE abs(latitude) <= 90 GROUP BY ALL),
days AS MATERIALIZED (
    SELECT station_id, date, prcp, row_number() OVER (PARTITION BY station_id ORDER BY date) AS step,
           2 * pi() * dayofyear(date) / 365 AS a, 0.409 * sin(a - 1.39) AS d,
           acos(greatest(-1, least(1, -tan(lat) * tan(d)))) AS w,
           15.335 * (1 + 0.033 * cos(a)) * (w * sin(lat) * sin(d) + cos(lat) * cos(d) * sin(w)) AS radiation,
           greatest(0, 0.0023 * radiation * (tmean + 17.8) * sqrt(daily_range)) AS demand
    FROM ({STATION_DAILY_WIDE}) JOIN latitudes USING (station_id) WHERE prcp IS NOT NULL AND tmin <= tmax),
levels AS (
    SELECT station_id, 0::BIGINT AS step, 100::DOUBLE AS level FROM latitudes
    UNION ALL
    SELECT station_id, days.step, greatest(0, least(100, level)) + prcp - demand
    FROM levels JOIN days USING (station_id) WHERE days.step = levels.step + 1)
SELECT station_id, year(date)::INT AS year, month(date)::INT AS month, count(*)::INT AS day_count,
       sum(demand) AS demand_mm, sum(greatest(level - 100, 0)) AS runoff_mm, sum(greatest(-level, 0)) AS irrigation_mm,
       greatest(0, least(100, arg_max(level, step))) AS soil_mm
FROM days JOIN levels USING (station_id, step) GROUP BY 1, 2, 3"""
