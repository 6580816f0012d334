"""Common table expressions and snippets for the ``*_sql`` modules.

Those modules define each query's expected result in DuckDB SQL, over views named after the input tables. They favour
readability over performance and share no code with the Spark jobs, so the two implementations cross-check each other.
"""

HAS_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
PLAUSIBLE_TEMPERATURE = "temperature BETWEEN -90 AND 60"

READINGS = """readings AS (
    SELECT * FROM weather_current QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY extracted_at) = 1)"""

SLOTS = """slots AS (
    SELECT * FROM weather_forecast
    QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY extracted_at DESC) = 1)"""

RECORDS = """records AS (
    SELECT * FROM climate_data
    QUALIFY row_number() OVER (PARTITION BY station_id, date, datatype ORDER BY extracted_at DESC) = 1)"""

STATION_VALUES = (
    f"{RECORDS}, station_values AS (SELECT * FROM records WHERE value IS NOT NULL)"
)

CITY_READINGS_OF_READINGS = """city_readings AS (
    SELECT *, dt::DATE AS date FROM readings WHERE city_name IS NOT NULL AND country_code IS NOT NULL)"""

CITY_READINGS = f"{READINGS}, {CITY_READINGS_OF_READINGS}"

DAYS_OF_READINGS = f"""{CITY_READINGS_OF_READINGS},
day_conditions AS (
    SELECT date, city_name, country_code, weather_main AS weather_condition
    FROM city_readings WHERE weather_main IS NOT NULL
    GROUP BY date, city_name, country_code, weather_main
    QUALIFY row_number() OVER (PARTITION BY date, city_name, country_code ORDER BY count(*) DESC, weather_main) = 1),
day_figures AS (
    SELECT date, city_name, country_code,
           first(latitude ORDER BY dt, id) FILTER (WHERE latitude IS NOT NULL) AS latitude,
           first(longitude ORDER BY dt, id) FILTER (WHERE longitude IS NOT NULL) AS longitude,
           avg(temperature) AS avg_temperature, min(temp_min) AS min_temperature, max(temp_max) AS max_temperature,
           round_even(avg(humidity), 0)::INT AS avg_humidity, round_even(avg(pressure), 0)::INT AS avg_pressure,
           avg(wind_speed) AS avg_wind_speed, count(*)::INT AS record_count
    FROM city_readings GROUP BY ALL),
days AS (SELECT * FROM day_figures LEFT JOIN day_conditions USING (date, city_name, country_code))"""

DAYS = f"{READINGS}, {DAYS_OF_READINGS}"

REQUESTED_NAMES = """requested_names AS (
    SELECT DISTINCT request_id, trim(piece, ' ' || chr(9) || chr(10) || chr(13)) AS city_name,
           nullif(country_code, '') AS wanted_country, max_matches
    FROM (SELECT *, unnest(string_split(cities, ',')) AS piece FROM city_requests)
    WHERE city_name <> '')"""


def daily_temperatures_cte(predicate: str = "temperature IS NOT NULL") -> str:
    """Build the ``temperatures`` CTE: each city's daily mean over the readings matching ``predicate``."""
    return f"""{CITY_READINGS}, temperatures AS (
        SELECT date, city_name, country_code, avg(temperature) AS avg_temperature
        FROM city_readings WHERE {predicate} GROUP BY ALL)"""


def trends_since(start_date: str) -> str:
    """Build a query over ``days`` for monthly temperature trends from ``start_date`` (inclusive)."""
    return f"""
        SELECT city_name, country_code, year(date)::INT AS year, month(date)::INT AS month,
               avg(mean) AS avg_temperature, min(min_temperature) AS min_temperature,
               max(max_temperature) AS max_temperature, var_samp(mean) AS temperature_variance,
               (count(*) FILTER (WHERE mean - baseline > 1e-9))::INT AS days_above_avg,
               (count(*) FILTER (WHERE baseline - mean > 1e-9))::INT AS days_below_avg
        FROM (SELECT *, avg_temperature AS mean, avg(avg_temperature) OVER (PARTITION BY city_name) AS baseline
              FROM days WHERE date >= DATE '{start_date}')
        GROUP BY 1, 2, 3, 4"""


def patterns_since(start_date: str) -> str:
    """Build a query over ``days`` for weather patterns from ``start_date`` (inclusive)."""
    return f"""
        SELECT city_name, country_code, month(date)::INT AS month, weather_condition, count(*)::INT AS frequency,
               avg(avg_temperature) AS avg_temperature, 0::DOUBLE AS avg_precipitation
        FROM days WHERE date >= DATE '{start_date}' GROUP BY 1, 2, 3, 4"""


def great_circle_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between the coordinates in tables ``left`` and ``right``."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        sin(radians({right}.latitude - {left}.latitude) / 2) ^ 2
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * sin(radians({right}.longitude - {left}.longitude) / 2) ^ 2)))"""
