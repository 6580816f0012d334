"""DuckDB SQL equivalents of the queries in ``lookups``. Nearest sites are found by brute force."""

from skyledger.queries.common_sql import (
    HAS_POSITION,
    READINGS,
    RECORDS,
    REQUESTED_NAMES,
    great_circle_km,
)
from skyledger.queries.documents_sql import json_whole


def _nearest_site_sql(
    columns: str, tiebreaker: str, join_condition: str = "true"
) -> str:
    """Build the trailing CTEs and SELECT that join each point request to ``columns`` of its nearest ``sites`` row."""
    return f"""
    near AS (
        SELECT request_id, sites.*, {great_circle_km("requests", "sites")} AS distance_km
        FROM (SELECT * FROM point_requests WHERE {HAS_POSITION}) AS requests
        JOIN sites ON {join_condition} AND abs(requests.latitude - sites.latitude) < 1
        WHERE distance_km <= 50
        QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY request_id) + 1e-9),
    nearest AS (FROM near QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {tiebreaker}) = 1)
    SELECT request_id, id, distance_km, {columns} FROM point_requests LEFT JOIN nearest USING (request_id)"""


_IN_COUNTRY = "(wanted_country IS NULL OR wanted_country = country_code)"
_IN_DATE_RANGE = "date BETWEEN coalesce(start_date, DATE '2025-02-10') AND coalesce(end_date, DATE '2025-03-12')"

TRACKED_CITIES = """
WITH lists AS (
    SELECT request_id, string_split(coalesce(cities, 'London,Manchester,Liverpool,Edinburgh,Birmingham'), ',') AS names,
           if(cities IS NULL, 'GB', nullif(country_code, '')) AS country_code
    FROM city_requests),
pieces AS (
    SELECT request_id, (generate_subscripts(names, 1) - 1)::INT AS position,
           trim(unnest(names), ' ' || chr(9) || chr(10) || chr(13)) AS city_name, country_code
    FROM lists)
SELECT *, city_name || coalesce(',' || country_code, '') AS location FROM pieces WHERE city_name <> ''"""

CURRENT_FOR_CITIES = f"""
WITH {READINGS}, {REQUESTED_NAMES}
SELECT request_id, city_name, country_code, id, dt, temperature, feels_like, humidity, pressure, wind_speed,
       weather_main, weather_description
FROM requested_names JOIN readings USING (city_name) WHERE {_IN_COUNTRY}
QUALIFY row_number() OVER (PARTITION BY request_id, city_name ORDER BY dt DESC, extracted_at DESC, id) = 1"""

FORECAST_FOR_CITIES = f"""
WITH {REQUESTED_NAMES}
SELECT DISTINCT request_id, city_name, forecast_id, country_code, forecast_time, temperature, weather_main, pop,
       wind_speed, extracted_at
FROM requested_names JOIN weather_forecast USING (city_name) WHERE {_IN_COUNTRY}
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY request_id, city_name)"""

GEOCODE_CITIES = f"""
WITH {REQUESTED_NAMES}
SELECT request_id, city_name, (row_number() OVER (PARTITION BY request_id, city_name ORDER BY id))::INT AS match_rank,
       id, country_code, latitude, longitude
FROM requested_names JOIN gazetteer USING (city_name)
WHERE {_IN_COUNTRY} AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY match_rank <= coalesce(max_matches, 1)"""

WEATHER_AT_COORDINATES = f"""
WITH {READINGS},
sites AS (FROM readings WHERE {HAS_POSITION} QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC) = 1),
{_nearest_site_sql("city_name, dt, temperature, humidity, wind_speed, weather_main", "id")}"""

_IN_LOOKBACK = "dt BETWEEN requested_at - INTERVAL 6 HOUR AND requested_at"

WEATHER_AT_POINT_AND_TIME = f"""
WITH {READINGS}, sites AS (FROM readings WHERE {HAS_POSITION}),
{_nearest_site_sql("dt, temperature, wind_speed, weather_main", "dt DESC, id", _IN_LOOKBACK)}"""

AIR_POLLUTION_AT_COORDINATES = f"""
WITH sites AS (
    SELECT *, {json_whole("list[0].main.aqi", "CASE WHEN json_valid(body) THEN body END")} AS aqi
    FROM air_payloads WHERE {HAS_POSITION}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, payload_id DESC) = 1),
{_nearest_site_sql("payload_id, extracted_at, aqi, body", "id")}"""

SELECT_CLIMATE_DATA = f"""
WITH {RECORDS},
stations AS (
    SELECT DISTINCT request_id, datatypes, start_date, end_date, listed.station_id
    FROM climate_requests AS asked JOIN station_inventory AS listed
      ON listed.dataset_id = coalesce(asked.dataset_id, 'GHCND')
     AND (asked.station_id IS NULL OR asked.station_id = listed.station_id)
     AND (asked.location_id IS NULL OR asked.location_id = listed.location_id))
SELECT request_id, station_id, date, datatype, value, attributes
FROM stations JOIN records USING (station_id)
WHERE {_IN_DATE_RANGE} AND (coalesce(len(datatypes), 0) = 0 OR list_contains(datatypes, datatype))"""

DAILY_SUMMARIES = f"""
WITH {RECORDS},
batches AS (
    SELECT request_id, location_id, start_date, end_date, unnest(wanted) AS datatype,
           (generate_subscripts(wanted, 1) - 1)::INT AS type_index
    FROM (SELECT *, if(len(datatypes) > 0, datatypes, ['TMAX', 'TMIN', 'PRCP', 'SNOW']) AS wanted
          FROM climate_requests)),
stations AS (SELECT DISTINCT location_id, station_id FROM station_inventory WHERE dataset_id = 'GHCND')
SELECT request_id, type_index, stations.location_id, station_id, date, datatype, value, attributes
FROM batches JOIN stations USING (location_id) JOIN records USING (station_id, datatype)
WHERE {_IN_DATE_RANGE}"""

LIST_DATASETS = """
SELECT dataset_id, count(DISTINCT station_id) AS station_count
FROM station_inventory GROUP BY dataset_id ORDER BY dataset_id LIMIT 1000"""

LIST_DATA_CATEGORIES = """
SELECT category_id, list_sort(list(DISTINCT datatype)) AS datatypes
FROM station_inventory WHERE dataset_id = 'GHCND' AND category_id IS NOT NULL
GROUP BY category_id ORDER BY category_id LIMIT 1000"""

LIST_STATIONS = """
SELECT station_id, min(station_name) AS station_name, list_sort(list(DISTINCT datatype)) AS datatypes
FROM station_inventory WHERE dataset_id = 'GHCND' AND location_id = 'FIPS:UK'
GROUP BY station_id ORDER BY station_id LIMIT 100"""

LIST_LOCATIONS = """
SELECT location_id, count(DISTINCT station_id) AS station_count
FROM station_inventory WHERE dataset_id = 'GHCND' AND location_id IS NOT NULL
GROUP BY location_id ORDER BY location_id LIMIT 1000"""
