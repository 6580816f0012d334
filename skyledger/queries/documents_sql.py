"""DuckDB reference SQL for the queries in ``documents``."""

from skyledger.queries.common_sql import READINGS, SLOTS


def json_text(path: str, json_col: str = "doc") -> str:
    """Return SQL that extracts the JSON string at ``path``, or null if it is not a string."""
    return f"CASE WHEN json_type({json_col}, '$.{path}') = 'VARCHAR' THEN json_extract_string({json_col}, '$.{path}') END"


def json_number(path: str, json_col: str = "doc", sql_type: str = "DOUBLE") -> str:
    """Return SQL that extracts the JSON number at ``path``, or null if it is not a number."""
    return f"""CASE WHEN json_type({json_col}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(json_extract_string({json_col}, '$.{path}') AS {sql_type}) END"""


def json_whole(path: str, json_col: str = "doc", sql_type: str = "INT") -> str:
    """Return SQL that extracts the integer at ``path``, or null if it is not an integer that fits ``sql_type``."""
    return f"CASE WHEN {json_number(path, json_col)} % 1 = 0 THEN {json_number(path, json_col, sql_type)} END"


def json_epoch_time(path: str, json_col: str = "doc") -> str:
    """Return SQL that converts the epoch seconds at ``path`` to a timestamp, or null if missing or invalid."""
    return f"make_timestamp({json_whole(path, json_col, 'BIGINT')} * 1000000)"


def json_iso_time(path: str, json_col: str = "doc") -> str:
    """Return SQL that parses the ISO timestamp at ``path``, or null if missing or invalid."""
    return f"""CASE WHEN regexp_full_match({json_text(path, json_col)}, '[0-9-]{{10}}[T ][0-9:.]+')
        THEN try_cast({json_text(path, json_col)} AS TIMESTAMP) END"""


def json_objects(table: str) -> str:
    """Build a subquery for the payloads in ``table`` whose body is a JSON object, parsed into a ``doc`` column."""
    return f"""(SELECT * FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM {table})
        WHERE json_type(doc) = 'OBJECT')"""


def json_items(table: str, key: str) -> str:
    """Build a subquery that explodes the ``key`` array in each ``doc`` of ``table`` to ``item`` and ``item_index``."""
    return f"""(SELECT * EXCLUDE (doc, items), unnest(items) AS item,
                       (generate_subscripts(items, 1) - 1)::INT AS item_index
        FROM (SELECT *, json_extract(doc, '$.{key}[*]') AS items FROM {table}))"""


def _measurement_columns(json_col: str) -> str:
    return f"""
        {json_number("main.temp", json_col)} AS temperature, {json_number("main.feels_like", json_col)} AS feels_like,
        {json_number("main.temp_min", json_col)} AS temp_min, {json_number("main.temp_max", json_col)} AS temp_max,
        {json_whole("main.pressure", json_col)} AS pressure, {json_whole("main.humidity", json_col)} AS humidity,
        {json_whole("visibility", json_col)} AS visibility, {json_number("wind.speed", json_col)} AS wind_speed,
        {json_whole("wind.deg", json_col)} AS wind_deg, {json_whole("clouds.all", json_col)} AS clouds_all,
        {json_text("weather[0].main", json_col)} AS weather_main,
        {json_text("weather[0].description", json_col)} AS weather_description"""


def _all_not_null(columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns.split())


_HAS_MEASURES = _all_not_null(
    "temperature feels_like temp_min temp_max pressure humidity wind_speed clouds_all weather_main weather_description"
)
_PROVENANCE = (
    f"{json_iso_time('extracted_at')} AS extracted_at, {json_text('source')} AS source"
)

LANDED_READINGS = f"""landed_readings AS (
    SELECT * FROM (
        SELECT payload_id, {json_whole("id", sql_type="BIGINT")} AS id, {json_text("name")} AS city_name,
               {json_text("sys.country")} AS country_code, {json_number("coord.lat")} AS latitude,
               {json_number("coord.lon")} AS longitude, {_measurement_columns("doc")}, {json_epoch_time("dt")} AS dt,
               {json_whole("timezone")} AS timezone, {json_epoch_time("sys.sunrise")} AS sunrise,
               {json_epoch_time("sys.sunset")} AS sunset, {_PROVENANCE}, body AS raw_json, landed_at
        FROM {json_objects("current_payloads")})
    WHERE {_HAS_MEASURES}
      AND {_all_not_null("id city_name country_code latitude longitude dt timezone sunrise sunset extracted_at source")})"""

LANDED_SLOTS = f"""forecast_headers AS (
    SELECT payload_id, doc, {json_whole("city.id", sql_type="BIGINT")} AS city_id,
           {json_text("city.name")} AS city_name, {json_text("city.country")} AS country_code,
           {json_number("city.coord.lat")} AS latitude, {json_number("city.coord.lon")} AS longitude, {_PROVENANCE}
    FROM {json_objects("forecast_payloads")} WHERE json_type(doc, '$.list') = 'ARRAY'),
forecast_items AS (
    SELECT *, {json_epoch_time("dt", "item")} AS forecast_time, {_measurement_columns("item")},
           coalesce({json_number("pop", "item")}, 0) AS pop, coalesce({json_number("rain.3h", "item")}, 0) AS rain_3h,
           coalesce({json_number("snow.3h", "item")}, 0) AS snow_3h
    FROM {json_items("forecast_headers", "list")}),
valid_forecasts AS (
    SELECT * FROM forecast_headers
    WHERE {_all_not_null("city_id city_name country_code latitude longitude extracted_at source")}
      AND payload_id NOT IN (
          SELECT payload_id FROM forecast_items WHERE NOT (forecast_time IS NOT NULL AND {_HAS_MEASURES}))),
landed_slots AS (
    SELECT payload_id, item_index, city_id || '_' || epoch(forecast_time)::BIGINT AS forecast_id, city_name,
           country_code, latitude, longitude, forecast_time, temperature, feels_like, temp_min, temp_max, pressure,
           humidity, weather_main, weather_description, clouds_all, wind_speed, wind_deg, visibility, pop, rain_3h,
           snow_3h, extracted_at, source, item::VARCHAR AS raw_json
    FROM forecast_items SEMI JOIN valid_forecasts USING (payload_id))"""

LANDED_RECORDS = f"""climate_headers AS (
    SELECT payload_id, doc, {_PROVENANCE},
           coalesce({json_text("query_params.locationid")}, {json_text("location_id")}) AS location_id
    FROM {json_objects("climate_payloads")} WHERE json_type(doc, '$.data') = 'ARRAY'),
climate_items AS (
    SELECT *, {json_text("station", "item")} AS station_id, {json_text("date", "item")} AS date_text,
           ({json_iso_time("date", "item")})::DATE AS date, {json_text("datatype", "item")} AS datatype,
           {json_number("value", "item")} AS value, coalesce({json_text("attributes", "item")}, '') AS attributes
    FROM {json_items("climate_headers", "data")}),
valid_climate AS (
    SELECT payload_id FROM climate_headers
    WHERE {_all_not_null("extracted_at source")} AND payload_id NOT IN (
        SELECT payload_id FROM climate_items WHERE NOT ({_all_not_null("station_id date datatype value")}))),
landed_records AS (
    SELECT payload_id, item_index, station_id || '_' || date_text || '_' || datatype AS record_id, station_id,
           location_id, date, datatype, value, attributes, extracted_at, source, item::VARCHAR AS raw_json
    FROM climate_items SEMI JOIN valid_climate USING (payload_id))"""

ALL_PAYLOADS = """all_payloads AS (
    SELECT 'current' AS kind, * FROM current_payloads
    UNION ALL BY NAME SELECT 'forecast' AS kind, * FROM forecast_payloads
    UNION ALL BY NAME SELECT 'climate' AS kind, * FROM climate_payloads)"""

FLATTEN_CURRENT = (
    f"WITH {LANDED_READINGS} SELECT * EXCLUDE (landed_at) FROM landed_readings"
)

FLATTEN_FORECAST = f"WITH {LANDED_SLOTS} SELECT * FROM landed_slots"

FLATTEN_CLIMATE = f"WITH {LANDED_RECORDS} SELECT * FROM landed_records"

UNION_BATCHES = f"""
WITH {LANDED_READINGS}
SELECT * EXCLUDE (raw_json, landed_at) FROM (FROM weather_current UNION ALL BY NAME FROM landed_readings)"""

# Quarantined payloads, excluding the rejection reasons because their wording is implementation-specific.
INVALID_PAYLOADS = f"""
WITH {ALL_PAYLOADS}, {LANDED_READINGS}, {LANDED_SLOTS}, {LANDED_RECORDS},
valid AS (
    SELECT 'current' AS kind, payload_id FROM landed_readings
    UNION ALL SELECT 'forecast', payload_id FROM valid_forecasts
    UNION ALL SELECT 'climate', payload_id FROM valid_climate)
SELECT kind, payload_id, landed_at, body FROM all_payloads ANTI JOIN valid USING (kind, payload_id)"""

# Provenance fields, excluding the updated bodies because their JSON formatting is implementation-specific.
PROVENANCE_STAMPS = f"""
WITH {ALL_PAYLOADS}
SELECT kind, payload_id, coalesce(doc ->> 'extracted_at', strftime(landed_at, '%Y-%m-%dT%H:%M:%S.%f')) AS extracted_at,
       coalesce(doc ->> 'source', if(kind = 'climate', 'noaa_cdo', 'openweathermap')) AS source,
       (doc ->> 'extracted_at') IS NULL OR (doc ->> 'source') IS NULL AS stamped
FROM {json_objects("all_payloads")}"""

ARCHIVE_PAYLOADS = f"""
WITH {ALL_PAYLOADS}
SELECT kind, payload_id, landed_at::DATE AS archive_date,
       CASE kind WHEN 'climate' THEN 'noaa_climate_' || start_date || '_' || end_date
                 WHEN 'current' THEN 'current_weather_' || city || strftime(landed_at, '_%Y%m%d_%H%M%S')
                 ELSE 'forecast_' || city || strftime(landed_at, '_%Y%m%d_%H%M%S') END || '.json' AS file_name,
       body
FROM all_payloads"""

REPLAY_ARCHIVE = f"""
WITH {LANDED_SLOTS}
SELECT 'forecast_' || payload_id || '.json' AS file_name, city_id IS NOT NULL AS is_valid, city_id, city_name,
       extracted_at, json_array_length(doc, '$.list')::INT AS slot_count
FROM forecast_payloads LEFT JOIN valid_forecasts USING (payload_id) WHERE body <> ''"""

LOAD_CURRENT_WEATHER = f"""
WITH {READINGS}, {LANDED_READINGS}
SELECT * EXCLUDE (raw_json, landed_at) FROM (FROM readings UNION ALL BY NAME FROM landed_readings)
QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY payload_id IS NOT NULL, extracted_at, payload_id) = 1"""

LOAD_FORECASTS = f"""
WITH {SLOTS}, {LANDED_SLOTS}
SELECT * EXCLUDE (item_index, raw_json) FROM (FROM slots UNION ALL BY NAME FROM landed_slots)
QUALIFY row_number() OVER (
    PARTITION BY forecast_id ORDER BY extracted_at DESC, payload_id NULLS FIRST, item_index) = 1"""

LOAD_CLIMATE_RECORDS = f"""
WITH {LANDED_RECORDS}
SELECT * EXCLUDE (item_index, raw_json) FROM (FROM climate_data UNION ALL BY NAME FROM landed_records)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC, payload_id NULLS FIRST, item_index) = 1"""

APPEND_WITH_KEY_CHECK = f"""
WITH {LANDED_RECORDS},
listed AS (
    SELECT payload_id, count(*) AS times, record_id IN (SELECT record_id FROM climate_data) AS is_stored,
           payload_id > min(payload_id) OVER (PARTITION BY record_id) AS is_listed_earlier
    FROM landed_records GROUP BY payload_id, record_id),
counts AS (
    SELECT payload_id, coalesce(sum(times), 0)::BIGINT AS item_count,
           count(*) FILTER (WHERE times > 1) AS repeated_keys, count(*) FILTER (WHERE is_stored) AS stored_keys,
           count(*) FILTER (WHERE is_listed_earlier) AS earlier_keys
    FROM valid_climate LEFT JOIN listed USING (payload_id) GROUP BY payload_id)
SELECT *, repeated_keys + stored_keys + earlier_keys = 0 AS accepted, if(accepted, item_count, 0) AS rows_written
FROM counts"""

DOCUMENT_LINEAGE = f"""
WITH {ALL_PAYLOADS}, {LANDED_READINGS}, {LANDED_SLOTS}, {LANDED_RECORDS},
claims AS (
    SELECT 'current' AS kind, id || ' ' || dt AS key, payload_id,
           row_number() OVER (PARTITION BY id, dt ORDER BY payload_id IS NOT NULL, extracted_at, payload_id) AS place
    FROM (FROM weather_current UNION ALL BY NAME FROM landed_readings)
    UNION ALL
    SELECT 'forecast', forecast_id, payload_id,
           row_number() OVER (PARTITION BY forecast_id ORDER BY extracted_at DESC, payload_id NULLS FIRST, item_index)
    FROM (FROM weather_forecast UNION ALL BY NAME FROM landed_slots)
    UNION ALL
    SELECT 'climate', record_id, payload_id,
           row_number() OVER (PARTITION BY record_id ORDER BY extracted_at DESC, payload_id NULLS FIRST, item_index)
    FROM (FROM climate_data UNION ALL BY NAME FROM landed_records)),
outcomes AS (
    SELECT kind, key, max(payload_id) FILTER (WHERE place = 1) AS winner, bool_or(payload_id IS NULL) AS was_logged
    FROM claims GROUP BY ALL),
invalid AS (SELECT kind, payload_id, true AS is_invalid FROM ({INVALID_PAYLOADS}))
SELECT kind, payload_id, is_invalid IS NULL AS is_valid,
       count(*) FILTER (WHERE place = 1 AND NOT was_logged) AS added_rows,
       count(*) FILTER (WHERE place = 1 AND was_logged) AS replaced_rows,
       count(*) FILTER (WHERE place > 1) AS dropped_rows,
       coalesce(list_sort(list(DISTINCT winner) FILTER (WHERE winner <> payload_id)), []) AS lost_to
FROM all_payloads LEFT JOIN invalid USING (kind, payload_id) LEFT JOIN claims USING (kind, payload_id)
LEFT JOIN outcomes USING (kind, key) GROUP BY 1, 2, 3"""
