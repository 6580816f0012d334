"""Schemas, keys and partitioning for every table in a store."""

from dataclasses import dataclass
from typing import Literal

Period = Literal["year", "month", "day"]

CITY = ("city_name", "country_code")
CITY_DAY = ("date", *CITY)
CITY_MONTH = (*CITY, "year", "month")
# The timestamp comes first because logs are already roughly time-ordered, which makes sorting by the key cheaper.
READING_KEY = ("dt", "id")
STATION_VALUE_KEY = ("station_id", "date", "datatype")
PAYLOAD_KEY = ("kind", "payload_id")


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and storage layout of a table.

    Attributes:
        name: Layer-qualified table name, e.g. ``raw.weather_current``.
        columns: Comma-separated names and types, as in ``CREATE TABLE``.
        key: Primary key columns; empty for a table that is only ever replaced or rewritten.
        day: SQL expression for a row's partition date. Upserts check for key conflicts only within that date, so
            rows with the same key must have the same date. ``None`` leaves the table unpartitioned.
        precedence: Sort columns that resolve key conflicts; the row that sorts first is kept. A ``-`` prefix means
            descending, and ties keep the existing row. If empty, the incoming row always replaces the existing one.
        bookkeeping: Additional metadata columns that record a row's lineage.
        period: Partition granularity. Partitions are the unit of pruning and rewriting. Within a partition,
            files are split and sorted by day.
        hour: SQL expression for the hour of day, if the key determines it. Upserts then read only the affected hours.
        filed_by_key: Whether ``day`` and ``hour`` depend only on key columns. If so, a rebuild can skip checking for
            duplicate keys across dates.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    day: str | None = None
    precedence: tuple[str, ...] = ()
    bookkeeping: str = ""
    period: Period = "day"
    hour: str = "0"
    filed_by_key: bool = False

    @property
    def own_types(self) -> dict[str, str]:
        """SQL types by column name, excluding metadata columns."""
        return _parse_column_types(self.columns)

    @property
    def column_names(self) -> list[str]:
        """Column names, excluding metadata columns."""
        return list(self.own_types)

    @property
    def types(self) -> dict[str, str]:
        """SQL types by column name, including metadata columns."""
        return self.own_types | _parse_column_types(self.bookkeeping)


def _parse_column_types(columns: str) -> dict[str, str]:
    return dict(column.split() for column in columns.split(",") if column.strip())


READING_COLUMNS = """
    id BIGINT, city_name STRING, country_code STRING, latitude DOUBLE, longitude DOUBLE, temperature DOUBLE,
    feels_like DOUBLE, temp_min DOUBLE, temp_max DOUBLE, pressure INT, humidity INT, visibility INT,
    wind_speed DOUBLE, wind_deg INT, clouds_all INT, weather_main STRING, weather_description STRING,
    dt TIMESTAMP_NTZ, timezone INT, sunrise TIMESTAMP_NTZ, sunset TIMESTAMP_NTZ, extracted_at TIMESTAMP_NTZ,
    source STRING"""

FORECAST_COLUMNS = """
    forecast_id STRING, city_name STRING, country_code STRING, latitude DOUBLE, longitude DOUBLE,
    forecast_time TIMESTAMP_NTZ, temperature DOUBLE, feels_like DOUBLE, temp_min DOUBLE, temp_max DOUBLE,
    pressure INT, humidity INT, weather_main STRING, weather_description STRING, clouds_all INT,
    wind_speed DOUBLE, wind_deg INT, visibility INT, pop DOUBLE, rain_3h DOUBLE, snow_3h DOUBLE,
    extracted_at TIMESTAMP_NTZ, source STRING"""

CLIMATE_RECORD_COLUMNS = """
    record_id STRING, station_id STRING, location_id STRING, date DATE, datatype STRING, value DOUBLE,
    attributes STRING, extracted_at TIMESTAMP_NTZ, source STRING"""

# Fetch log rows have a null payload_id. Nulls sort first, so these rows win ties against rows parsed from documents.
READINGS = TableSpec(
    "raw.weather_current",
    f"{READING_COLUMNS}, raw_json STRING",
    key=READING_KEY,
    day="to_date(dt)",
    precedence=("extracted_at", "payload_id"),
    bookkeeping="payload_id BIGINT",
    period="month",
    hour="hour(dt)",
    filed_by_key=True,
)

FORECASTS = TableSpec(
    "raw.weather_forecast",
    f"{FORECAST_COLUMNS}, raw_json STRING",
    key=("forecast_id",),
    day="to_date(forecast_time)",
    precedence=("-extracted_at", "payload_id"),
    bookkeeping="payload_id BIGINT",
)

RECORDS = TableSpec(
    "raw.climate_data",
    f"{CLIMATE_RECORD_COLUMNS}, raw_json STRING",
    key=("record_id",),
    day="date",
    precedence=("-extracted_at", "payload_id"),
    bookkeeping="payload_id BIGINT",
    period="month",
)

DAILY = TableSpec(
    "clean.weather_daily",
    """date DATE, city_name STRING, country_code STRING, latitude DOUBLE, longitude DOUBLE, avg_temperature DOUBLE,
    min_temperature DOUBLE, max_temperature DOUBLE, avg_humidity INT, avg_pressure INT, total_precipitation DOUBLE,
    avg_wind_speed DOUBLE, weather_condition STRING, data_quality_score DOUBLE, record_count INT,
    created_at TIMESTAMP_NTZ""",
    key=CITY_DAY,
    day="date",
    period="month",
)

TRENDS = TableSpec(
    "analytics.temperature_trends",
    """city_name STRING, country_code STRING, year INT, month INT, avg_temperature DOUBLE, min_temperature DOUBLE,
    max_temperature DOUBLE, temperature_variance DOUBLE, days_above_avg INT, days_below_avg INT,
    created_at TIMESTAMP_NTZ""",
    key=CITY_MONTH,
    day="make_date(year, month, 1)",
    period="year",
)

PATTERNS = TableSpec(
    "analytics.weather_patterns",
    """city_name STRING, country_code STRING, month INT, weather_condition STRING, frequency INT,
    avg_temperature DOUBLE, avg_precipitation DOUBLE, created_at TIMESTAMP_NTZ""",
)

# The remaining tables are created on first write.

TREND_BACKFILL = TableSpec(
    "analytics.monthly_trends",
    """city_name STRING, country_code STRING, year INT, month INT, day_count INT, baseline DOUBLE,
    avg_temperature DOUBLE, min_temperature DOUBLE, max_temperature DOUBLE, temperature_variance DOUBLE,
    days_above_avg INT, days_below_avg INT""",
    key=CITY_MONTH,
    day=TRENDS.day,
    period="year",
)

EXPIRED_DAILY = TableSpec(
    "expired.weather_daily", DAILY.columns, key=DAILY.key, day=DAILY.day, period="month"
)

QUARANTINE = TableSpec(
    "ops.quarantine",
    "kind STRING, payload_id BIGINT, landed_at TIMESTAMP_NTZ, reason STRING, body STRING",
    key=PAYLOAD_KEY,
    day="to_date(landed_at)",
)

PROCESSED_PAYLOADS = TableSpec(
    "ops.processed_payloads",
    "kind STRING, payload_id BIGINT, landed_at TIMESTAMP_NTZ",
    key=PAYLOAD_KEY,
    day="to_date(landed_at)",
)

# Station documents already processed by the daily run, which handles one location at a time.
SUMMARIZED_PAYLOADS = TableSpec(
    "ops.summarized_payloads",
    f"location_id STRING, {PROCESSED_PAYLOADS.columns}",
    key=("location_id", *PAYLOAD_KEY),
    day=PROCESSED_PAYLOADS.day,
)

FAILED_READINGS = TableSpec(
    "ops.failed_readings",
    f"{READING_COLUMNS}, copies BIGINT, rules ARRAY<STRING>",
    day=READINGS.day,
    period="month",
)

REJECTED_READINGS = TableSpec(
    "ops.rejected_readings",
    f"{READING_COLUMNS}, reason STRING",
    key=READING_KEY,
    day=READINGS.day,
    period="month",
)

DAY_VERDICTS = TableSpec(
    "ops.day_verdicts",
    """date DATE, city_name STRING, country_code STRING, reading_count BIGINT, missing_count BIGINT, range_count BIGINT,
    time_count BIGINT, spike_count BIGINT, data_quality_score DOUBLE, is_published BOOLEAN""",
    key=CITY_DAY,
    day="date",
    period="year",
)

ROW_LINEAGE = TableSpec(
    "ops.row_lineage",
    """kind STRING, record_key STRING, date DATE, city_name STRING, country_code STRING, extracted_at TIMESTAMP_NTZ,
    payload_id BIGINT, item_index INT, was_logged BOOLEAN""",
    key=("kind", "record_key"),
    day="date",
    period="year",
)

DAILY_LINEAGE = TableSpec(
    "ops.daily_lineage",
    "date DATE, city_name STRING, country_code STRING, payload_id BIGINT, reading_count BIGINT",
    day="date",
    period="year",
)

COMPLETED_SERIES = TableSpec(
    "analytics.completed_station_series",
    "station_id STRING, datatype STRING, date DATE, value DOUBLE, is_estimated BOOLEAN, neighbour_count INT",
    key=STATION_VALUE_KEY,
    day="date",
    period="year",
)

NEWEST_READINGS = TableSpec(
    "live.newest_readings",
    """city_name STRING, country_code STRING, temperature DOUBLE, feels_like DOUBLE, humidity INT, pressure INT,
    wind_speed DOUBLE, weather_main STRING, weather_description STRING, dt TIMESTAMP_NTZ, last_updated TIMESTAMP_NTZ,
    id BIGINT, extracted_at TIMESTAMP_NTZ""",
)

UNMATCHED_COLUMNS = "request_id BIGINT, city_name STRING, country_code STRING"
CITIES_WITHOUT_READING = TableSpec("ops.cities_without_reading", UNMATCHED_COLUMNS)
CITIES_WITHOUT_FORECAST = TableSpec("ops.cities_without_forecast", UNMATCHED_COLUMNS)

# A city's row has no stable partition date, so cities are hashed into 16 buckets encoded as synthetic dates.
LATEST_CONDITIONS = TableSpec(
    "live.latest_conditions",
    """city_name STRING, country_code STRING, id BIGINT, dt TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE,
    temperature DOUBLE, humidity INT, wind_speed DOUBLE, weather_main STRING""",
    key=CITY,
    day="date_from_unix_date(pmod(hash(city_name, country_code), 16))",
)

# Partitioned by end date, so the episodes that a new reading can extend are in the latest partitions.
ALERTS = TableSpec(
    "live.weather_alerts",
    "id BIGINT, alert_type STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, reading_count BIGINT",
    day="to_date(ended_at)",
    period="month",
)

ADVANCE_FORECASTS = TableSpec(
    "live.advance_forecasts",
    """forecast_id STRING, city_name STRING, country_code STRING, forecast_time TIMESTAMP_NTZ, temperature DOUBLE,
    extracted_at TIMESTAMP_NTZ""",
    key=FORECASTS.key,
    day=FORECASTS.day,
    precedence=("-extracted_at",),
)

VERIFICATION = TableSpec(
    "live.forecast_verification",
    """forecast_id STRING, city_name STRING, country_code STRING, forecast_time TIMESTAMP_NTZ,
    forecast_temperature DOUBLE, reading_count BIGINT, observed_temperature DOUBLE, error DOUBLE""",
    key=FORECASTS.key,
    day=FORECASTS.day,
)

FETCH_HEALTH = TableSpec(
    "live.fetch_health",
    "hour TIMESTAMP_NTZ, source STRING, row_count BIGINT, late_rows BIGINT, faulty_rows BIGINT, max_lag DOUBLE",
    key=("hour", "source"),
    day="to_date(hour)",
    bookkeeping="batch_id BIGINT",
    period="month",
)

AUXILIARY_TABLES = (
    TREND_BACKFILL,
    EXPIRED_DAILY,
    QUARANTINE,
    PROCESSED_PAYLOADS,
    SUMMARIZED_PAYLOADS,
    FAILED_READINGS,
    REJECTED_READINGS,
    DAY_VERDICTS,
    ROW_LINEAGE,
    DAILY_LINEAGE,
    COMPLETED_SERIES,
    NEWEST_READINGS,
    CITIES_WITHOUT_READING,
    CITIES_WITHOUT_FORECAST,
    LATEST_CONDITIONS,
    ALERTS,
    ADVANCE_FORECASTS,
    VERIFICATION,
    FETCH_HEALTH,
)
