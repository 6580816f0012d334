"""Builders for test rows and documents. All locations, stations and values are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.time import EPOCH
from skyledger.sources.inputs import INPUT_SCHEMAS

NOON = datetime(2025, 3, 12, 12)
PAYLOAD_SCHEMA = "kind STRING, payload_id BIGINT, city STRING, start_date DATE, end_date DATE, landed_at TIMESTAMP_NTZ, body STRING"


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def hours(count: float) -> timedelta:
    """Return a timedelta of ``count`` hours."""
    return timedelta(hours=count)


def to_epoch_seconds(timestamp: datetime) -> int:
    """Convert a UTC timestamp to epoch seconds."""
    return int((timestamp - EPOCH).total_seconds())


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def write_inputs(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``directory`` as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, tables.get(table_name, [])),
            directory / f"{table_name}.parquet",
        )
    return str(directory)


def write_stream_file(
    source_dir: Path, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Write rows to a new Parquet file in the streaming source directory for ``table_name``."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
    )


def reading(dt: datetime = NOON, **changes: object) -> dict:
    """Build a valid reading, extracted one second after it was observed."""
    site = {
        "id": 1,
        "city_name": "Aldby",
        "country_code": "XA",
        "latitude": 50.0,
        "longitude": 0.0,
    }
    measurements = {
        "temperature": 10.0,
        "feels_like": 9.0,
        "temp_min": 8.0,
        "temp_max": 12.0,
        "pressure": 1010,
    }
    measurements |= {
        "humidity": 70,
        "wind_speed": 4.0,
        "weather_main": "Clouds",
        "weather_description": "few clouds",
    }
    return {
        **site,
        **measurements,
        "dt": dt,
        "extracted_at": dt + timedelta(seconds=1),
        "source": "test",
        **changes,
    }


def slot(forecast_time: datetime = NOON, site: int = 1, **changes: object) -> dict:
    """Build a forecast slot with a 24-hour lead time."""
    key = {
        "forecast_id": f"{site}_{to_epoch_seconds(forecast_time)}",
        "forecast_time": forecast_time,
    }
    values = {
        "city_name": "Aldby",
        "country_code": "XA",
        "temperature": 11.0,
        "weather_main": "Clouds",
        "pop": 0.2,
    }
    return {
        **key,
        **values,
        "extracted_at": forecast_time - hours(24),
        "source": "test",
        **changes,
    }


def station_record(
    day: date,
    datatype: str,
    value: float | None,
    station: str = "S1",
    **changes: object,
) -> dict:
    """Build a daily station record."""
    key = {
        "record_id": f"{station}_{day}T00:00:00_{datatype}",
        "station_id": station,
        "date": day,
    }
    return {
        **key,
        "datatype": datatype,
        "value": value,
        "extracted_at": NOON,
        "source": "test",
        **changes,
    }


def weather_measurements(temp: object = 10.5, **changes: object) -> dict:
    """Build the fields shared by current-conditions documents and forecast items."""
    return {
        "main": {
            "temp": temp,
            "feels_like": 9.0,
            "temp_min": 8,
            "temp_max": 12.0,
            "pressure": 1010,
            "humidity": 70,
        },
        "weather": [{"main": "Clouds", "description": "few clouds"}],
        "clouds": {"all": 20},
        "wind": {"speed": 4.0, "deg": 180},
        "visibility": 9000,
        "dt": to_epoch_seconds(NOON),
        **changes,
    }


def current_document(**changes: object) -> dict:
    """Build a valid current-conditions document."""
    site = {
        "id": 1,
        "name": "Aldby",
        "coord": {"lat": 50.0, "lon": 0.0},
        "timezone": 3600,
    }
    sys_fields = {"country": "XA", "sunrise": 0, "sunset": 3600}
    return weather_measurements(
        **{
            **site,
            "sys": sys_fields,
            "extracted_at": "2025-03-12T12:00:05.120000",
            "source": "test",
            **changes,
        }
    )


def forecast_document(*items: object, **changes: object) -> dict:
    """Build a forecast document from items created by ``weather_measurements``."""
    city = {
        "id": 1,
        "name": "Aldby",
        "country": "XA",
        "coord": {"lat": 50.0, "lon": 0.0},
    }
    return {
        "city": city,
        "list": list(items),
        "extracted_at": "2025-03-12T09:00:00",
        "source": "test",
        **changes,
    }


def climate_item(
    day: str = "2025-03-01", value: object = 5.0, **changes: object
) -> dict:
    """Build a valid item for a climate document."""
    return {
        "station": "S1",
        "date": f"{day}T00:00:00",
        "datatype": "TMAX",
        "value": value,
        **changes,
    }


def climate_document(*items: object, **changes: object) -> dict:
    """Build a climate document from the given items."""
    return {
        "data": list(items),
        "extracted_at": "2025-03-13T02:00:00",
        "source": "test",
        **changes,
    }


def payload_rows(
    kind: str, *documents: object, first_id: int = 1, landed_at: datetime = NOON
) -> list[dict]:
    """Build payload rows with sequential IDs. Strings and ``None`` are raw bodies; other values are JSON-encoded."""
    request = {
        "kind": kind,
        "city": "Aldby",
        "start_date": date(2025, 2, 10),
        "end_date": date(2025, 3, 12),
    }
    bodies = [
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in documents
    ]
    return [
        {**request, "payload_id": payload_id, "landed_at": landed_at, "body": body}
        for payload_id, body in enumerate(bodies, first_id)
    ]


def payloads(
    spark: SparkSession, kind: str, *documents: object, **options: object
) -> DataFrame:
    """Return the output of ``payload_rows`` as a DataFrame."""
    return make_df(spark, PAYLOAD_SCHEMA, payload_rows(kind, *documents, **options))


def _to_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
