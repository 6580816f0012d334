"""Input tables: fetch logs, landed payloads, catalogs and requests, each stored as a Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.operators.keys import (
    deduplicate_forecast_issues,
    deduplicate_readings,
    get_latest_slots,
    union_batches,
)
from skyledger.operators.ranges import first_per_key_in_bulk
from skyledger.schemas import READING_COLUMNS, CLIMATE_RECORD_COLUMNS, FORECAST_COLUMNS

CITY_PAYLOAD_COLUMNS = (
    "payload_id BIGINT, city STRING, landed_at TIMESTAMP_NTZ, body STRING"
)

INPUT_SCHEMAS = {
    "weather_current": READING_COLUMNS,
    "weather_forecast": FORECAST_COLUMNS,
    "climate_data": CLIMATE_RECORD_COLUMNS,
    "current_payloads": CITY_PAYLOAD_COLUMNS,
    "forecast_payloads": CITY_PAYLOAD_COLUMNS,
    "climate_payloads": "payload_id BIGINT, start_date DATE, end_date DATE, landed_at TIMESTAMP_NTZ, body STRING",
    "air_payloads": """payload_id BIGINT, id BIGINT, latitude DOUBLE, longitude DOUBLE, extracted_at TIMESTAMP_NTZ,
        source STRING, body STRING""",
    "gazetteer": "id BIGINT, city_name STRING, country_code STRING, latitude DOUBLE, longitude DOUBLE",
    "station_inventory": """station_id STRING, station_name STRING, dataset_id STRING, category_id STRING,
        datatype STRING, location_id STRING, latitude DOUBLE, longitude DOUBLE, elevation DOUBLE""",
    "city_requests": "request_id BIGINT, cities STRING, country_code STRING, max_matches INT",
    "point_requests": "request_id BIGINT, latitude DOUBLE, longitude DOUBLE, requested_at TIMESTAMP_NTZ",
    "climate_requests": """request_id BIGINT, dataset_id STRING, station_id STRING, location_id STRING,
        datatypes ARRAY<STRING>, start_date DATE, end_date DATE""",
}

PAYLOAD_KINDS = ("current", "forecast", "climate")


class Inputs:
    """Reads the tables at ``<folder>/<name>.parquet`` using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read all rows of a table without transformation."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read a table's folder as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            self.path(name)
        )

    def payloads(self, *kinds: str) -> DataFrame:
        """Union the payloads of the given kinds (all three by default), adding a ``kind`` column."""
        return union_batches(
            self.table(f"{kind}_payloads").withColumn("kind", lit(kind))
            for kind in kinds or PAYLOAD_KINDS
        )

    def payload_stream(self, *kinds: str) -> DataFrame:
        """Return the streaming equivalent of ``payloads``."""
        return union_batches(
            self.stream(f"{kind}_payloads").withColumn("kind", lit(kind))
            for kind in kinds or PAYLOAD_KINDS
        )

    def readings(self) -> DataFrame:
        """Return deduplicated readings, keeping the earliest fetch of each."""
        return deduplicate_readings(self.table("weather_current"))

    def issues(self) -> DataFrame:
        """Return deduplicated forecasts, with one row per slot and issue."""
        return deduplicate_forecast_issues(self.table("weather_forecast"))

    def slots(self) -> DataFrame:
        """Return the latest issue of each forecast slot."""
        return get_latest_slots(self.table("weather_forecast"))

    def records(self) -> DataFrame:
        """Return the latest climate record for each ``record_id``."""
        return first_per_key_in_bulk(
            self.table("climate_data"), ["record_id"], ["-extracted_at"]
        )
