"""Restore the forecast table from a directory containing one document per file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, size, when

from skyledger.operators.documents import parse
from skyledger.plans.loads import upsert_forecasts
from skyledger.session import cached, materialize
from skyledger.sources.archive import read_document_files
from skyledger.sources.store import Store


def restore_forecasts(
    store: Store, source_dir: str, pattern: str = "forecast_*.json"
) -> DataFrame:
    """Upsert the slots of all valid files into ``raw.weather_forecast``, the newest issue winning.

    Returns one row per file: whether it is valid and, if so, its city, issue time and number of slots. The number
    that ends a file's name serves as its ``payload_id``. A missing folder restores nothing.
    """
    payload_id = regexp_extract("file_name", r"(-?\d+)\.\w+$", 1).try_cast("long")
    files = read_document_files(store.spark, source_dir, pattern).withColumn(
        "payload_id", payload_id
    )
    with cached(parse(files, "forecast")) as parsed:
        upsert_forecasts(store, parsed)
        is_valid = col("reason").isNull()
        summary_fields = {
            name: col("fields")[name]
            for name in ("city_id", "city_name", "extracted_at")
        }
        summary_fields["slot_count"] = size("items")
        summary_columns = [
            when(is_valid, value).alias(name) for name, value in summary_fields.items()
        ]
        return materialize(
            parsed.select("file_name", is_valid.alias("is_valid"), *summary_columns)
        )
