"""Record row-level lineage for the raw and clean layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from skyledger.functions.logic import all_not_null
from skyledger.functions.text import build_composite_key
from skyledger.operators import documents
from skyledger.operators.keys import union_batches
from skyledger.operators.lineage import summarize_document_lineage, build_row_lineage
from skyledger.plans.loads import parsed_by_kind
from skyledger.schemas import (
    CITY,
    CITY_DAY,
    DAILY_LINEAGE,
    FORECASTS,
    READINGS,
    RECORDS,
    ROW_LINEAGE,
    TableSpec,
)
from skyledger.session import materialize
from skyledger.sources.inputs import Inputs
from skyledger.sources.store import Store

# Document kind -> (fetch log name, raw table spec, flatten function).
FEEDS = {
    "current": ("weather_current", READINGS, documents.flatten_current),
    "forecast": ("weather_forecast", FORECASTS, documents.flatten_forecast),
    "climate": ("climate_data", RECORDS, documents.flatten_climate),
}


def rebuild_lineage_tables(store: Store, inputs: Inputs) -> DataFrame:
    """Overwrite the lineage tables to match a rebuild from ``inputs``.

    ``ops.row_lineage`` maps each raw row to its source document, and ``ops.daily_lineage`` maps each daily row to the
    source documents of its readings. In both, a null ``payload_id`` means the source is the fetch log.
    Returns the result of ``summarize_document_lineage``.
    """
    with parsed_by_kind(inputs.payloads(), FEEDS) as parsed:
        item_dfs, lineage_dfs = [], []
        for kind, (log_name, spec, flatten) in FEEDS.items():
            flattened = flatten(parsed[kind])
            flattened = (
                flattened.withColumn("item_index", lit(0))
                if spec is READINGS
                else flattened
            )
            item_dfs.append(
                _select_lineage_columns(
                    flattened, kind, spec, "payload_id", "item_index"
                )
            )
            lineage_dfs.append(
                build_row_lineage(
                    item_dfs[-1],
                    _select_lineage_columns(inputs.table(log_name), kind, spec),
                    spec is not READINGS,
                )
            )
        store.table(ROW_LINEAGE).replace(union_batches(lineage_dfs))
        row_lineage = store.table(ROW_LINEAGE).snapshot().rows()
        daily_groups = row_lineage.filter(
            (col("kind") == "current") & all_not_null(*CITY)
        ).groupBy(*CITY_DAY, "payload_id")
        store.table(DAILY_LINEAGE).replace(
            daily_groups.agg(count("*").alias("reading_count"))
        )
        payload_dfs = (
            df.selectExpr("kind", "payload_id", "reason IS NULL AS is_valid")
            for df in parsed.values()
        )
        return materialize(
            summarize_document_lineage(
                union_batches(payload_dfs), union_batches(item_dfs), row_lineage
            )
        )


def _select_lineage_columns(
    df: DataFrame, kind: str, spec: TableSpec, *extra_columns: str
) -> DataFrame:
    record_key = build_composite_key(*map(col, spec.key)).alias("record_key")
    city_columns = CITY if spec is READINGS else ()
    return df.select(
        lit(kind).alias("kind"),
        record_key,
        expr(spec.day).alias("date"),
        *city_columns,
        "extracted_at",
        *extra_columns
    )
