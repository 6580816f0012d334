"""Summary reports computed from the data persisted in a store."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from skyledger.functions.time import year_and_month
from skyledger.operators.keys import union_batches
from skyledger.plans.serving import Dashboard
from skyledger.schemas import EXPIRED_DAILY
from skyledger.sources.catalog import DATE_COLUMN_COMMENT, layer_session
from skyledger.sources.store import Store
from skyledger.sources.table import Table


def get_table_shapes(store: Store) -> DataFrame:
    """Return column and row counts per layer table, excluding metadata columns. Both are zero for a missing table."""
    shapes = union_batches(
        _summarize_table(
            table,
            table.spec.name,
            {"column_count": lit(len(table.snapshot().declared_columns))},
        )
        for table in store.layer_tables()
    )
    return shapes.select("table_name", "column_count", "row_count")


def get_table_coverage(store: Store) -> DataFrame:
    """Return the row count and the number of distinct city names or stations for each layer table."""

    def count_distinct_locations(table: Table) -> Column:
        return count_distinct("station_id" if table is store.records else "city_name")

    return union_batches(
        _summarize_table(
            table, table.spec.name, {"place_count": count_distinct_locations(table)}
        )
        for table in store.layer_tables()
    )


def compute_climate_run_totals(store: Store) -> DataFrame:
    """Compute control totals for the three tables that the daily run writes."""
    sum_columns = (
        (store.records, "value"),
        (store.trends, "avg_temperature"),
        (store.patterns, "avg_temperature"),
    )
    return union_batches(
        _summarize_table(
            table, table.spec.name.partition(".")[2], {"value_sum": F.sum(column)}
        )
        for table, column in sum_columns
    )


def summarize_retention_by_month(store: Store) -> DataFrame:
    """Count the daily rows retained in the clean layer and those archived after expiry, by month."""
    retained = store.daily.read().select("date", lit(True).alias("is_kept"))
    archived = (
        store.table(EXPIRED_DAILY).read().select("date", lit(False).alias("is_kept"))
    )
    by_month = retained.union(archived).groupBy(*year_and_month())
    return by_month.agg(
        count_if("is_kept").alias("kept_rows"),
        count_if(~col("is_kept")).alias("archived_rows"),
    )


def compute_dashboard_totals(dashboard: Dashboard) -> DataFrame:
    """Compute the row count and mean temperature per main dataset and city, plus the row count per layer."""
    temperature_columns = {
        "latest_observations": "temperature",
        "upcoming_forecast": "temperature",
    }
    temperature_columns |= dict.fromkeys(
        ["daily_history", "trend_history", "pattern_listing"], "avg_temperature"
    )
    dataset_totals = [
        dashboard.dataset(name)
        .groupBy(lit(name).alias("dataset"), col("city_name").alias("label"))
        .agg(count("*").alias("row_count"), avg(column).alias("avg_temperature"))
        for name, column in temperature_columns.items()
    ]
    layer_totals = dashboard.layer_status().select(
        lit("layer_status"), "layer", "record_count"
    )
    layer_totals = layer_totals.toDF("dataset", "label", "row_count")
    return union_batches([*dataset_totals, layer_totals])


def describe_layer(store: Store, layer: str) -> DataFrame:
    """List the catalog columns of each table in a layer, with row and null counts.

    Excludes ``raw_json`` and columns used only for storage layout. Raises ``ValueError`` for an unknown layer.
    """
    if layer not in {
        table.spec.name.partition(".")[0] for table in store.layer_tables()
    }:
        raise ValueError(f"There is no layer {layer!r}.")
    profiles = []
    with layer_session(store) as run_sql:
        for entry in (
            run_sql(f"SHOW TABLES IN {layer}").filter("NOT isTemporary").collect()
        ):
            table_name = f"{layer}.{entry.tableName}"
            catalog_columns = run_sql(f"DESCRIBE {table_name}").collect()
            data_columns = (
                column
                for column in catalog_columns
                if column.col_name != "raw_json"
                and column.comment != DATE_COLUMN_COMMENT
            )
            column_types = {
                column.col_name: column.data_type for column in data_columns
            }
            profiles.append(
                _profile_columns(
                    run_sql(f"SELECT * FROM {table_name}"), table_name, column_types
                )
            )
    return union_batches(profiles)


def _profile_columns(
    df: DataFrame, table_name: str, column_types: Mapping[str, str]
) -> DataFrame:
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
        )
        for position, (column, data_type) in enumerate(column_types.items(), 1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _summarize_table(
    table: Table, table_name: str, metrics: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = [metric.alias(column) for column, metric in metrics.items()]
    return table.read().agg(
        lit(table_name).alias("table_name"), count("*").alias("row_count"), *agg_exprs
    )
