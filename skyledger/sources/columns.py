"""Build schemas and empty tables from a mapping of column names to SQL types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def to_ddl_schema(types: Mapping[str, str]) -> str:
    """Format the columns as a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


def empty_table_sql(types: Mapping[str, str]) -> str:
    """Return SQL for an empty relation that Catalyst can optimize out of joins and unions."""
    return f"SELECT {', '.join(f'CAST(NULL AS {sql_type}) AS {name}' for name, sql_type in types.items())} LIMIT 0"


def empty_dataframe(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given column types, using ``empty_table_sql``."""
    return spark.sql(empty_table_sql(types))
