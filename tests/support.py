"""Test helpers for comparing results, inspecting query plans and injecting failures."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import joins
from skyledger.schemas import TableSpec
from skyledger.sources.folders import Folder
from skyledger.sources.inputs import INPUT_SCHEMAS
from skyledger.sources.table import Table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_write_to(spec: TableSpec) -> Iterator[None]:
    """Crash any job just before it commits a write to this table, after the data files are written."""
    create_text = Folder.create_text

    def crash_or_create(folder: Folder, name: str, text: str) -> None:
        if f"/{spec.name.replace('.', '/')}/" in folder.path:
            raise SimulatedCrash(spec.name)
        create_text(folder, name, text)

    with patch.object(Folder, "create_text", crash_or_create):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when the executor holding them is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def force_skew_joins() -> AbstractContextManager:
    """Disable broadcasting in ``joins`` and lower the salting threshold so that a few rows make a hot key."""
    return patch.multiple(
        joins, MAX_BROADCAST_BYTES=-1, MAX_BROADCAST_KEYS=-1, MIN_ROWS_PER_SALT=1
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that columns and rows match the query and return the row count. ``raw_json`` is normalised first."""
    columns, expected = run_sql(sql, data_dir)
    assert result_df.columns == columns

    def normalise_rows(rows: Iterable[tuple]) -> list[tuple]:
        return [
            tuple(
                (
                    json.dumps(json.loads(value), sort_keys=True)
                    if name == "raw_json"
                    else value
                )
                for name, value in zip(columns, row)
            )
            for row in rows
        ]

    assert_same_rows(normalise_rows(result_df.collect()), normalise_rows(expected))
    return len(expected)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance of 1e-8 for doubles."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def to_tuples(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Convert rows to plain tuples, preserving order. For a DataFrame, optionally select ``columns`` first."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return [tuple(row) for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_sorts_and_shuffles(df: DataFrame) -> list[str]:
    """Return the ``Sort`` and ``Exchange`` nodes of the physical plan, ordered from the scans upwards."""
    return re.findall(r"- (Sort|Exchange) ", get_physical_plan(df))[::-1]


@contextmanager
def sorts_and_shuffles_of_writes() -> Iterator[dict[str, list[list[str]]]]:
    """Record ``get_sorts_and_shuffles`` for each write inside the block, keyed by table name."""
    writes, save = defaultdict(list), Table._save

    def record_and_save(table: Table, df: DataFrame) -> list[str]:
        writes[table.spec.name].append(get_sorts_and_shuffles(df))
        return save(table, df)

    with patch.object(Table, "_save", record_and_save):
        yield writes


def count_files_read(df: DataFrame) -> int:
    """Execute the plan and count the files read by its scans. The plan must not use adaptive execution."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    file_metrics = (
        leaves.apply(i).metrics().get("numFiles") for i in range(leaves.size())
    )
    return sum(metric.get().value() for metric in file_metrics if metric.isDefined())


@contextmanager
def checking_stored_plans(spark: SparkSession) -> Iterator[None]:
    """Apply ``assert_scalable_plan`` to every DataFrame checkpointed or written inside the block."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def check_plan(df: DataFrame) -> DataFrame:
        assert_scalable_plan(df)
        return df

    with patch.multiple(
        df_class,
        checkpoint=lambda df: checkpoint(check_plan(df)),
        write=property(lambda df: write(check_plan(df))),
    ):
        yield


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross join, Python UDF or unpartitioned window."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan
    ), plan
    assert not re.search(
        r"Window .*\n(.*(Sort|QueryStage).*\n)*.*Exchange SinglePartition", plan
    ), plan


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder otherwise distinct rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        round(value + 1e-7, 5) for value in row if isinstance(value, float)
    ]
