"""SQL access to a store, whose tables are addressed by layer and name, like ``clean.weather_daily``."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import FORECASTS, READINGS
from skyledger.session import new_scratch_path
from skyledger.sources.columns import empty_table_sql
from skyledger.sources.snapshot import LAYOUT_DAY_COLUMN, Snapshot
from skyledger.sources.store import Store

VIEW_COMMENT = "skyledger layer table"
DATE_COLUMN_COMMENT = (
    "the date under which the row is stored; filter on it to skip files"
)
# Logical plan node name prefixes of read-only catalog commands.
READ_ONLY_COMMANDS = ("Show", "Describe")
EXPLAIN = re.compile(
    r"\bEXPLAIN(\s+(CODEGEN|COST|EXTENDED|FORMATTED))?\b", re.IGNORECASE
)

_CATALOG_LOCK = RLock()


def register_layer_views(store: Store) -> None:
    """Register current snapshots of the six layer tables as views in ``raw``, ``clean`` and ``analytics``.

    Readings and forecasts get a ``date`` column, because Spark can prune files by date but not by ``TIMESTAMP_NTZ``.
    Only views from an earlier call are replaced. Any other table or view of the same name raises ``ValueError``.
    """
    spark = store.spark
    for table in store.layer_tables():
        name = table.spec.name
        layer = name.partition(".")[0]
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {{home}}",
            home=new_scratch_path(spark, "catalog"),
        )
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).description != VIEW_COMMENT
        ):
            raise ValueError(
                f"The catalog already has a {name} that does not belong to a store."
            )
        spark.sql(_build_view_ddl(table.snapshot()))


def query_layers(
    store: Store, statement: str, parameters: Mapping[str, object] | list | None = None
) -> DataFrame:
    """Run a query, or a ``SHOW``, ``DESCRIBE`` or ``EXPLAIN`` statement, against the layer tables.

    ``parameters`` are bound to ``:name`` or ``?`` markers. Invalid SQL raises Spark's ``AnalysisException``. Any other
    statement type is rejected with the same exception before it is executed.
    """
    with layer_session(store) as run_query:
        return run_query(statement, parameters)


@contextmanager
def layer_session(store: Store) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like ``query_layers`` that runs every statement against the same snapshot of the store.

    All stores share the same catalog names, so a lock blocks other threads until the context exits.
    """

    def run_query(
        statement: str, parameters: Mapping[str, object] | list | None = None
    ) -> DataFrame:
        if not _is_read_only(store.spark, statement):
            raise AnalysisException(
                "Only queries and SHOW, DESCRIBE and EXPLAIN statements are answered."
            )
        return store.spark.sql(statement, args=parameters)

    with _CATALOG_LOCK:
        register_layer_views(store)
        yield run_query


def _is_read_only(spark: SparkSession, statement: str) -> bool:
    """Check whether ``statement`` is read-only. Spark's parser accepts only pure queries after ``DESCRIBE QUERY``."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    node_name = parser.parsePlan(statement).nodeName()
    if node_name == "ExplainCommand":
        return _is_read_only(spark, EXPLAIN.sub("", statement, count=1))
    if node_name.startswith(READ_ONLY_COMMANDS):
        return True
    try:
        return (
            parser.parsePlan(f"DESCRIBE QUERY {statement}").nodeName()
            == "DescribeQueryCommand"
        )
    except ParseException:
        return False


def _build_view_ddl(snapshot: Snapshot) -> str:
    spec = snapshot.spec
    types = spec.own_types
    columns = spec.column_names
    day = spec.day
    if spec in (READINGS, FORECASTS):
        types[LAYOUT_DAY_COLUMN], day = "DATE", LAYOUT_DAY_COLUMN
        columns.append(f"date COMMENT '{DATE_COLUMN_COMMENT}'")
    scan_sql = f"{', '.join(types)} FROM {_files(snapshot)}"
    if day in types and (calendar := snapshot.calendar_query(day)):
        query = f"SELECT /*+ BROADCAST(calendar) */ {scan_sql} JOIN ({calendar}) AS calendar USING (period, {day})"
    else:
        query = f"SELECT {scan_sql}" if snapshot.folders else empty_table_sql(types)
    return f"CREATE OR REPLACE VIEW {spec.name} ({', '.join(columns)}) COMMENT '{VIEW_COMMENT}' AS {query}"


def _files(snapshot: Snapshot) -> str:
    pattern = f"{snapshot.home.path}/{{{','.join(snapshot.folders)}}}".replace(
        "`", "``"
    )
    base = snapshot.home.path.replace("\\", "\\\\").replace("'", "\\'")
    return f"(SELECT * EXCEPT (period), string(period) AS period FROM parquet.`{pattern}` WITH (basePath = '{base}'))"
