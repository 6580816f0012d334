"""Helpers for running NumPy code on Spark partitions in Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import skyledger
from skyledger.llm.arrays import (
    SLICE_BYTES,
    iter_row_chunks,
    flatten_bytes,
    slice_batches,
)
from skyledger.session import new_scratch_path
from skyledger.sources.folders import Folder

Columns = dict[str, object]

ARCHIVE_NAME = "skyledger-code.zip"
_SHIP_LIBRARY_LOCK = Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield dicts of columns in ``schema`` order."""
    _ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _release_arrow_memory():
            yield from map(pa.record_batch, func(batches))

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_batches``, but call ``func`` on one batch slice at a time, sized by the ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, "text")), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its input columns. The first column must be text."""
    _ship_library(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = list(
            iter_row_chunks(flatten_bytes(columns[0])[1], slice_bytes)
        ) or [slice(0, 0)]
        with _release_arrow_memory():
            return pa.concat_arrays(
                [func(*(column[rows] for column in columns)) for rows in row_slices]
            )

    return arrow_udf(apply_in_slices, return_type)


def to_struct_column(columns: Columns) -> pa.Array:
    """Combine named columns into a single struct array."""
    return pa.record_batch(columns).to_struct_array()


@contextmanager
def _release_arrow_memory() -> Iterator[None]:
    """Release unused memory from Arrow's pool, which a reused worker would otherwise retain indefinitely."""
    yield
    pa.default_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, unless it was already submitted as an archive."""
    package_dir = Path(skyledger.__file__).parent
    archive = io.BytesIO()
    with _SHIP_LIBRARY_LOCK:
        if not package_dir.is_dir() or any(
            file.endswith(ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            return
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        folder.create_file(ARCHIVE_NAME, archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{ARCHIVE_NAME}")
