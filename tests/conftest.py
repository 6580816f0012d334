"""Shared fixtures for the Spark session, sample tables and an empty store."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.session import build_session
from skyledger.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session whose time zone has a DST transition within the data, to catch time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # Hadoop spawns a process for every local file it writes. These settings make that rarer and cheaper.
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a dataset large enough to train the models and for every query to return rows."""
    return get_sample_dir("sf0.01")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Create an empty store."""
    return Store(spark, str(tmp_path / "store"))
