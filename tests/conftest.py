"""Shared fixtures: a SparkSession, bronze directories and prebuilt warehouses."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aerostrata.plans.warehouse import Warehouse
from aerostrata.session import start_session
from tests.awkward_feeds import generate_dirty_feeds
from tests.support import write_bronze

# The tests run many small jobs, which are faster with the C1 JIT compiler and the parallel GC.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(
        "tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def _build_warehouse(spark: SparkSession, bronze_dir: str, warehouse_dir: Path) -> str:
    Warehouse.open(spark, bronze_dir, str(warehouse_dir)).build()
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def small_bronze(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_warehouse(spark, small_bronze, tmp_path_factory) -> str:
    return _build_warehouse(spark, small_bronze, tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def large_bronze(data_dir) -> str:
    """Return a bronze directory with enough rows to train models and make sketches approximate."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def large_warehouse(spark, large_bronze, tmp_path_factory) -> str:
    return _build_warehouse(spark, large_bronze, tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def awkward_bronze(tmp_path_factory) -> str:
    return write_bronze(tmp_path_factory.mktemp("awkward"), **generate_dirty_feeds())


@pytest.fixture(scope="session")
def empty_bronze(tmp_path_factory) -> str:
    return write_bronze(tmp_path_factory.mktemp("empty"))
