"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skysieve.schema import TABLE_SCHEMAS
from skysieve.session import CHECKPOINT_DIR, build_session
from skysieve.sources.store import Store
from tests.awkward import make_edge_case_tables
from tests.builders import write_table

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A Spark session in a non-UTC time zone, to expose time zone dependencies."""
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # No test runs long enough for the JVM's optimising compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("skysieve-tests", spark_conf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the smallest sample dataset."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample dataset large enough for statistics and models."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to the edge-case dataset."""
    return _create_data_dir(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    return _create_data_dir(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store."""
    return Store(spark, tmp_path / "store")


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def _create_data_dir(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)
