"""Shared fixtures: a session-scoped SparkSession and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from erario import Warehouse, build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # The JVM takes its file name encoding from the locale, and some test paths contain accented characters.
    os.environ["LC_ALL"] = "C.UTF-8"
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("erario-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample tables, with edge-case rows added to each."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)
