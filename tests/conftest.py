"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyward.plans.warehouse import Warehouse
from tallyward.session import build_session
from tallyward.sources.landing import LandingZone
from tests.awkward import build_edge_case_rows, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, which gain nothing from large memory pages.
            "spark.buffer.pageSize": "2m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_extracts_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return get_extracts_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_extracts_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory, sample_data: str) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), sample_data, build_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory, sample_data: str) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), sample_data, {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def landing_dir(tmp_path: Path) -> Path:
    """Return a root directory whose name contains the payment file marker, which must not affect file selection."""
    return tmp_path / "Transit zone [1]"


@pytest.fixture
def landing(spark: SparkSession, landing_dir: Path) -> LandingZone:
    return LandingZone(spark, str(landing_dir))
