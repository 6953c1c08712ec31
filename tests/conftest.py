"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stayscope.crosscheck import load_crosscheck_sql
from stayscope.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import sort_rows, run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession with task retries, using a time zone with DST to expose time zone dependencies."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Directory of landed tables with about 1,000 listings."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root: Path) -> str:
    """Directory of landed tables with about 10,000 listings."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small landed tables with mostly dirty values and one hot key per key type."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of landed tables that are all empty except for ``city_sources``."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def expected_rows(awkward_dir: str) -> Callable[[str], list[tuple]]:
    """A function that runs a query's cross-check SQL on the edge-case tables and returns the sorted rows."""
    return lambda query_name: sort_rows(
        run_sql(awkward_dir, load_crosscheck_sql()[query_name])[1]
    )


@pytest.fixture
def with_settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """A function that overrides Spark configuration for one test. Original values are restored on teardown."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf[key] = spark.conf.get(key)
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
