from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from lastro.session import build_session, temporary_settings
from tests import shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session with a large UTC offset and daylight saving time to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_settings(spark, {name: str(value)})
        )


def _get_shared_data_dir(scale: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(folder, scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_shared_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return shop.generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> str:
    return shop.write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)
