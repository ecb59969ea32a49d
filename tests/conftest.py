"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.harness import SMALL_SLICE_CONF, settings
from tickloom.session import build_session
from tickloom.storage import SHARED_FOLDER_SETTING, SharedPath


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "6g",
            # Jobs on small inputs finish long before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> SharedPath:
    return SharedPath(spark, str(tmp_path))


@pytest.fixture
def thin_slices(spark: SparkSession) -> Iterator[None]:
    with settings(spark, SMALL_SLICE_CONF):
        yield
