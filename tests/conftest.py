"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from flowscope.session import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    build_session,
    settings,
)
from tests import builders


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a small local session in a non-UTC time zone, which must not affect any result."""
    session = build_session(
        "flowscope-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Force large-table code paths: salted keys, no partition coalescing and no broadcasts."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_BYTES_SETTING: "-1",
            HOT_KEY_ROWS_SETTING: "2",
        },
    ):
        yield


@pytest.fixture(scope="session")
def data_folder() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_folder) -> str:
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_folder) -> str:
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))
