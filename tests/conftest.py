"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.session import (
    BROADCAST_ROWS,
    CHECKPOINT_DIR,
    SALT_BUCKETS,
    SLICE_SECONDS,
    TASK_ROWS,
    build_session,
)

# Force small inputs through the large-data code paths: no broadcasts, many time slices and partitions, tiny tasks.
LARGE_DATA_CONF = {
    BROADCAST_ROWS: "0",
    SALT_BUCKETS: "3",
    SLICE_SECONDS: "1200",
    TASK_ROWS: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--seed", type=int, default=1, help="draw the awkward tables from another seed"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    conf = {
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample() -> Path:
    """Return the path to the sample dataset: six weeks of data for sixty airliners."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(params=["sample", "awkward"])
def folder(request: pytest.FixtureRequest) -> Path:
    """Parametrize over the sample dataset with default settings and the edge-case dataset with ``LARGE_DATA_CONF``."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
