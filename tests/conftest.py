"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
import uuid

import pytest

from cartload.session import build_session
from cartload.sources.jdbc import JdbcDatabase
from tests.builders import World


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        # Differs from both UTC and the business time zone, and has a DST transition within the sample period.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def world(spark, tmp_path) -> World:
    return World(spark, tmp_path)


@pytest.fixture
def database(spark) -> JdbcDatabase:
    """Create an empty in-memory Derby database embedded in the Spark JVM."""
    return JdbcDatabase(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", rows_per_batch=2
    )


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _get_sample_dir("sf0.001")
