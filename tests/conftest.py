"""Shared fixtures for Spark sessions, directories and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from staylake.plans.warehouse import Warehouse
from staylake.session import build_session
from staylake.sources.landing import LandingArea
from tests.dirty_tables import write_dirty_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled, so that every operator uses its large-input plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test once with the small-input plans and once with the large-input plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingArea:
    """Return an empty landing area. Its root name matches every pipe's pattern, so path matching must ignore it."""
    root = tmp_path / "hosts listings+bookings"
    root.mkdir()
    return LandingArea(spark, str(root))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the exports at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small exports with many nulls, ties, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("dirty")
    write_dirty_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of exports with no rows."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)
