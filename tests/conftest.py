"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fieldsky.operators.relational import BROADCAST_LIMIT_SETTING, ROWS_PER_TASK_SETTING
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.session import build_session
from tests import hostile


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a local session with an unusual time zone to expose results that depend on the session time zone."""
    session = build_session(
        "fieldsky-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # The suite runs thousands of tiny jobs, so code generation and compilation dominate the runtime.
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the test tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the synthetic edge-case dataset and return its directory."""
    data_dir = tmp_path_factory.mktemp("hostile")
    hostile.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    """Return an empty lakehouse."""
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    settings = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for setting in settings:
        spark.conf.set(setting, "-1")
    yield
    for setting in settings:
        spark.conf.unset(setting)


@pytest.fixture
def rows_per_task(spark: SparkSession) -> Iterator[int]:
    """Lower the rows-per-task limit so that small tables are split across many tasks."""
    spark.conf.set(ROWS_PER_TASK_SETTING, "200")
    yield 200
    spark.conf.unset(ROWS_PER_TASK_SETTING)
