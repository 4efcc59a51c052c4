"""Shared fixtures: one local Spark session and isolated output locations for each test."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tidemart.plans.warehouse import Warehouse
from tidemart.session import get_session
from tidemart.storage.table import Table

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose results that wrongly depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.fresh(spark)


@pytest.fixture
def table(warehouse: Warehouse) -> Table:
    return warehouse.table(None, "example")
