"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests.support.faults import publish_or_stop
from tests.support.messy_shop import generate_messy_rows
from tests.support.tables import write_landing_zone
from tillhouse.session import SLICE_ROWS_SETTING, build_session
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import CHECKPOINT_SETTING

# Use non-default settings so that a few hundred rows exercise the same code paths as a large cluster.
STRESS_SETTINGS = {
    SLICE_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds the sample data sets sf0.01 and sf0.1."
        )


def create_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a separate session so that its settings and temp views do not leak into other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with patch.object(Folder, "publish_text", publish_or_stop):
        yield session
    session.stop()


@pytest.fixture
def stressed(spark: SparkSession) -> SparkSession:
    return create_isolated_session(spark, STRESS_SETTINGS)


@pytest.fixture(scope="session")
def small_shop() -> str:
    """A landing zone with 2,400 orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    """A landing zone with 24,000 orders, enough to evaluate estimates and trained models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A landing zone with many nulls, ties, duplicates and hot keys."""
    return write_landing_zone(tmp_path_factory.mktemp("messy"), **generate_messy_rows())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A landing zone with empty tables."""
    return write_landing_zone(tmp_path_factory.mktemp("empty"))
