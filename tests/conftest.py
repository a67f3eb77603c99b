"""Shared fixtures: one local Spark session, the test-data folders, fresh output roots."""

from __future__ import annotations

import os
import tempfile

import pytest

from barlytics.config import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barlytics-tests-")
    session = build_session(
        "local[4]", shuffle_partitions=4,
        extra={"spark.barlytics.output.dir": scratch + "/out",
               "spark.checkpoint.dir": scratch + "/checkpoints",
               "spark.sql.warehouse.dir": scratch + "/warehouse",
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="barlytics-out-")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
