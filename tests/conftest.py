"""Shared fixtures: a local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small ``odd`` copy with nulls and repeated rows, when present).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def workdir(spark) -> str:
    """A fresh folder under the session's checkpoint folder."""
    from starmart.sources.storage import new_run_folder

    return new_run_folder(spark, "test")


@pytest.fixture()
def database(spark) -> str:
    """A fresh database of the catalog, stored under the session's checkpoint folder."""
    from starmart.sources.catalog import new_database

    return new_database(spark, "test")
