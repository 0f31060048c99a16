"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortkit.session import get_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[8]",
        shuffle_partitions=8,
        conf={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="cohortkit-tests-"),
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="cohortkit-warehouse-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = scale("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
