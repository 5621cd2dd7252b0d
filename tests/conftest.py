"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from functools import partial

import pytest

from weirhouse.session import build_session
from weirhouse.sinks.warehouse import create_temp_warehouse
from weirhouse.sources.tables import inline_table


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to catch code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("weirhouse-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def table(spark):
    """Build a DataFrame from rows and a DDL schema."""
    return partial(inline_table, spark)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


@pytest.fixture
def warehouse(spark):
    return create_temp_warehouse(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        spark.conf.set(name, value)
