"""Fixtures shared by all tests."""

import os

import pytest

from gaugeworks.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone far from UTC to expose any time zone dependence."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": False,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
