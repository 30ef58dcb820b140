import os
from pathlib import Path

import pytest

from foldspar.session import build_session
from tests.odd_rows import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # One JVM runs tens of thousands of tiny jobs, each with its own generated code and broadcasts.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.broadcast.blockSize": "256k",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("foldspar-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return a directory containing the smallest dataset plus hand-written edge-case rows."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(small_dir), folder)
    return str(folder)


@pytest.fixture
def session_setting(spark):
    """Override a Spark session config for the duration of one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_blocks(session_setting):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, like a large table."""
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
