"""Shared fixtures: the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from supplylake.session import LOCAL_MODE_SETTINGS, build_session
from supplylake.sources.extracts import ExtractReader
from supplylake.sources.lake import Lake
from tests import samples

JAVA_OPTIONS = "spark.driver.extraJavaOptions"
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    # Results must not depend on the session time zone, so use one with a UTC offset and daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # On tables this small, the optimising JIT compiler costs more time than it saves.
    JAVA_OPTIONS: f"{LOCAL_MODE_SETTINGS[JAVA_OPTIONS]} -XX:TieredStopAtLevel=1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", TEST_SETTINGS | warehouse_settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated extracts ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, data_root, tmp_path_factory) -> str:
    return samples.write_extracts(
        tmp_path_factory.mktemp("odd"),
        **samples.make_dirty_tables(data_root / "sf0.001"),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return samples.write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def extracts(spark, tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, as extracts and returns a reader; other tables are empty."""
    return lambda **tables: ExtractReader(
        spark, samples.write_extracts(tmp_path_factory.mktemp("extracts"), **tables)
    )


@pytest.fixture
def run_on(spark, extracts):
    """Return a function that runs a report on extracts containing only the given rows, keyed by table name."""
    return lambda report, **tables: report(spark, extracts(**tables).root)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def uncoalesced(spark):
    """Disable automatic broadcast joins and partition coalescing, so that plans match those for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
