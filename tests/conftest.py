"""Shared Spark session and sample data fixtures."""

import os
from pathlib import Path

import pytest

from starloom import settings
from starloom.session import build_session
from tests.odd_source import write_empty_source, write_edge_case_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a non-UTC time zone with daylight saving, to expose time zone dependencies.

    Failed tasks are retried, as on a cluster.
    """
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            # The suite runs thousands of queries too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(folder / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The test data root, with one source folder per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sources sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def source(tmp_path):
    """An empty source folder."""
    folder = tmp_path / "source"
    folder.mkdir()
    return str(folder)


@pytest.fixture
def target(tmp_path):
    """The path of a target folder that doesn't exist yet."""
    return str(tmp_path / "target")


@pytest.fixture(scope="session")
def as_if_large(spark):
    """A Spark session that forces small inputs through the large-data code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.ROWS_PER_TASK, "8")
    session.conf.set(settings.INLINE_LIST_ROWS, "0")
    return session


@pytest.fixture(scope="session")
def sample_source(data_dir):
    """Sample feeds at a small scale factor for fast tests."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_source(spark, tmp_path_factory):
    """Edge-case feeds with nulls, duplicates, ties, skewed keys and corrupt records."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_source(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory):
    """Feeds without rows."""
    folder = tmp_path_factory.mktemp("empty")
    write_empty_source(folder)
    return str(folder)
