"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from quarterbook.session import build_session
from quarterbook.storage.files import Location
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import settings, write_tables

# The event log is only used to inspect executed query plans, so these events aren't needed.
UNLOGGED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerJobStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local Spark session that retries failed tasks once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The test tables are too small for the optimizing JIT compiler to pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset (about 500 operators)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case tables, skewed so that one operator has a third of the rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def large_table_plans(spark):
    """Force large-table query plans by disabling auto broadcast joins and partition coalescing."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        },
    ):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark):
    """Yield each dataset's path. Edge cases use large-table plans and a time zone far from UTC."""
    if request.param == "sample":
        yield request.getfixturevalue("sample_dir")
        return
    request.getfixturevalue("large_table_plans")
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        yield request.getfixturevalue("awkward_dir")


@pytest.fixture
def output(spark, tmp_path) -> Location:
    """Return an output location that doesn't exist yet."""
    return Location(spark, tmp_path / "output")
