"""Shared fixtures for the Spark session and catalog directories."""

import json
import os
import re
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfword.execution import session_settings
from shelfword.operators.lookup import BROADCAST_LIMIT_SETTING
from shelfword.session import build_session
from tests import awkward

UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
UNLOGGED_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Some tests repeatedly discard shuffle output while other stages are running.
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.getbasetemp()),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def sound_plans(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[None]:
    """Fail on plans with cross or nested loop joins, per-row Python UDFs or duplicate UDF calls."""
    log_name = f"{spark.sparkContext.applicationId}.inprogress"
    with open(tmp_path_factory.getbasetemp() / log_name, "rb") as event_log:
        event_log.seek(0, os.SEEK_END)
        yield
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        start_events = [
            json.loads(line) for line in event_log if b"SQLExecutionStart" in line[:100]
        ]
    for plan in (event["physicalPlanDescription"] for event in start_events):
        assert not [node for node in UNSCALABLE_NODES if node in plan]
        udf_calls = set(re.findall(r"Arguments: \[(.*)\], \[(pythonUDF.*)\]", plan))
        assert len(udf_calls) == len(dict(udf_calls))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_catalog(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["medium_dir", "awkward_dir"])
def catalog_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over a realistic catalog and a small edge-case catalog."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def short_dir(request: pytest.FixtureRequest) -> str:
    """Like ``catalog_dir``, but small enough for brute-force reference implementations."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    limits = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, limits):
        yield
