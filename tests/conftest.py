import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from earlytally.operators.skew import HEAVY_KEY_ROWS_SETTING
from earlytally.schemas import INPUT_SCHEMAS
from earlytally.session import build_session
from tests import worked_example
from tests.made_up import generate_edge_case_tables, write_tables
from tests.settings import settings

_VERBOSE_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "earlytally tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(_VERBOSE_EVENTS),
            # This zone has a DST transition during the voting period, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def heavy_keys(spark) -> Iterator[None]:
    """Set a four-row skew threshold and disable partition coalescing so tiny inputs use large-scale plans."""
    with settings(
        spark,
        {
            HEAVY_KEY_ROWS_SETTING: "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write input tables that are empty except for one voided ballot with an election name."""
    voided_ballots = [("1", "Spring", "Deleted", None, None, None, None)]
    tables = {
        name: voided_ballots if name == "ballots" else [] for name in INPUT_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("example"), **worked_example.INPUT_TABLES
    )
