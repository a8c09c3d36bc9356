"""Shared pytest options and fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from tallyweave.plans.scratch import scratch_scope
from tallyweave.plans.sizing import ROWS_PER_TASK_SETTING
from tallyweave.session import build_session, overriding
from tests.awkward_tables import generate_edge_case_tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the sample tables, below $TEST_DATA_DIR"
    )
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run every query on awkward and empty tables",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if "thorough" in item.keywords]
        )
        items[:] = [item for item in items if "thorough" not in item.keywords]


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark = build_session(
        "tallyweave-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    with scratch_scope():
        yield session


@pytest.fixture
def crowded(spark):
    """Yield a session that simulates cluster scale with tiny tasks and no automatic broadcast joins."""
    overrides = {
        ROWS_PER_TASK_SETTING: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, overrides):
        yield spark


@pytest.fixture(scope="session")
def sample_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def awkward_dir(session, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
