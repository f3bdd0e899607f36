import os
from pathlib import Path

import pytest

from loadwright.session import build_session
from loadwright.sources.scratch import SHARED_FOLDER_SETTING
from tests.conditions import routes_of_large_data
from tests.extracts import generate_edge_case_rows, write_extracts

pytest.register_assert_rewrite("tests.comparisons")

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    # Retry failed tasks once to mimic cluster behaviour.
    session = build_session("local[*,2]", TEST_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def as_if_large(spark):
    with routes_of_large_data(spark):
        yield
