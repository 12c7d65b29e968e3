from __future__ import annotations

import os
from pathlib import Path

import pytest

from landfall import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "landfall-tests",
        {
            # Allow two attempts per task so that tests can inject a task failure.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "4",
            # A large, half-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)
