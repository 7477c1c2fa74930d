"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pytest

from mortgage_risk.session import build_session
from mortgage_risk.sources.store import Store
from tests.awkward_book import MONTHS, EdgeCaseBookBuilder
from tests.closes import get_expected_rows
from tests.tables import write_inputs


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list]:
    return EdgeCaseBookBuilder(seed=1).tables


@pytest.fixture(scope="session")
def inputs_from(spark, sample_dir, tmp_path_factory):
    """Return a function that writes rows to a new directory of input tables."""
    return lambda tables: write_inputs(
        tmp_path_factory.mktemp("inputs"), tables, sample_dir
    )


@pytest.fixture(scope="session")
def awkward_dir(inputs_from, awkward_tables) -> str:
    return inputs_from(awkward_tables)


@pytest.fixture(scope="session")
def split(awkward_dir) -> date:
    """Return a month whose regulatory feed takes a default date from the next month's arrears list."""
    feed_rows = get_expected_rows("regulatory_feed", awkward_dir)
    months = {
        row["calc_date"] for row in feed_rows if row["dxnpe"] == row["report_date"]
    }
    return max(month for month in months if month < MONTHS[-3])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"), author="tester")
