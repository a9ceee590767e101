"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from churnledger import build_session
from churnledger.operators.skew import MIN_SHARE_ROWS_SETTING
from tests import datasets
from tests.support import physical_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a time zone with daylight saving time to verify that no result depends on it.
        "spark.sql.session.timeZone": "Europe/Madrid",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override session settings for one test, and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_shares(settings):
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    settings(MIN_SHARE_ROWS_SETTING, "3")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame write, where jobs that store output do their work."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables given as CSV text. Payment rows may omit the booking timestamp."""

    def run_job(job, payments="", **tables):
        lines = [line.strip() for line in payments.strip().splitlines()]
        timestamped_lines = [
            line + ",2026-01-01T00:00" * (line.count(",") == 4) for line in lines
        ]
        return job(
            spark,
            write_tables(tmp_path, payments="\n".join(timestamped_lines), **tables),
        )

    return run_job


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_book(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), **datasets.SMALL_DATASET)
