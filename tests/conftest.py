"""Shared fixtures for the Spark session, sample data and per-test namespaces."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from flagfall.operators import joins
from flagfall.runtime.session import start_session
from flagfall.tables.namespace import Namespace
from tests.support import get_physical_plan, write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a Spark session in a time zone with daylight saving time, to expose any time zone dependence.

    Failed tasks are retried, as on a cluster.
    """
    folder = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def namespace(spark):
    return Namespace.scratch(spark, "test")


@pytest.fixture(scope="session")
def samples():
    """Return the folder containing the source tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_sample(samples, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_dirty_copy(samples / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def settings(spark):
    """Override the Spark session configuration for one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(settings, monkeypatch):
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT", -1)


@pytest.fixture
def written_plans(settings, monkeypatch):
    """Capture the physical plan of every Parquet write, since a materialized result shows only its final scan."""
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    settings({"spark.sql.maxMetadataStringLength": "2000"})
    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return plans
