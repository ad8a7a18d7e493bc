"""Fixtures shared by all tests."""

import os
import time

import pytest
from pyspark.sql import SparkSession

from clickstrata import Lake
from clickstrata.session import RECOMMENDED_SETTINGS, configure
from clickstrata.sources.layout import Layout
from clickstrata.sources.storage import Storage
from tests.helpers import reopen_lake
from tests.odd_tables import generate_edge_case_tables, write_tables

# Tests run thousands of tiny jobs, so query planning and compilation dominate the runtime.
FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark returns timestamps to Python in the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=FAST_STARTUP_SETTINGS | RECOMMENDED_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="session")
def data_root():
    """Return the parent directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def in_later_process(monkeypatch):
    """Return a function that reopens a lake as a new process that created none of its folders."""

    def reopen(lake):
        monkeypatch.setattr(Storage, "_created", set())
        return reopen_lake(lake)

    return reopen


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write the edge-case tables and return their data directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test: `settings({key: value})`."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of every table and intermediate result that a test writes."""
    plans, original_writer = [], Layout.writer

    def capture_plan(layout, rows, *args, **kwargs):
        capsys.readouterr()
        rows.explain()
        plans.append(capsys.readouterr().out)
        return original_writer(layout, rows, *args, **kwargs)

    monkeypatch.setattr(Layout, "writer", capture_plan)
    return plans
