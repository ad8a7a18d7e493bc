"""Input table readers. Each table is a `<table>.parquet` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickstrata.schemas import SILVER_SCHEMA
from clickstrata.session import configure
from clickstrata.sources.lake import Lake
from clickstrata.sources.layout import Layout
from clickstrata.sources.log import FileLog


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `table`, inferring the schema from its files."""
    return configure(spark).read.parquet(table_path(data_dir, table))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical silver clicks using `SILVER_SCHEMA`."""
    return (
        configure(spark)
        .read.schema(SILVER_SCHEMA)
        .parquet(table_path(data_dir, "silver_history"))
    )


def read_click_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posted click requests."""
    return read_table(spark, data_dir, "click_requests")


def open_log(spark: SparkSession, data_dir: str) -> FileLog:
    """Open the click log in the data directory."""
    return FileLog(spark, table_path(data_dir, "click_log"))


def attach_history(lake: Lake, data_dir: str) -> DataFrame:
    """Read the historical silver clicks as an external table in `lake`, without copying them."""
    return lake.attach(
        "silver_history", table_path(data_dir, "silver_history"), Layout(SILVER_SCHEMA)
    )


def create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with a copy of the historical clicks, for jobs that modify silver.

    The clicks are stored in arrival order, so each task writes few dates and no shuffle is needed.
    """
    lake = Lake.scratch(spark)
    lake.silver.append(read_history(spark, data_dir), rebalance=False)
    return lake
