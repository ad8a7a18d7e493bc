"""Spark session configuration: the time zone that results depend on, and tuning for large data."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

RECOMMENDED_SETTINGS = {
    # Unlike the INT96 default, this has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions (hot user, ad or event ids) even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Use RocksDB for streaming state larger than the heap, and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC. Every source calls this when it is opened."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def open_session(app_name: str = "clickstrata") -> SparkSession:
    """Get the active session or create one with the settings above; `spark-submit` sets resources."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    builder = builder.config(map=RECOMMENDED_SETTINGS | LARGE_STATE_SETTINGS)
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())
