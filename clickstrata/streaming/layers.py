"""Streaming ingestion into the bronze and silver layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from clickstrata.functions.times import utc_date
from clickstrata.operators.layers import to_bronze, to_silver
from clickstrata.schemas import (
    BRONZE_SCHEMA,
    LOG_POSITION_SCHEMA,
    POSITION_COLUMNS,
    SILVER_SCHEMA,
    payload_fields,
    build_schema,
)
from clickstrata.sources.batches import (
    AVAILABLE_NOW,
    IMMEDIATE_TRIGGER,
    MAX_BATCH_BYTES,
)
from clickstrata.sources.datasets import open_log
from clickstrata.sources.lake import Lake
from clickstrata.sources.layout import Layout
from clickstrata.sources.log import ClickLog, replay_in_stages
from clickstrata.sources.tables import Table
from clickstrata.streaming.group import StreamGroup

SILVER_TRIGGER = "15 seconds"
SILVER_FOLDER_TRIGGER = "10 seconds"


def start_bronze(
    log: ClickLog, lake: Lake, trigger: str = IMMEDIATE_TRIGGER
) -> StreamingQuery:
    """Ingest every raw message into the bronze directory without validation."""
    writer = lake.stream_writer(to_bronze(log.stream()), "bronze", trigger)
    return lake.bronze.start_appending(writer)


def start_silver(
    log: ClickLog, lake: Lake, trigger: str = SILVER_TRIGGER
) -> StreamingQuery:
    """Append the log's valid clicks to the silver table.

    Reads from the log rather than bronze, so neither layer blocks the other. Columns added to
    silver are populated from the payload key of the same name.
    """
    clicks_df = to_silver(
        to_bronze(log.stream()), fields=payload_fields(lake.silver.layout.schema)
    )
    return lake.silver.start_appending(
        lake.stream_writer(_repartition_by_date(clicks_df), "silver", trigger)
    )


def start_layers(log: ClickLog, lake: Lake, trigger: str | None = None) -> StreamGroup:
    """Start bronze, then silver, each with its default trigger unless `trigger` overrides both."""
    return StreamGroup(
        lambda: start_bronze(log, lake, trigger or IMMEDIATE_TRIGGER),
        lambda: start_silver(log, lake, trigger or SILVER_TRIGGER),
    )


def start_silver_folder(
    log: ClickLog, lake: Lake, trigger: str = SILVER_FOLDER_TRIGGER
) -> StreamingQuery:
    """Append valid clicks to the date-partitioned silver_folder directory, which is read by path."""
    clicks_df = _repartition_by_date(to_silver(to_bronze(log.stream())))
    writer = lake.stream_writer(clicks_df, "silver_folder", trigger)
    return (
        writer.format("parquet")
        .partitionBy("clickDate")
        .start(lake.path("silver_folder"))
    )


def traced_silver(lake: Lake) -> Table:
    """Return the table of silver clicks with their source topic, partition and offset."""
    layout = Layout(build_schema(LOG_POSITION_SCHEMA, SILVER_SCHEMA), "clickDate")
    return lake.table("traced_silver", layout)


def start_traced_silver(lake: Lake, trigger: str = SILVER_TRIGGER) -> StreamingQuery:
    """Stream into `traced_silver` from the bronze directory, where files appear only once final.

    If bronze has been rewritten (e.g. by a data erasure), the table is rebuilt from the new files.
    """
    table = traced_silver(lake)
    generation = lake.bronze.generation()
    stream_name = f"traced_silver_{generation}"
    if generation and not table.history.find(stream_name):
        table.drop_partitions(table.partitions(), stream_name)
    reader = lake.spark.readStream.schema(BRONZE_SCHEMA).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    clicks_df = to_silver(reader.parquet(lake.bronze.path), POSITION_COLUMNS)
    return table.start_appending(
        lake.stream_writer(_repartition_by_date(clicks_df), stream_name, trigger)
    )


def daily_layer_counts(lake: Lake) -> DataFrame:
    """Return daily counts of rows and distinct messages (bronze) or distinct events (silver)."""

    def count_by_day(
        layer: str, df: DataFrame, day: Column, *key_cols: str
    ) -> DataFrame:
        return df.groupBy(lit(layer).alias("layer"), day.alias("day")).agg(
            count("*").alias("rowCount"),
            count_distinct(*key_cols).alias("distinctCount"),
        )

    bronze_counts_df = count_by_day(
        "bronze", lake.bronze.read(), utc_date("kafka_timestamp"), *POSITION_COLUMNS
    )
    return bronze_counts_df.union(
        count_by_day("silver", lake.silver.read(), col("clickDate"), "eventId")
    )


def _repartition_by_date(clicks_df: DataFrame) -> DataFrame:
    """Rebalance by date so each small partition is written as one file instead of one per task."""
    return clicks_df.hint("rebalance", "clickDate")


def bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the bronze directory and return its rows."""
    lake = Lake.scratch(spark)
    start_bronze(open_log(spark, data_dir), lake, AVAILABLE_NOW).awaitTermination()
    return lake.bronze.read()


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log's valid clicks into the silver table and return its rows."""
    lake = Lake.scratch(spark)
    start_silver(open_log(spark, data_dir), lake, AVAILABLE_NOW).awaitTermination()
    return lake.silver.read()


def silver_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log's valid clicks into a date-partitioned directory and return its rows."""
    lake = Lake.scratch(spark)
    start_silver_folder(
        open_log(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return (
        spark.read.schema(SILVER_SCHEMA)
        .parquet(lake.path("silver_folder"))
        .select(*SILVER_SCHEMA.names)
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into bronze and bronze into silver, keeping each click's log position."""
    lake = Lake.scratch(spark)
    start_bronze(open_log(spark, data_dir), lake, AVAILABLE_NOW).awaitTermination()
    start_traced_silver(lake, AVAILABLE_NOW).awaitTermination()
    return traced_silver(lake).read()


def streams_start_stop_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both layers on half the log, resume for the rest, rerun with no new data, and count rows."""
    lake = Lake.scratch(spark)
    for _ in replay_in_stages(open_log(spark, data_dir), lake.log, stages=2):
        start_layers(lake.log, lake, AVAILABLE_NOW).wait()
    start_layers(lake.log, lake, AVAILABLE_NOW).wait()
    return daily_layer_counts(lake)
