"""Health metrics for the click log and consumer lag for the streams that read it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    least,
    lit,
    octet_length,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from clickstrata.functions.times import HOUR, floor_time, utc_date
from clickstrata.operators.layers import ESSENTIAL_FIELDS, is_valid, parse_clicks
from clickstrata.schemas import POSITION_COLUMNS, build_schema
from clickstrata.sources.batches import AVAILABLE_NOW, MicroBatch, start_foreach_batch
from clickstrata.sources.datasets import open_log
from clickstrata.sources.lake import Lake
from clickstrata.sources.layout import Layout
from clickstrata.sources.log import ClickLog, last_committed_batch
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Table
from clickstrata.streaming.merging import MERGE_TRIGGER, merge_batch

_HEALTH_SCHEMA = build_schema(
    topic=StringType(),
    partition=IntegerType(),
    hourStart=TimestampType(),
    messageCount=LongType(),
    payloadBytes=LongType(),
    rejectedCount=LongType(),
    rejectedShare=DoubleType(),
    firstOffset=LongType(),
    lastOffset=LongType(),
    day=DateType(),
)


def to_health_metrics(log: DataFrame) -> DataFrame:
    """Map each log message to a row of health metrics for `add_up_health` to aggregate."""
    messages_df = log.withColumns(
        {
            "raw_json": col("value").cast("string"),
            "payloadBytes": coalesce(octet_length("value"), lit(0)),
        }
    )
    return parse_clicks(
        messages_df, (*POSITION_COLUMNS, "timestamp", "payloadBytes"), ESSENTIAL_FIELDS
    ).select(
        "topic",
        "partition",
        floor_time("timestamp", HOUR).alias("hourStart"),
        lit(1).alias("messageCount"),
        "payloadBytes",
        (~is_valid()).cast("int").alias("rejectedCount"),
        col("offset").alias("firstOffset"),
        col("offset").alias("lastOffset"),
    )


def add_up_health(figures: DataFrame) -> DataFrame:
    """Aggregate health metrics by topic, partition and hour."""
    totals_df = figures.groupBy("topic", "partition", "hourStart").agg(
        *(
            F.sum(name).alias(name)
            for name in ("messageCount", "payloadBytes", "rejectedCount")
        ),
        F.min("firstOffset").alias("firstOffset"),
        F.max("lastOffset").alias("lastOffset"),
    )
    rejection_rate = col("rejectedCount") / col("messageCount")
    return totals_df.withColumns(
        {"rejectedShare": rejection_rate, "day": utc_date("hourStart")}
    )


def log_health(lake: Lake) -> Table:
    """Return the table of hourly volume and rejection metrics per log partition."""
    return lake.table("log_health", Layout(_HEALTH_SCHEMA, "day"))


def start_log_health(
    log: ClickLog, lake: Lake, trigger: str = MERGE_TRIGGER
) -> StreamingQuery:
    """Start the stream that maintains `log_health`."""
    table = log_health(lake)

    def process_batch(figures: DataFrame, batch: MicroBatch) -> None:
        merge_batch(table, add_up_health(figures), add_up_health, batch)

    writer = lake.stream_writer(to_health_metrics(log.stream()), "log_health", trigger)
    return start_foreach_batch(writer, process_batch)


def stream_lag(
    log: ClickLog, lake: Lake, stream_names: Sequence[str] = ("bronze", "silver")
) -> DataFrame:
    """Return the consumer lag on `log` for each of `stream_names`, one row per stream.

    messagesBehind is the number of uncommitted messages. secondsBehind is measured to the newest
    of them from the earlier of the last committed batch's newest message and the oldest unread one.
    Only the checkpoints, that batch and the backlog are read, so this works from any process,
    whether the streams are running or have failed. The result is a snapshot taken at call time.
    """
    message_ts = col("timestamp")
    is_unread = col("unread")
    oldest_unread_ts = F.min(when(is_unread, message_ts))
    newest_unread_ts = F.max(when(is_unread, message_ts))
    lag_start_ts = least(oldest_unread_ts, F.max(when(~is_unread, message_ts)))
    lag_seconds = (unix_micros(newest_unread_ts) - unix_micros(lag_start_ts)) / 1e6

    def compute_lag(stream_name: str) -> DataFrame:
        checkpoint = lake.checkpoint(stream_name)
        last_batch_id = last_committed_batch(lake.spark, checkpoint)
        df = log.batches(checkpoint, last_batch_id + 1).withColumn("unread", lit(True))
        if last_batch_id >= 0:
            df = df.union(
                log.batches(checkpoint, last_batch_id, last_batch_id).select(
                    "*", lit(False)
                )
            )
        return df.agg(
            lit(stream_name).alias("stream"),
            count_if(is_unread).alias("messagesBehind"),
            count_distinct(when(is_unread, struct("topic", "partition"))).alias(
                "partitionsBehind"
            ),
            oldest_unread_ts.alias("oldestUnread"),
            newest_unread_ts.alias("newestUnread"),
            coalesce(lag_seconds, lit(0.0)).alias("secondsBehind"),
        )

    return materialize(
        reduce(lambda acc, df: acc.union(df), map(compute_lag, stream_names))
    )


def stream_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return hourly volume and rejection metrics per partition."""
    lake = Lake.scratch(spark)
    start_log_health(open_log(spark, data_dir), lake, AVAILABLE_NOW).awaitTermination()
    return log_health(lake).read().drop("day")
