"""Data quality streams for silver: quarantine, event deduplication and repeat click detection."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    current_timestamp,
    flatten,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, TimestampType

from clickstrata.functions.times import utc_date
from clickstrata.operators.layers import (
    ESSENTIAL_FIELDS,
    validate_messages,
    to_bronze,
    to_silver,
)
from clickstrata.operators.repeats import find_new_repeat_clicks
from clickstrata.schemas import (
    LOG_POSITION_SCHEMA,
    POSITION_COLUMNS,
    SILVER_SCHEMA,
    payload_fields,
    build_schema,
)
from clickstrata.sources.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    start_foreach_batch,
    start_update_stream,
)
from clickstrata.sources.datasets import open_log
from clickstrata.sources.lake import SILVER_LAYOUT, Lake
from clickstrata.sources.layout import Layout
from clickstrata.sources.log import ClickLog
from clickstrata.sources.scratch import discard, materialize
from clickstrata.sources.tables import Table
from clickstrata.streaming.layers import SILVER_TRIGGER

_REJECTED_SCHEMA = build_schema(
    LOG_POSITION_SCHEMA,
    reason=StringType(),
    raw_json=StringType(),
    arrivalDate=DateType(),
)
_AD_CLICK_SCHEMA = build_schema(
    LOG_POSITION_SCHEMA,
    eventId=StringType(),
    userId=StringType(),
    adId=StringType(),
    clickTS=TimestampType(),
    utcDate=DateType(),
)
_AD_CLICK_LAYOUT = Layout(_AD_CLICK_SCHEMA, "utcDate")


def quarantine(lake: Lake) -> Table:
    """Return the table of rejected messages with log position and reason, partitioned by arrival date."""
    return lake.table("quarantine", Layout(_REJECTED_SCHEMA, "arrivalDate"))


def start_silver_with_quarantine(
    log: ClickLog, lake: Lake, trigger: str = SILVER_TRIGGER
) -> StreamingQuery:
    """Parse each message once and route it to either silver or `quarantine`.

    This is an alternative to `start_silver` and shares its checkpoint, so a lake can switch
    between the two without ingesting duplicates.
    """
    silver_table = lake.silver
    quarantine_table = quarantine(lake)

    def route_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        silver_table.append_batch(batch_df.filter(col("reason").isNull()), batch)
        quarantine_table.append_batch(batch_df.filter(col("reason").isNotNull()), batch)

    validated_df = validate_messages(
        to_bronze(log.stream()), payload_fields(silver_table.layout.schema)
    )
    messages_df = validated_df.withColumns(
        {
            "raw_json": when(col("reason").isNotNull(), col("raw_json")),
            "arrivalDate": utc_date("kafka_timestamp"),
        }
    )
    return start_foreach_batch(
        lake.stream_writer(messages_df, "silver", trigger), route_batch, cache=True
    )


def first_arrivals(lake: Lake) -> Table:
    """Return the table of silver clicks deduplicated by eventId, keeping the earliest arrival."""
    return lake.table("first_arrivals", SILVER_LAYOUT)


def start_first_arrivals(
    log: ClickLog, lake: Lake, trigger: str = "1 minute"
) -> StreamingQuery:
    """Start the deduplication stream that maintains `first_arrivals`.

    Duplicates can arrive arbitrarily late, so Spark's state store retains each event's first arrival
    indefinitely and a batch normally does not read the table. A date partition is rewritten only
    when the log is consumed out of order and a batch contains an earlier arrival of a stored click.
    This is detected in the same pass that writes the batch, so no batch is cached or recomputed.
    """
    table = first_arrivals(lake)

    def delete_superseded(
        staged_df: DataFrame, candidate_dates: list[str], label: str
    ) -> None:
        with table.rewriting():
            existing_df = table.read().filter(table.layout.within(candidate_dates))
            superseded_df = materialize(
                existing_df.join(staged_df, "eventId", "left_semi").select(
                    "eventId", "clickDate"
                )
            )
            dates = table.layout.partitions_of(superseded_df)
            retained_df = existing_df.filter(table.layout.within(dates)).join(
                superseded_df, "eventId", "left_anti"
            )
            table.publish(retained_df, label, dates)
        discard(superseded_df)
        table.history.clean_up(keep_labels=False)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if table.has_batch(batch):
            # Spark commits the state only if every row is consumed.
            batch_df.count()
            table.append_batch(batch_df, batch)
            return
        observation = Observation()
        dates = collect_set(when(col("seenBefore"), col("dates").cast("array<string>")))
        observed_df = batch_df.observe(
            observation, array_distinct(flatten(dates)).alias("dates")
        )
        with table.appending_batch(observed_df, batch) as staged_df:
            if (candidate_dates := observation.get["dates"]) and not table.history.find(
                batch.label
            ):
                delete_superseded(staged_df, candidate_dates, batch.label)

    order_cols = ("kafka_timestamp", *POSITION_COLUMNS)
    deduplicated_df = (
        to_silver(to_bronze(log.stream()), keep=order_cols)
        .withColumn("batchTime", current_timestamp())
        .groupBy("eventId")
        .agg(
            F.min(struct(*order_cols, "batchTime", *SILVER_SCHEMA.names[1:])).alias(
                "first"
            ),
            F.max("batchTime").alias("now"),
            (F.min("batchTime") < F.max("batchTime")).alias("seenBefore"),
            collect_set("clickDate").alias("dates"),
        )
        .filter(col("first.batchTime") == col("now"))
        .select("eventId", "first.*", "seenBefore", "dates")
    )
    writer = lake.stream_writer(deduplicated_df, "first_arrivals", trigger)
    return start_update_stream(writer, process_batch, reads_once=True)


def repeat_flags(lake: Lake) -> Table:
    """Return the table of clicks that follow the same user's click on the same ad within a minute."""
    return lake.table("repeat_flags", _AD_CLICK_LAYOUT)


def start_repeat_flags(
    log: ClickLog, lake: Lake, trigger: str = "1 minute"
) -> StreamingQuery:
    """Start the stream that maintains `repeat_flags`.

    A late-arriving click can turn one processed much earlier into a repeat, so Spark's state store
    keeps a compact record of every click, and a batch looks up only its own users, ads and minutes.
    New clicks never invalidate a flag, so the table is append-only.
    """
    fields = (*ESSENTIAL_FIELDS, "userId", "adId")
    clicks_df = to_silver(to_bronze(log.stream()), POSITION_COLUMNS, fields).dropna(
        subset=["userId", "adId"]
    )
    flags_df = find_new_repeat_clicks(clicks_df, current_timestamp()).withColumn(
        "utcDate", utc_date("clickTS")
    )
    writer = lake.stream_writer(flags_df, "repeat_flags", trigger)
    return start_update_stream(writer, repeat_flags(lake).append_batch)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into silver and return the rejected messages with their reasons."""
    lake = Lake.scratch(spark)
    start_silver_with_quarantine(
        open_log(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return quarantine(lake).read().drop("arrivalDate")


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a deduplicated silver table, keeping each event's earliest arrival."""
    lake = Lake.scratch(spark)
    start_first_arrivals(
        open_log(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return first_arrivals(lake).read()


def stream_repeat_click_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streamed clicks that follow the same user's click on the same ad within a minute."""
    lake = Lake.scratch(spark)
    start_repeat_flags(
        open_log(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return repeat_flags(lake).read().drop("utcDate")
