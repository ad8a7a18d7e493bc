"""Click transformations from request to bronze, silver and gold, shared by batch and streaming."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    inline,
    lit,
    struct,
    when,
)

from clickstrata.functions.payloads import (
    MALFORMED,
    encode_click,
    parse_payload,
    parse_request,
    utf8_text,
)
from clickstrata.functions.times import floor_time, format_iso_timestamp, utc_date
from clickstrata.schemas import CLICK_FIELDS, POSITION_COLUMNS

GOLD_WINDOW = timedelta(minutes=5)

# Payload fields needed to validate a click. Campaign totals need only these.
ESSENTIAL_FIELDS = ("eventId", "campaignId", "eventTime", "cost")

# Columns that must be non-null in a valid click.
REQUIRED_COLUMNS = ("eventId", "campaignId", "clickTS", "clickDate", "revenue")

_ADDITIVE_MEASURES = ("clickCount", "totalRevenue", "finiteRevenue")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the JSON in `body` into a `click` struct, which is null for rejected requests.

    Without a `body` column, the click fields are read from columns, any of which may be missing.
    """
    if "body" in requests.columns:
        return requests.withColumn("click", explode(array(parse_request(col("body")))))
    missing = {
        field: lit(None) for field in CLICK_FIELDS if field not in requests.columns
    }
    click = struct([col(field).cast("string").alias(field) for field in CLICK_FIELDS])
    return requests.withColumns(missing).withColumn("click", click)


def to_messages(requests: DataFrame) -> DataFrame:
    """Convert `parse_requests` output to log messages with null keys, dropping rejected requests.

    The sender's eventTime is overwritten with `received_at`, or the current time if that column
    is absent. For logs that do not assign offsets, the offset is `request_id`, or null if absent.
    Nothing is validated here: the log stores the submitted values, and silver validates them.
    """
    received_at = (
        col("received_at") if "received_at" in requests.columns else current_timestamp()
    )
    offset = col("request_id") if "request_id" in requests.columns else lit(None)
    timestamped_click = col("click").withField(
        "eventTime", format_iso_timestamp(received_at)
    )
    return requests.filter(col("click").isNotNull()).select(
        lit(None).cast("binary").alias("key"),
        encode_click(timestamped_click).alias("value"),
        offset.cast("long").alias("offset"),
        received_at.alias("timestamp"),
    )


def to_bronze(messages: DataFrame) -> DataFrame:
    """Convert log messages to bronze rows: log position, timestamp, and key and value as text."""
    return messages.select(
        *POSITION_COLUMNS,
        col("timestamp").alias("kafka_timestamp"),
        utf8_text("key").alias("kafka_key"),
        utf8_text("value").alias("raw_json"),
    )


def with_typed_columns(clicks: DataFrame) -> DataFrame:
    """Add clickTS, clickDate and revenue, each null if its cast fails.

    clickDate is the date as the sender wrote it, which may differ from the UTC date of clickTS.
    """
    return clicks.withColumns(
        {
            "clickTS": col("eventTime").try_cast("timestamp"),
            "clickDate": col("eventTime").try_cast("date"),
            "revenue": col("cost").try_cast("double"),
        }
    )


def is_valid(required_cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return the silver validity predicate for typed clicks: all `required_cols` are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in required_cols))


def parse_clicks(
    bronze: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = CLICK_FIELDS
) -> DataFrame:
    """Parse and cast `fields` of every bronze row, valid or not, passing through `keep` columns.

    The payload is parsed inside a generator. In a plain projection, the optimizer would inline
    the parser into each downstream filter and parse every message several times.
    """
    return with_typed_columns(
        bronze.select(*keep, inline(array(parse_payload("raw_json", fields))))
    )


def to_silver(
    bronze: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = CLICK_FIELDS
) -> DataFrame:
    """Return the valid clicks in `bronze`, including duplicates and late arrivals."""
    return parse_clicks(bronze, keep, fields).filter(is_valid())


def validate_messages(
    bronze: DataFrame, fields: Sequence[str] = CLICK_FIELDS
) -> DataFrame:
    """Parse bronze rows and add the silver rejection `reason`, which is null for valid clicks."""
    parsed = parse_clicks(
        bronze, (*POSITION_COLUMNS, "kafka_timestamp", "raw_json"), (*fields, MALFORMED)
    )
    payload = col("raw_json")
    reason = (
        when(is_valid(), None)
        .when(payload.isNull() | (payload == ""), "no_payload")
        .when(col(MALFORMED).isNotNull() | ~payload.contains("{"), "not_object")
        .when(col("eventId").isNull(), "no_event_id")
        .when(col("campaignId").isNull(), "no_campaign_id")
        .when(col("clickTS").isNull() | col("clickDate").isNull(), "bad_time")
        .otherwise("bad_cost")
    )
    return parsed.withColumn("reason", reason).drop(MALFORMED)


def window_start(duration: timedelta = GOLD_WINDOW) -> Column:
    """Return windowStart, the start of the epoch-aligned tumbling window containing the click."""
    return floor_time("clickTS", duration).alias("windowStart")


def window_end(duration: timedelta = GOLD_WINDOW) -> Column:
    """Return windowEnd, the exclusive end of the window that begins at windowStart."""
    return (col("windowStart") + duration).alias("windowEnd")


def gold_measures() -> list[Column]:
    """Return the aggregate expressions for clickCount and totalRevenue."""
    return [count("*").alias("clickCount"), F.sum("revenue").alias("totalRevenue")]


def to_gold(
    clicks: DataFrame, by: Sequence[str] = (), duration: timedelta = GOLD_WINDOW
) -> DataFrame:
    """Count clicks and sum revenue per campaign, window and any additional `by` columns."""
    totals = clicks.groupBy("campaignId", window_start(duration), *by).agg(
        *gold_measures()
    )
    return totals.select(
        "campaignId",
        "windowStart",
        window_end(duration),
        "clickCount",
        "totalRevenue",
        *by,
    )


def add_up_gold(partial_totals: DataFrame) -> DataFrame:
    """Merge each window's partial aggregates by summing their clicks and revenue."""
    columns = partial_totals.columns
    sums = [
        F.sum(column).alias(column)
        for column in columns
        if column in _ADDITIVE_MEASURES
    ]
    group_cols = [column for column in columns if column not in _ADDITIVE_MEASURES]
    return partial_totals.groupBy(group_cols).agg(*sums).select(*columns)


def with_window_date(gold: DataFrame) -> DataFrame:
    """Add windowDate, the UTC date of windowStart."""
    return gold.withColumn("windowDate", utc_date("windowStart"))
