"""Ingestion of click requests into the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clickstrata.functions.payloads import utf8_text
from clickstrata.operators.joins import skew_safe_join
from clickstrata.operators.layers import (
    ESSENTIAL_FIELDS,
    parse_requests,
    to_bronze,
    to_messages,
    to_silver,
)
from clickstrata.operators.picks import first_per_key
from clickstrata.sources.datasets import open_log, read_history, read_click_requests
from clickstrata.sources.lake import Lake
from clickstrata.sources.log import ClickLog
from clickstrata.sources.scratch import materialize


def ingest(requests: DataFrame, log: ClickLog) -> None:
    """Append every parseable request to `log`, timestamped with its arrival time."""
    log.publish(to_messages(parse_requests(requests)))


def ingest_new_events(
    requests: DataFrame, known_events: DataFrame, log: ClickLog
) -> DataFrame:
    """Like `ingest`, but skip eventIds that occur in `known_events` or in an earlier request.

    Returns each request's outcome: 'refused', 'known', 'repeat' or 'published'. The outcomes are
    materialized before anything is published, so `known_events` may be derived from `log`.
    """
    parsed = materialize(
        parse_requests(requests).select(
            "request_id", "received_at", "click", "click.eventId"
        )
    )
    incoming = parsed.select("eventId", "received_at", "request_id").dropna(
        subset="eventId"
    )
    deduplicated = first_per_key(incoming, "eventId", ["received_at", "request_id"])
    unmatched = deduplicated.join(
        known_events.select("eventId").distinct(), "eventId", "left_anti"
    )
    new_events = unmatched.select("eventId", col("request_id").alias("first_request"))
    outcome = (
        when(col("click").isNull(), "refused")
        .when(col("eventId").isNull(), "published")
        .when(col("first_request").isNull(), "known")
        .when(col("first_request") != col("request_id"), "repeat")
        .otherwise("published")
    )
    classified = skew_safe_join(parsed, new_events, "eventId", "left").withColumn(
        "outcome", outcome
    )
    materialized = materialize(classified)
    log.publish(to_messages(materialized.filter(col("outcome") == "published")))
    return materialized.select("request_id", "eventId", "outcome")


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the click requests into an empty log, and return the log's messages as text."""
    log = Lake.scratch(spark).log
    ingest(read_click_requests(spark, data_dir), log)
    return log.read().select(
        "topic", utf8_text("key").alias("key"), utf8_text("value").alias("value")
    )


def ingest_skip_known_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only events not already in silver or the log, and return each request's outcome."""
    log_clicks = to_silver(
        to_bronze(open_log(spark, data_dir).read()), fields=ESSENTIAL_FIELDS
    )
    known_events = (
        read_history(spark, data_dir)
        .select("eventId")
        .union(log_clicks.select("eventId"))
    )
    requests = read_click_requests(spark, data_dir)
    return ingest_new_events(requests, known_events, Lake.scratch(spark).log)
