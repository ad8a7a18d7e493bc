"""User erasure: physically delete users' clicks from the silver and bronze data files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, when

from clickstrata.functions.payloads import parse_payload
from clickstrata.functions.times import utc_date
from clickstrata.plans.retired import retire_events
from clickstrata.sources.datasets import create_lake_with_history, read_table
from clickstrata.sources.history import CURRENT_ONLY, DeletionIncomplete
from clickstrata.sources.lake import Lake
from clickstrata.sources.plain import PlainFolder
from clickstrata.sources.scratch import discard, materialize, stepwise
from clickstrata.sources.tables import Table


def erase_users(requests: DataFrame, lake: Lake) -> DataFrame:
    """Erase every userId in `requests` from silver and bronze. Stop both layers' streams first.

    Only the silver partitions containing those users are rewritten. Bronze is unpartitioned, so
    any match triggers a full rewrite. Returns erasedRows and keptRows per layer and day.

    Superseded files are deleted if this run wrote them. If an earlier run did, every call raises
    `DeletionIncomplete` with their folders until they are removed.
    """
    users = materialize(requests.select("userId").dropna().distinct())
    with lake.silver.rewriting(), lake.bronze.rewriting(), stepwise(lake.spark):
        report = _erase_from_silver(lake.silver, users)
        report = report.union(_erase_from_bronze(lake.bronze, users))
    histories = lake.silver.history, lake.bronze.history
    if remaining := [
        folder for history in histories for folder in history.clean_up(CURRENT_ONLY)
    ]:
        raise DeletionIncomplete(remaining)
    return report


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the clicks of users who requested erasure, and report what was removed."""
    lake = create_lake_with_history(spark, data_dir)
    lake.bronze.append(read_table(spark, data_dir, "bronze_archive"))
    return erase_users(read_table(spark, data_dir, "erasure_requests"), lake)


def _erase_from_silver(silver: Table, users: DataFrame) -> DataFrame:
    day = col("clickDate")
    clicks = silver.read()
    matched_events = materialize(
        clicks.join(users, "userId", "left_semi").select("eventId", day)
    )
    erased_counts = _materialize_daily_counts(matched_events, day)
    if dates := silver.layout.partitions_of(
        erased_counts.withColumnRenamed("day", "clickDate")
    ):
        affected = clicks.filter(silver.layout.within(dates))
        retire_events(matched_events, silver)
        silver.publish(affected.join(users, "userId", "left_anti"), "erasure", dates)
    discard(matched_events)
    return _build_erasure_report(
        "silver", erased_counts, _count_rows_per_day(silver.read(), day)
    )


def _erase_from_bronze(bronze: PlainFolder, users: DataFrame) -> DataFrame:
    """Erase the messages of `users` from bronze and return the erasure report.

    The existence check stops at the first match; the rewrite finds the rest.
    """
    day = utc_date("kafka_timestamp")
    messages = bronze.read().select(
        "*", inline(array(parse_payload("raw_json", ["userId"])))
    )
    if messages.join(users, "userId", "left_semi").isEmpty():
        erased_counts = _count_rows_per_day(messages.limit(0), day)
    else:
        draft = bronze.draft(
            _flag_erased_messages(messages, users), "erased", "erasure"
        )
        erased_counts = _materialize_daily_counts(draft.aside, day)
        # Write a zero-row file so the folder stays readable by path if no messages remain.
        bronze.publish(messages.limit(0), draft=draft)
    return _build_erasure_report(
        "bronze", erased_counts, _count_rows_per_day(bronze.read(), day)
    )


def _flag_erased_messages(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Add an `erased` flag. Flagged rows keep only their timestamp, so no user data is copied."""
    joined = messages.join(users.withColumn("asked", lit(True)), "userId", "left")
    is_erased = col("asked").isNotNull()
    content_columns = (name for name in messages.columns if name != "kafka_timestamp")
    redacted_columns = {name: when(~is_erased, col(name)) for name in content_columns}
    return joined.withColumns(redacted_columns | {"erased": is_erased})


def _materialize_daily_counts(erased_rows: DataFrame, day: Column) -> DataFrame:
    """Eagerly count `erased_rows` per day, before their source files are deleted."""
    return materialize(_count_rows_per_day(erased_rows, day))


def _count_rows_per_day(df: DataFrame, day: Column) -> DataFrame:
    return df.groupBy(day.alias("day")).count()


def _build_erasure_report(
    layer: str, erased_counts: DataFrame, kept_counts: DataFrame
) -> DataFrame:
    counts = erased_counts.toDF("day", "erasedRows").join(
        kept_counts.toDF("day", "keptRows"), "day", "full"
    )
    return counts.select(lit(layer).alias("layer"), "*").fillna(0)
