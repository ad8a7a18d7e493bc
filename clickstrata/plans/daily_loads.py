"""Incremental daily loads into gold, producing one table version per arrival date."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clickstrata.functions.times import utc_date
from clickstrata.operators.layers import (
    ESSENTIAL_FIELDS,
    add_up_gold,
    is_valid,
    parse_clicks,
    to_bronze,
    to_gold,
)
from clickstrata.schemas import GOLD_SCHEMA
from clickstrata.sources.datasets import open_log, read_history
from clickstrata.sources.folded import MergeOnReadTable
from clickstrata.sources.history import Version
from clickstrata.sources.lake import Lake
from clickstrata.sources.scratch import discard, materialize


def merged_gold(lake: Lake) -> MergeOnReadTable:
    """Return the gold table for daily loads.

    It is merge-on-read because late clicks update a few windows on each of many dates.
    """
    return lake.folded_table("merged_gold", GOLD_SCHEMA, add_up_gold)


def seed_gold(clicks: DataFrame, lake: Lake) -> Version:
    """Initialize `merged_gold` with the totals of the `clicks` that predate the daily loads."""
    return merged_gold(lake).upsert(to_gold(clicks), "seed")


def merge_daily_loads(bronze: DataFrame, lake: Lake) -> list[Version]:
    """Merge the valid clicks of `bronze` into `merged_gold`, one version per arrival date.

    Each version is labelled with its date, and previously merged dates are skipped, so pass
    only complete days. Messages are parsed once; each load then processes only window totals.
    """
    gold = merged_gold(lake)
    # Keep invalid messages for now, so that a day without valid clicks still gets a version.
    messages = parse_clicks(bronze, ["kafka_timestamp"], ESSENTIAL_FIELDS).withColumns(
        {"arrival": utc_date("kafka_timestamp"), "valid": is_valid()}
    )
    totals = materialize(to_gold(messages, by=["arrival", "valid"]), by="arrival")
    versions = []
    for (arrival_date,) in sorted(totals.select("arrival").distinct().collect()):
        daily_totals = totals.filter(col("valid") & (col("arrival") == arrival_date))
        versions.append(
            gold.upsert(daily_totals.select(*GOLD_SCHEMA.names), str(arrival_date))
        )
    discard(totals)
    gold.fold_if_due()
    return versions


def campaign_totals_by_version(
    gold: MergeOnReadTable, versions: Sequence[Version]
) -> DataFrame:
    """Return per-campaign totals for each of the stored daily `versions` of `gold`."""

    def with_version_date(df: DataFrame, label: str | None) -> DataFrame:
        return df.withColumn("versionDate", lit(label).cast("date"))

    snapshots = (
        with_version_date(gold.read_version(version), version.label)
        for version in versions
    )
    return (
        reduce(
            lambda acc, df: acc.union(df),
            snapshots,
            with_version_date(gold.read().limit(0), None),
        )
        .groupBy("versionDate", "campaignId")
        .agg(
            count("*").alias("windowCount"),
            F.sum("clickCount").alias("clickCount"),
            F.sum("totalRevenue").alias("totalRevenue"),
        )
    )


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed gold from the stored clicks, then incrementally merge each day of the log."""
    lake = Lake.scratch(spark)
    seed_gold(read_history(spark, data_dir), lake)
    merge_daily_loads(to_bronze(open_log(spark, data_dir).read()), lake)
    return merged_gold(lake).read()


def gold_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a gold version for each day of the log, and return each version's totals."""
    lake = Lake.scratch(spark)
    versions = merge_daily_loads(to_bronze(open_log(spark, data_dir).read()), lake)
    return campaign_totals_by_version(merged_gold(lake), versions)
