"""Data quality checks on the click log and the layers derived from it."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from clickstrata.functions.payloads import payload_keys
from clickstrata.functions.times import DAY, HOUR, MINUTE, to_micros, utc_date
from clickstrata.operators.layers import ESSENTIAL_FIELDS, to_bronze, to_silver
from clickstrata.operators.offsets import find_offset_anomalies
from clickstrata.plans.gold import rebuild_gold
from clickstrata.schemas import CLICK_FIELDS
from clickstrata.sources.datasets import open_log, read_table
from clickstrata.sources.lake import Lake
from clickstrata.sources.scratch import materialize

# Exclusive upper bounds. A delay falls in the first matching bucket, or in 'older' if none match.
DELAY_BUCKETS = {
    "early": timedelta(seconds=-1),
    "under_15s": timedelta(seconds=15),
    "under_5m": 5 * MINUTE,
    "under_1h": HOUR,
    "under_1d": DAY,
}


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Compare valid click counts across layers per campaign and UTC day, and flag lagging layers."""

    def select_layer_counts(
        df: DataFrame, timestamp_col: str, click_count: Column, layer: str
    ) -> DataFrame:
        return df.select(
            "campaignId", utc_date(timestamp_col).alias("day"), click_count.alias(layer)
        )

    bronze_clicks = to_silver(bronze, fields=ESSENTIAL_FIELDS)
    layer_counts = (
        select_layer_counts(bronze_clicks, "clickTS", lit(1), "bronze")
        .unionByName(
            select_layer_counts(silver, "clickTS", lit(1), "silver"),
            allowMissingColumns=True,
        )
        .unionByName(
            select_layer_counts(gold, "windowStart", gold.clickCount, "gold"),
            allowMissingColumns=True,
        )
    )
    totals = [
        zeroifnull(F.sum(layer)).alias(f"{layer}Clicks")
        for layer in ("bronze", "silver", "gold")
    ]
    status = (
        when(col("silverClicks") < col("bronzeClicks"), "silver_behind")
        .when(col("goldClicks") < col("silverClicks"), "gold_behind")
        .otherwise("ok")
    )
    return (
        layer_counts.groupBy("campaignId", "day")
        .agg(*totals)
        .withColumn("status", status)
    )


def count_payload_fields(bronze: DataFrame) -> DataFrame:
    """Report each top-level JSON key's frequency, first and last seen times, and schema membership."""
    keys = explode(array(payload_keys("raw_json")))
    json_objects = bronze.select("kafka_timestamp", keys.alias("keys")).dropna(
        subset="keys"
    )
    # Append a null field name to every object to compute the total in the same pass.
    field_names = explode(array_append("keys", lit(None).cast("string")))
    counts = materialize(
        json_objects.withColumn("fieldName", field_names)
        .groupBy("fieldName")
        .agg(
            count("*").alias("messageCount"),
            F.min("kafka_timestamp").alias("firstSeen"),
            F.max("kafka_timestamp").alias("lastSeen"),
        )
    )
    total = counts.filter(col("fieldName").isNull()).select("messageCount").scalar()
    return counts.dropna(subset="fieldName").select(
        "fieldName",
        "messageCount",
        (col("messageCount") / total).alias("share"),
        "firstSeen",
        "lastSeen",
        col("fieldName").isin(*CLICK_FIELDS).alias("inSchema"),
    )


def count_delays(bronze: DataFrame) -> DataFrame:
    """Count valid clicks per arrival date and delay bucket, with their share of the daily total."""
    delay = unix_micros("kafka_timestamp") - unix_micros("clickTS")
    buckets = [
        when(delay < to_micros(limit), name) for name, limit in DELAY_BUCKETS.items()
    ]
    counts = (
        to_silver(bronze, ["kafka_timestamp"], ESSENTIAL_FIELDS)
        .groupBy(
            utc_date("kafka_timestamp").alias("arrivalDate"),
            coalesce(*buckets, lit("older")).alias("band"),
        )
        .agg(count("*").alias("clickCount"))
    )
    day_total = F.sum("clickCount").over(Window.partitionBy("arrivalDate"))
    return counts.withColumn("share", col("clickCount") / day_total)


def layer_reconciliation(
    spark: SparkSession,
    data_dir: str,
    gold_until: datetime = datetime(2026, 3, 26, tzinfo=UTC),
    silver_until: datetime = datetime(2026, 3, 28, tzinfo=UTC),
) -> DataFrame:
    """Load the three layers from the log with different cutoff times, and report where each lags."""
    lake = Lake.scratch(spark)
    messages = to_bronze(open_log(spark, data_dir).read())
    kafka_ts = col("kafka_timestamp")
    lake.bronze.append(messages)
    lake.silver.append(to_silver(messages.filter(kafka_ts < gold_until)))
    rebuild_gold(lake)
    lake.silver.append(
        to_silver(messages.filter((kafka_ts >= gold_until) & (kafka_ts < silver_until)))
    )
    return reconcile_layers(lake.bronze.read(), lake.silver.read(), lake.gold.read())


def bronze_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log offset ranges that are missing or duplicated in the bronze archive."""
    return find_offset_anomalies(read_table(spark, data_dir, "bronze_archive"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the JSON keys that producers send."""
    return count_payload_fields(to_bronze(open_log(spark, data_dir).read()))


def arrival_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily histogram of click arrival delays, to judge when a gold window is final."""
    return count_delays(to_bronze(open_log(spark, data_dir).read()))
