"""Full rebuilds and date-range backfills of gold from silver."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clickstrata.functions.times import DAY
from clickstrata.operators.layers import (
    add_up_gold,
    to_bronze,
    to_gold,
    to_silver,
    with_window_date,
)
from clickstrata.plans.expiry import (
    EXPIRED_TOTALS,
    expire_silver,
    expired_totals,
    read_unexpired_clicks,
)
from clickstrata.plans.intake import ingest
from clickstrata.schemas import CAMPAIGN_WINDOW_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from clickstrata.sources.batches import AVAILABLE_NOW
from clickstrata.sources.datasets import (
    attach_history,
    create_lake_with_history,
    open_log,
    read_history,
    read_click_requests,
)
from clickstrata.sources.history import CURRENT_ONLY
from clickstrata.sources.lake import SILVER_LAYOUT, Lake
from clickstrata.sources.layout import Layout
from clickstrata.sources.plain import PlainFolder
from clickstrata.sources.tables import Table
from clickstrata.streaming.layers import start_layers, start_silver


def rebuild_gold(lake: Lake, clicks: DataFrame | None = None) -> None:
    """Overwrite gold with the totals of `clicks` in a single commit.

    Defaults to the lake's full silver history, including the totals saved from expired
    partitions, so a rebuild loses no historical data.
    """
    if clicks is not None:
        totals = to_gold(clicks)
    elif lake.has(EXPIRED_TOTALS):
        totals = add_up_gold(
            to_gold(read_unexpired_clicks(lake)).union(expired_totals(lake))
        )
    else:
        totals = to_gold(lake.silver.read())
    lake.gold.publish(totals)


def gold_with_expired_clicks(lake: Lake) -> DataFrame:
    """Return gold with `expiredClicks`, each window's count of clicks expired from silver."""
    join_keys = CAMPAIGN_WINDOW_SCHEMA.names
    expired = (
        expired_totals(lake)
        .groupBy(join_keys)
        .agg(F.sum("clickCount").alias("expiredClicks"))
    )
    return lake.gold.read().join(expired, join_keys, "left").fillna(0, "expiredClicks")


def rebuild_gold_folder(silver_path: str, gold: PlainFolder) -> None:
    """Overwrite the `gold` folder with the totals of a silver folder, bypassing the catalog."""
    gold.publish(to_gold(gold.spark.read.schema(SILVER_SCHEMA).parquet(silver_path)))
    gold.history.clean_up(CURRENT_ONLY)


def backfill_gold(
    gold: Table, clicks: DataFrame, start_date: date, end_date: date
) -> None:
    """Recompute only the gold date partitions from `start_date` to `end_date`, inclusive.

    Clicks are filtered on clickTS, since a click's partition may be a day off its UTC date.
    Parquet statistics still allow files far outside the range to be skipped.
    """
    start_ts, end_ts = (
        lit(day).cast("timestamp") for day in (start_date, end_date + DAY)
    )
    in_range = clicks.filter((col("clickTS") >= start_ts) & (col("clickTS") < end_ts))
    dates = [
        str(start_date + days * DAY) for days in range((end_date - start_date).days + 1)
    ]
    gold.publish(with_window_date(to_gold(in_range)), partitions=dates)


def find_restated_windows(
    old_gold: DataFrame, new_gold: DataFrame, cutoff_ts: Column
) -> DataFrame:
    """Return old and new totals for windows that ended by `cutoff_ts` but gained clicks."""

    def get_closed_windows(gold: DataFrame, prefix: str) -> DataFrame:
        return gold.filter(col("windowEnd") <= cutoff_ts).withColumnsRenamed(
            {"clickCount": f"{prefix}ClickCount", "totalRevenue": f"{prefix}Revenue"}
        )

    join_keys = CAMPAIGN_WINDOW_SCHEMA.names
    return (
        get_closed_windows(new_gold, "new")
        .join(get_closed_windows(old_gold, "old"), join_keys, "left")
        .filter(col("newClickCount") > coalesce("oldClickCount", lit(0)))
        .select(
            *join_keys, "oldClickCount", "newClickCount", "oldRevenue", "newRevenue"
        )
    )


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold table: clicks and revenue per campaign and five-minute window."""
    lake = Lake.scratch(spark)
    rebuild_gold(lake, attach_history(lake, data_dir))
    return lake.gold.read()


def gold_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver as a date-partitioned folder and rebuild a gold folder from it."""
    lake = Lake.scratch(spark)
    silver_path = lake.path("silver_folder")
    gold = lake.plain_folder("gold_folder", Layout(GOLD_SCHEMA))
    SILVER_LAYOUT.writer(read_history(spark, data_dir), rebalance=False).save(
        silver_path
    )
    rebuild_gold_folder(silver_path, gold)
    return spark.read.parquet(gold.path)


def requests_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: ingest click requests, load bronze and silver, build gold."""
    lake = Lake.scratch(spark)
    ingest(read_click_requests(spark, data_dir), lake.log)
    start_layers(lake.log, lake, AVAILABLE_NOW).wait()
    rebuild_gold(lake)
    return lake.gold.read()


def gold_late_click_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold after streaming the log into silver, and list the past windows that changed."""
    lake = create_lake_with_history(spark, data_dir)
    log = open_log(spark, data_dir)
    rebuild_gold(lake)
    start_silver(log, lake, AVAILABLE_NOW).awaitTermination()
    rebuild_gold(lake)
    old_gold, new_gold = map(lake.gold.read_version, lake.gold.history.versions())
    return find_restated_windows(
        old_gold, new_gold, log.read().agg(F.min("timestamp")).scalar()
    )


def gold_date_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 3, 14),
    end_date: date = date(2026, 3, 17),
) -> DataFrame:
    """Append the log's clicks to silver and backfill gold from `start_date` through `end_date`."""
    lake = create_lake_with_history(spark, data_dir)
    lake.dated_gold.publish(with_window_date(to_gold(lake.silver.read())))
    lake.silver.append(to_silver(to_bronze(open_log(spark, data_dir).read())))
    backfill_gold(lake.dated_gold, lake.silver.read(), start_date, end_date)
    return lake.dated_gold.read()


def silver_retention(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 3, 2)
) -> DataFrame:
    """Expire silver before `cutoff_date`, rebuild gold, and return it with expired click counts."""
    lake = create_lake_with_history(spark, data_dir)
    expire_silver(lake, cutoff_date)
    rebuild_gold(lake)
    return gold_with_expired_clicks(lake)
