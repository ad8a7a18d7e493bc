"""End-to-end lake lifecycle: loading, all maintenance operations, and a final gold rebuild."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickstrata.plans.erasure import erase_users
from clickstrata.plans.expiry import expire_silver
from clickstrata.plans.gold import gold_with_expired_clicks, rebuild_gold
from clickstrata.plans.silver import apply_corrections, replay_bronze
from clickstrata.plans.upkeep import compact
from clickstrata.sources.batches import AVAILABLE_NOW
from clickstrata.sources.datasets import create_lake_with_history, open_log, read_table
from clickstrata.sources.lake import Lake
from clickstrata.streaming.layers import start_layers


def lake_upkeep_to_gold(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 3, 2)
) -> DataFrame:
    """Replay, stream, correct, erase, expire, compact and replay again, then rebuild gold."""
    lake = create_lake_with_history(spark, data_dir)
    lake.bronze.append(read_table(spark, data_dir, "bronze_archive"))
    corrections, erasure_requests = (
        read_table(spark, data_dir, table)
        for table in ("click_corrections", "erasure_requests")
    )
    stages = [
        lambda lake: replay_bronze(lake.bronze.read(), lake.silver),
        lambda lake: start_layers(
            open_log(spark, data_dir), lake, AVAILABLE_NOW
        ).wait(),
        lambda lake: apply_corrections(corrections, lake.silver),
        lambda lake: erase_users(erasure_requests, lake),
        lambda lake: expire_silver(lake, cutoff_date),
        lambda lake: compact(lake.silver),
        lambda lake: replay_bronze(lake.bronze.read(), lake.silver),
        rebuild_gold,
    ]
    # Like separately scheduled jobs, the stages share only persisted state.
    for stage in stages:
        stage(Lake(spark, lake.root, lake.namespace))
    return gold_with_expired_clicks(lake)
