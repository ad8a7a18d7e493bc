"""Restatements: propagate corrections to gold and report the changes for credit notes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from clickstrata.functions.money import MONEY_TYPE, to_decimal_amount
from clickstrata.functions.times import utc_date
from clickstrata.operators.layers import to_gold, with_window_date
from clickstrata.plans.silver import apply_corrections
from clickstrata.sources.datasets import create_lake_with_history, read_table
from clickstrata.sources.lake import Lake


def restate_gold(corrections: DataFrame, lake: Lake) -> DataFrame:
    """Apply `corrections` to silver and recompute the affected partitions of `lake.dated_gold`.

    Returns old and new click counts and exact revenue for each campaign and UTC day that changed.
    """
    gold = lake.dated_gold
    changes = apply_corrections(corrections, lake.silver).withColumn(
        "day", utc_date("clickTS")
    )
    affected_dates = gold.layout.partitions_of(
        changes.withColumnRenamed("day", "windowDate")
    )
    clicks = lake.silver.read().withColumn("windowDate", utc_date("clickTS"))
    clicks = clicks.filter(gold.layout.within(affected_dates)).withColumnRenamed(
        "windowDate", "day"
    )
    gold.publish(with_window_date(to_gold(clicks)), "corrections", affected_dates)

    keys = ["campaignId", "day"]
    signed = changes.withColumn("revenue", col("sign") * col("revenue"))
    deltas = signed.groupBy(keys).agg(
        F.sum("sign").alias("clickChange"), _sum_exact_revenue("revenueChange")
    )
    new_totals = clicks.groupBy(keys).agg(
        F.count("*").alias("count"), _sum_exact_revenue("total")
    )
    count = zeroifnull("count")
    revenue = zeroifnull("total").cast(MONEY_TYPE)
    return (
        deltas.filter((col("clickChange") != 0) | (col("revenueChange") != 0))
        .join(new_totals, keys, "left")
        .select(
            *keys,
            (count - col("clickChange")).alias("oldClickCount"),
            count.alias("newClickCount"),
            "clickChange",
            (revenue - col("revenueChange")).cast(MONEY_TYPE).alias("oldRevenue"),
            revenue.alias("newRevenue"),
            "revenueChange",
        )
    )


def gold_corrections_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct silver and gold, and report how each campaign's daily clicks and revenue changed."""
    lake = create_lake_with_history(spark, data_dir)
    lake.dated_gold.publish(with_window_date(to_gold(lake.silver.read())))
    return restate_gold(read_table(spark, data_dir, "click_corrections"), lake)


def _sum_exact_revenue(name: str) -> Column:
    return zeroifnull(F.sum(to_decimal_amount())).cast(MONEY_TYPE).alias(name)
