"""Billing reports: invoices, budget pacing, billable clicks and cost outliers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc, when, zeroifnull
from pyspark.sql.types import DecimalType

from clickstrata.functions.money import MONEY_TYPE, to_decimal_amount, is_billable
from clickstrata.functions.times import MINUTE, utc_date
from clickstrata.operators.budgets import get_budgeted_clicks
from clickstrata.operators.layers import GOLD_WINDOW, window_start
from clickstrata.operators.medians import lower_medians
from clickstrata.operators.picks import deduplicate_clicks
from clickstrata.operators.throttle import aggregate_charged_clicks
from clickstrata.sources.datasets import read_history, read_table
from clickstrata.sources.scratch import materialize

_INVOICE_AMOUNT_TYPE = DecimalType(28, 2)

# Exceeds the maximum error from rounding a price to six decimal places.
_ROUNDING_TOLERANCE = 1e-5


def compute_budget_pacing(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute spend, budget exhaustion time and subsequent clicks per campaign and local day.

    exhaustedAt is the end of the first window in which the day's cumulative spend reached the
    budget. Credits later in the day do not reset it.
    """
    window_totals = (
        get_budgeted_clicks(clicks, campaigns)
        .groupBy("campaignId", "localDate", "daily_budget", window_start())
        .agg(count("*").alias("clicks"), F.sum("amount").alias("amount"))
    )
    running_window = Window.partitionBy("campaignId", "localDate").orderBy(
        "windowStart"
    )
    is_exhausted = F.sum("amount").over(running_window) >= col("daily_budget")
    clicks_after = when(
        col("windowStart") >= col("exhaustedAt"), col("clicks")
    ).otherwise(0)
    return (
        window_totals.withColumn(
            "spentBy", when(is_exhausted, col("windowStart") + GOLD_WINDOW)
        )
        .withColumn("exhaustedAt", F.min("spentBy").over(running_window))
        .groupBy("campaignId", "localDate")
        .agg(
            F.sum("amount").cast(MONEY_TYPE).alias("spend"),
            F.min("exhaustedAt").alias("exhaustedAt"),
            F.sum(clicks_after).alias("clicksAfter"),
        )
    )


def build_invoices(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sum exact amounts of deduplicated clicks per campaign and UTC month, with advertiser totals."""
    month = trunc(utc_date("clickTS"), "month").alias("month")
    line_items = (
        deduplicate_clicks(clicks)
        .groupBy("campaignId", month)
        .agg(
            count_if(is_billable()).alias("billedClicks"),
            count_if(~is_billable()).alias("unpricedClicks"),
            zeroifnull(F.sum(to_decimal_amount()))
            .cast(_INVOICE_AMOUNT_TYPE)
            .alias("amount"),
        )
    )
    has_advertiser = col("advertiserId").isNotNull()
    # Campaigns without an advertiser have no total; partition them by campaign to avoid null skew.
    invoice_window = Window.partitionBy(
        "advertiserId", "month", when(~has_advertiser, col("campaignId"))
    )
    return line_items.join(campaigns, "campaignId", "left").select(
        "campaignId",
        "month",
        "advertiserId",
        "billedClicks",
        "unpricedClicks",
        "amount",
        when(has_advertiser, F.sum("amount").over(invoice_window))
        .cast(_INVOICE_AMOUNT_TYPE)
        .alias("advertiserTotal"),
    )


def count_billable(clicks: DataFrame, cooldown: timedelta = MINUTE) -> DataFrame:
    """Compute total clicks, billable clicks and billable revenue per campaign and UTC day.

    A user's clicks on one ad are billed at most once per `cooldown`. Clicks without a user or an
    ad cannot be throttled, so they are all billed.
    """
    return (
        aggregate_charged_clicks(clicks, cooldown)
        .groupBy("campaignId", "day")
        .agg(
            F.sum("seen").alias("clickCount"),
            F.sum("clicks").alias("billableClicks"),
            F.sum("revenue").alias("billableRevenue"),
        )
    )


def find_cost_outliers(clicks: DataFrame, factor: int = 10) -> DataFrame:
    """Return clicks costing over `factor` times the exact median of their campaign's paid clicks."""
    paid_clicks = clicks.filter(is_billable() & (col("revenue") > 0))
    medians = materialize(lower_medians(paid_clicks, "campaignId", "revenue"))
    return (
        paid_clicks.join(medians, "campaignId")
        # Pre-filter on doubles to avoid the decimal cast for nearly every click.
        .filter(col("revenue") > factor * (col("median") - _ROUNDING_TOLERANCE))
        .filter(to_decimal_amount() > factor * to_decimal_amount("median"))
        .select("eventId", "campaignId", "clickTS", "revenue", "median")
        .withColumnRenamed("median", "medianRevenue")
    )


def campaign_budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each campaign exhausted its daily budget, in its own time zone."""
    return compute_budget_pacing(
        read_history(spark, data_dir), read_table(spark, data_dir, "campaigns")
    )


def advertiser_monthly_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build advertiser invoices per campaign and month using exact decimal amounts."""
    return build_invoices(
        read_history(spark, data_dir), read_table(spark, data_dir, "campaigns")
    )


def click_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clicks that cost more than ten times their campaign's median."""
    return find_cost_outliers(read_history(spark, data_dir))


def billable_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily clicks and revenue, billing at most one click a minute per user and ad."""
    return count_billable(read_history(spark, data_dir))
