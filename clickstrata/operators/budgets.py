"""Attribute clicks to their campaign's daily budget."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickstrata.functions.money import to_decimal_amount, is_billable
from clickstrata.functions.times import local_date, zone_or_utc


def get_budgeted_clicks(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the billable clicks of campaigns that have a daily budget.

    Adds the campaign's `daily_budget`, the click's `localDate` in the campaign's time zone, and
    its exact decimal `amount`.
    """
    budgets = campaigns.filter(col("daily_budget").isNotNull()).select(
        "campaignId", "daily_budget", zone_or_utc("time_zone").alias("zone")
    )
    return (
        clicks.filter(is_billable())
        .join(budgets, "campaignId")
        .withColumns(
            {"localDate": local_date("clickTS", "zone"), "amount": to_decimal_amount()}
        )
        .drop("zone")
    )
