"""Forecast hourly clicks as each campaign's recent level times a shared weekly seasonality."""

from datetime import UTC, datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    timestamp_add,
    unix_micros,
    zeroifnull,
)

from clickstrata.functions.times import HOUR, to_micros
from clickstrata.sources.datasets import read_history
from clickstrata.sources.scratch import materialize

WEEK_HOURS = 7 * 24

# Hourly click counts are capped at this factor times (campaign mean + 1).
_SPIKE_FACTOR = 3

# An hour's weight in the level estimate decays exponentially with a one-week half-life.
_HALF_LIFE_HOURS = WEEK_HOURS


def forecast_week(
    clicks: DataFrame, start: datetime, training_weeks: int = 3
) -> DataFrame:
    """Return forecast and actual clicks per campaign for each hour of the week from `start`.

    The model is fitted on the `training_weeks` before `start`, and only campaigns with clicks in
    that window get a forecast. Spikes are treated as one-off outliers and capped before fitting.
    """
    training_start = start - timedelta(weeks=training_weeks)
    start_micros = unix_micros(lit(start))
    hour_offset = floor((unix_micros("clickTS") - start_micros) / to_micros(HOUR)).cast(
        "int"
    )
    hourly_counts = materialize(
        clicks.filter(
            (col("clickTS") >= training_start)
            & (col("clickTS") < start + timedelta(weeks=1))
        )
        .groupBy("campaignId", hour_offset.alias("hour"))
        .count()
    )
    campaign_mean = F.sum("count").over(Window.partitionBy("campaignId")) / (
        training_weeks * WEEK_HOURS
    )
    training = hourly_counts.filter(col("hour") < 0).withColumn(
        "damped", least("count", _SPIKE_FACTOR * (campaign_mean + 1))
    )

    seasonality = _estimate_weekly_seasonality(training)
    past_hours = np.arange(-training_weeks * WEEK_HOURS, 0)
    exposure = float(
        seasonality[past_hours % WEEK_HOURS] @ 2 ** (past_hours / _HALF_LIFE_HOURS)
    )
    weighted_clicks = F.sum(col("damped") * F.pow(2, col("hour") / _HALF_LIFE_HOURS))
    levels = training.groupBy("campaignId").agg(
        (weighted_clicks / exposure).alias("level")
    )

    forecast_hours = levels.select(
        "*", posexplode(lit(seasonality)).alias("hour", "factor")
    )
    return forecast_hours.join(hourly_counts, ["campaignId", "hour"], "left").select(
        "campaignId",
        timestamp_add("HOUR", "hour", lit(start)).alias("hourStart"),
        zeroifnull("count").alias("actualClicks"),
        (col("level") * col("factor")).alias("forecastClicks"),
    )


def _estimate_weekly_seasonality(training: DataFrame) -> np.ndarray:
    """Return a factor for each hour of the week: day-of-week factor times hour-of-day factor."""
    totals = training.groupBy(pmod("hour", lit(WEEK_HOURS))).agg(F.sum("damped"))
    traffic = np.ones(WEEK_HOURS)
    for hour, clicks in totals.collect():
        traffic[hour] += clicks
    relative_traffic = traffic.reshape(7, 24) / traffic.mean()
    return np.outer(
        relative_traffic.mean(axis=1), relative_traffic.mean(axis=0)
    ).ravel()


def campaign_click_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 3, 9, tzinfo=UTC),
) -> DataFrame:
    """Forecast each campaign's hourly clicks for one week, alongside the actual counts."""
    return forecast_week(read_history(spark, data_dir), start)
