"""Sessionize each user's clicks by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from clickstrata.functions.times import floor_time

SESSION_GAP = timedelta(minutes=30)


def build_partial_sessions(
    clicks: DataFrame,
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Pre-aggregate clicks per user, time bucket of length `gap` and any additional `by` columns.

    Clicks in one bucket always belong to the same session. After this step, a user's row count
    depends on the time span covered rather than on their click volume.
    """
    return (
        clicks.filter(col("userId").isNotNull())
        .groupBy("userId", floor_time("clickTS", gap).alias("bucket"), *by)
        .agg(
            F.min("clickTS").alias("sessionStart"),
            F.max("clickTS").alias("sessionEnd"),
            count("*").alias("clickCount"),
            *measures,
        )
        .drop("bucket")
    )


def join_pieces(
    pieces: DataFrame, measures: Sequence[Column] = (), gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each user's partial or complete sessions that overlap or are at most `gap` apart."""
    window = Window.partitionBy("userId").orderBy("sessionStart")
    max_prev_end = F.max("sessionEnd").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn("opens", col("sessionStart") > max_prev_end + gap)
        .withColumn("session", count_if("opens").over(window))
        .groupBy("userId", "session")
        .agg(
            F.min("sessionStart").alias("sessionStart"),
            F.max("sessionEnd").alias("sessionEnd"),
            F.sum("clickCount").alias("clickCount"),
            *measures,
        )
        .drop("session")
    )
