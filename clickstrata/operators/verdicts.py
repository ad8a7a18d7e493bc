"""Derive per-user labels from manual bot reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each user's latest verdict (`label`) and earliest verdict time (`firstDecided`).

    Undecided reviews, where `is_bot` is null, are ignored.
    """
    return (
        reviews.dropna(subset="is_bot")
        .groupBy("userId")
        .agg(
            max_by("is_bot", struct("reviewed_at", "review_id")).alias("label"),
            F.min("reviewed_at").alias("firstDecided"),
        )
    )
