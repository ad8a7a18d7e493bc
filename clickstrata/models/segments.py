"""Segment users by the time of day and device of their clicks."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    when,
)

from clickstrata.sources.datasets import read_history
from clickstrata.sources.scratch import materialize

DEVICES = ("mobile", "desktop", "tablet")
HOURS_PER_DAYPART = 6

# k-means can converge to a poor local optimum. Restart with a new seed while the fraction of
# unexplained variance exceeds this threshold.
_ACCEPTED_SPREAD = 1 / 3
_MAX_STARTS = 5


def build_click_profiles(clicks: DataFrame) -> DataFrame:
    """Return each user's clickCount and `profile`: share of clicks per UTC daypart and device."""
    daypart = floor(hour("clickTS") / HOURS_PER_DAYPART)
    conditions = [daypart == part for part in range(24 // HOURS_PER_DAYPART)]
    conditions += [col("device") == device for device in DEVICES]
    profile = array([count_if(condition) / count("*") for condition in conditions])
    by_user = clicks.dropna(subset="userId").groupBy("userId")
    return by_user.agg(count("*").alias("clickCount"), profile.alias("profile"))


def segment_users(clicks: DataFrame, n_segments: int = 8) -> DataFrame:
    """Return each user's clickCount and `segment`, assigned by k-means over click profiles.

    Most users have few clicks, so many share the same profile. Fitting on distinct profiles
    weighted by user count gives the same centroids at a much lower cost.
    """
    users = materialize(build_click_profiles(clicks))
    features = array_to_vector(col("profile")).alias("features")
    profiles = materialize(users.groupBy("profile").count())
    sample_profiles = sorted(row.profile for row in profiles.take(n_segments + 1))
    if len(sample_profiles) <= n_segments:
        # With no more distinct profiles than segments, each profile gets its own segment.
        segment_cases = [
            when(users.profile == lit(profile), i)
            for i, profile in enumerate(sample_profiles)
        ]
        assigned = users.withColumn("segment", coalesce(*segment_cases, lit(0)))
    else:
        model = _fit_kmeans(profiles.select(features, "count"), n_segments)
        assigned = model.transform(users.select("*", features))
    return assigned.select("userId", "clickCount", "segment")


def _fit_kmeans(profiles: DataFrame, n_segments: int) -> KMeansModel:
    features = col("features")
    weight = col("count")
    norms, mean, n_users = profiles.agg(
        Summarizer.normL2(features, weight),
        Summarizer.mean(features, weight),
        F.sum(weight),
    ).first()
    total_sum_of_squares = norms.dot(norms) - n_users * mean.dot(mean)
    kmeans = KMeans(
        k=n_segments, weightCol="count", predictionCol="segment", maxIter=50, tol=5e-3
    )
    models = []
    for seed in range(_MAX_STARTS):
        models.append(kmeans.setSeed(seed).fit(profiles))
        if models[-1].summary.trainingCost <= _ACCEPTED_SPREAD * total_sum_of_squares:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the time of day and device of their clicks."""
    return segment_users(read_history(spark, data_dir))
