"""Score users by how closely their click behaviour resembles that of known bots."""

import logging
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    lit,
    log,
    when,
    xxhash64,
)

from clickstrata.functions.times import HOUR, MINUTE, floor_time
from clickstrata.operators.verdicts import get_latest_verdicts
from clickstrata.sources.datasets import read_history, read_table
from clickstrata.sources.scratch import materialize

_log = logging.getLogger(__name__)


def build_behaviour_features(clicks: DataFrame) -> DataFrame:
    """Build each user's `behaviour` features: log click count and log distinct count per dimension.

    Bots repeatedly click a few ads, switch countries, and click in bursts or on a schedule. Log
    scaling lets a linear model use any ratio of these counts, such as clicks per ad. Distinct
    counts use small HyperLogLog sketches, so this takes one shuffle with fixed-size state per user.
    """
    dimensions = [
        "adId",
        "campaignId",
        "country",
        *(floor_time("clickTS", s) for s in (MINUTE, HOUR)),
    ]
    distinct_counts = [
        approx_count_distinct(xxhash64(dim), rsd=0.15) for dim in dimensions
    ]
    behaviour = array([log(count) for count in (F.count("*"), *distinct_counts)])
    return (
        clicks.dropna(subset="userId")
        .groupBy("userId")
        .agg(behaviour.alias("behaviour"))
    )


def score_users(
    clicks: DataFrame, reviews: DataFrame, test_from: datetime
) -> DataFrame:
    """Return each user's split, label and `score`, the predicted probability of being a bot.

    Users whose first verdict is at or after `test_from` are held out as the 'test' split for
    evaluation. If the training set does not contain both classes, every user scores 0.5.
    """
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(col("firstDecided") >= test_from, "test")
        .otherwise("train")
    )
    labelled = build_behaviour_features(clicks).join(
        get_latest_verdicts(reviews), "userId", "left"
    )
    users = materialize(labelled.withColumn("split", split)).withColumns(
        {
            "features": array_to_vector(col("behaviour")),
            "target": col("label").cast("double"),
        }
    )
    training = users.filter(col("split") == "train")
    if training.select("label").distinct().count() < 2:
        _log.warning(
            "the training users are not of both kinds, so everyone scores one half"
        )
        return users.select("userId", "split", "label", lit(0.5).alias("score"))
    model = LogisticRegression(
        labelCol="target", regParam=0.01, maxIter=30, tol=1e-3
    ).fit(training)
    # Round off floating-point noise that depends on task completion order.
    score = F.round(vector_to_array(col("probability"))[1], 9).alias("score")
    return model.transform(users).select("userId", "split", "label", score)


def bot_user_scores(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = datetime(2026, 3, 25, tzinfo=UTC),
) -> DataFrame:
    """Train a bot classifier on the click behaviour of reviewed users and score every user."""
    reviews = read_table(spark, data_dir, "bot_reviews")
    return score_users(read_history(spark, data_dir), reviews, test_from)
