"""Audience reports: reach, sessions, retention and audience overlap. All metrics are exact."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, datediff

from clickstrata.functions.money import finite_sum
from clickstrata.functions.times import utc_date
from clickstrata.operators.cooccurrence import campaigns_per_user, count_cooccurrences
from clickstrata.operators.sessions import join_pieces, build_partial_sessions
from clickstrata.sources.datasets import read_history
from clickstrata.sources.scratch import materialize


def daily_reach(clicks: DataFrame) -> DataFrame:
    """Compute reach, new and repeat users, and mean events per user by campaign and UTC day."""
    user_days = (
        clicks.dropna(subset="userId")
        .groupBy("campaignId", "userId", utc_date("clickTS").alias("day"))
        .agg(count_distinct("eventId").alias("events"))
    )
    first_day = F.min("day").over(Window.partitionBy("campaignId", "userId"))
    return (
        user_days.withColumn("isNew", col("day") == first_day)
        .groupBy("campaignId", "day")
        .agg(
            count("*").alias("reach"),
            count_if("isNew").alias("newUsers"),
            count_if(col("events") > 1).alias("repeatUsers"),
            avg("events").alias("frequency"),
        )
    )


def sessionize(clicks: DataFrame) -> DataFrame:
    """Return one row per user session, with click count, distinct campaign count and revenue."""
    partial_sessions = build_partial_sessions(
        clicks, by=["campaignId"], measures=[finite_sum().alias("revenue")]
    )
    campaign_count = count_distinct("campaignId").alias("campaignCount")
    return join_pieces(
        partial_sessions, [campaign_count, F.sum("revenue").alias("finiteRevenue")]
    )


def retention_by_cohort(clicks: DataFrame) -> DataFrame:
    """Compute day-N retention for each cohort of users first seen on the same UTC date."""
    user_days = (
        clicks.select("userId", utc_date("clickTS").alias("day")).dropna().distinct()
    )
    counts = (
        user_days.withColumn(
            "cohortDate", F.min("day").over(Window.partitionBy("userId"))
        )
        .groupBy("cohortDate", datediff("day", "cohortDate").alias("daysSince"))
        .agg(count("*").alias("activeUsers"))
    )
    cohort_size = F.max("activeUsers").over(Window.partitionBy("cohortDate"))
    return counts.withColumns(
        {"cohortSize": cohort_size, "retention": col("activeUsers") / cohort_size}
    )


def compute_audience_overlap(clicks: DataFrame) -> DataFrame:
    """Compute audience sizes, overlap and Jaccard similarity for campaign pairs sharing users."""
    cooccurrences = materialize(
        count_cooccurrences(campaigns_per_user(clicks), "campaigns")
    )
    is_diagonal = col("a") == col("b")
    audience_sizes = cooccurrences.filter(is_diagonal).select("a", "shared")
    union_size = col("usersA") + col("usersB") - col("sharedUsers")
    return (
        cooccurrences.filter(~is_diagonal)
        .toDF("campaignA", "campaignB", "sharedUsers")
        .join(audience_sizes.toDF("campaignA", "usersA"), "campaignA")
        .join(audience_sizes.toDF("campaignB", "usersB"), "campaignB")
        .select("campaignA", "campaignB", "usersA", "usersB", "sharedUsers")
        .withColumn("similarity", col("sharedUsers") / union_size)
    )


def campaign_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's daily reach, new users and click frequency."""
    return daily_reach(read_history(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks with a 30-minute inactivity timeout."""
    return sessionize(read_history(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily user retention, with cohorts defined by first click date."""
    return retention_by_cohort(read_history(spark, data_dir))


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many users each pair of campaigns shares."""
    return compute_audience_overlap(read_history(spark, data_dir))
