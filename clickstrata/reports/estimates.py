"""Approximate reports that use bounded-size summaries to avoid shuffling every user or price."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType, StringType

from clickstrata.functions.money import is_finite
from clickstrata.functions.times import utc_date
from clickstrata.operators.picks import top_per_group
from clickstrata.schemas import build_schema
from clickstrata.sources.datasets import read_history
from clickstrata.sources.lake import Lake
from clickstrata.sources.layout import Layout

# 2 ** 14 registers give a standard error of 0.8% in about 16 KB.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_REACH_SKETCH_SCHEMA = build_schema(
    campaignId=StringType(), day=DateType(), users=BinaryType()
)


def build_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of `users` for each campaign and UTC day."""
    # Hash first: the sketch ignores empty strings, but an empty userId must still be counted.
    user_sketch = hll_sketch_agg(xxhash64("userId"), SKETCH_BITS).alias("users")
    day = utc_date("clickTS").alias("day")
    return clicks.dropna(subset="userId").groupBy("campaignId", day).agg(user_sketch)


def estimate_rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per campaign from sketches, daily and over the trailing `days`."""
    day_window = Window.partitionBy("campaignId").orderBy(unix_date("day"))
    rolling_sketch = hll_union_agg("users").over(day_window.rangeBetween(1 - days, 0))
    return sketches.select(
        "campaignId",
        "day",
        hll_sketch_estimate("users").alias("dayUsers"),
        hll_sketch_estimate(rolling_sketch).alias("weekUsers"),
    )


def estimate_cost_quantiles(clicks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate `QUANTILES` of finite revenue per campaign, with relative rank error 1 / `accuracy`."""
    estimates = percentile_approx("revenue", list(QUANTILES.values()), accuracy)
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    by_campaign = clicks.filter(is_finite()).groupBy("campaignId")
    return by_campaign.agg(count("*").alias("clickCount"), *quantile_cols)


def find_heavy_hitters(clicks: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return users who account for at least 1 / `inverse_support` of the clicks with a userId.

    The first pass builds a frequent-items summary of at most 2 * `inverse_support` candidates,
    with no false negatives. The second counts the candidates and groups all others under null.
    """
    users = clicks.select("userId").dropna()
    (candidates,) = users.freqItems(["userId"], support=0.5 / inverse_support).first()
    candidate_id = when(col("userId").isin(candidates), col("userId")).alias("userId")
    counts = users.groupBy(candidate_id).agg(count("*").alias("estimatedClicks"))
    summary = counts.agg(
        collect_list(struct("*")).alias("counts"),
        F.sum("estimatedClicks").alias("totalClicks"),
    )
    return (
        summary.select(inline("counts"), "totalClicks")
        .dropna(subset="userId")
        .filter(col("estimatedClicks") * inverse_support >= col("totalClicks"))
    )


def sample_events(clicks: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `size` events per campaign, each with its sampling `weight`.

    Selecting the lowest hashes keeps the sample deterministic regardless of row order or retries.
    """
    events = clicks.groupBy("campaignId", "eventId").agg(
        F.min("clickTS").alias("firstClick")
    )
    sample_hash = xxhash64(lit(seed), "campaignId", "eventId")
    totals = events.groupBy("campaignId").agg(count("firstClick").alias("events"))
    weight = col("events") / least("events", lit(size))
    return (
        top_per_group(events, "campaignId", [sample_hash, "eventId"], size)
        .join(totals, "campaignId")
        .select("campaignId", "eventId", "firstClick", weight.alias("weight"))
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per campaign and day, and estimate daily and weekly reach from them."""
    sketch_table = Lake.scratch(spark).table(
        "reach_sketches", Layout(_REACH_SKETCH_SCHEMA)
    )
    sketch_table.publish(build_reach_sketches(read_history(spark, data_dir)))
    return estimate_rolling_reach(sketch_table.read())


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of click cost per campaign."""
    return estimate_cost_quantiles(read_history(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the few user ids that account for an outsized share of all clicks."""
    return find_heavy_hitters(read_history(spark, data_dir))


def campaign_click_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of 100 events per campaign, for audits."""
    return sample_events(read_history(spark, data_dir))
