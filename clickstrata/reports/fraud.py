"""Fraud detection reports: bots, click rings and purchased traffic."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    explode,
    lit,
    min_by,
    struct,
    unix_micros,
    xxhash64,
)

from clickstrata.functions.times import MINUTE, floor_time, to_micros
from clickstrata.operators.graphs import core_degrees, spread_marks
from clickstrata.operators.joins import skew_safe_join
from clickstrata.operators.overlaps import find_similar_pairs
from clickstrata.operators.rings import find_overlap_components
from clickstrata.operators.verdicts import get_latest_verdicts
from clickstrata.sources.datasets import read_history, read_table
from clickstrata.sources.scratch import materialize

RING_SLOT = timedelta(seconds=10)
SIMILAR_AUDIENCE = Fraction(3, 5)

_SPANS_PER_BLOCK = 10


def find_bursts(
    clicks: DataFrame, span: timedelta = MINUTE, min_clicks: int = 6
) -> DataFrame:
    """Return users with at least `min_clicks` distinct clicks in one `span`, and their peak span.

    Each user's clicks are partitioned into short time blocks that overlap the start of the next
    block. A span's count is the difference of two running totals, so dense bursts stay cheap.
    """
    timestamp_counts = (
        clicks.dropna(subset="userId")
        .groupBy("userId", "clickTS")
        .agg(count_distinct("eventId").alias("clicks"))
    )
    primary_block = floor_time("clickTS", _SPANS_PER_BLOCK * span)
    overlap_block = floor_time(col("clickTS") - span, _SPANS_PER_BLOCK * span)
    block_window = Window.partitionBy("userId", "block").orderBy(unix_micros("clickTS"))

    def sum_clicks_up_to(offset_micros: int) -> Column:
        return F.sum("clicks").over(
            block_window.rangeBetween(Window.unboundedPreceding, offset_micros)
        )

    span_clicks = (
        sum_clicks_up_to(to_micros(span) - 1) - sum_clicks_up_to(0) + col("clicks")
    )
    return (
        timestamp_counts.withColumn(
            "block", explode(array_distinct(array(primary_block, overlap_block)))
        )
        .withColumn("inSpan", span_clicks)
        .filter(col("block") == primary_block)
        .groupBy("userId")
        .agg(
            F.max("inSpan").alias("peakClicks"),
            min_by("clickTS", struct(-col("inSpan"), "clickTS")).alias("peakStart"),
            F.sum("clicks").alias("totalClicks"),
        )
        .filter(col("peakClicks") >= min_clicks)
    )


def find_rings(
    clicks: DataFrame, slot: timedelta = RING_SLOT, min_shared_slots: int = 3
) -> DataFrame:
    """Return each linked user with their ring, the ring's size and their degree.

    Two users are linked if they share at least `min_shared_slots` (ad, time `slot`) pairs. A ring
    is a connected component of the resulting graph.
    """
    rings = find_overlap_components(
        _find_shared_ad_slots(clicks, slot), min_shared_slots
    )
    return rings.withColumnRenamed("owner", "userId")


def _find_shared_ad_slots(clicks: DataFrame, slot: timedelta) -> DataFrame:
    """Return each user (`owner`) with the (ad, slot) pairs (`item`) they share with other users."""
    ad_slot_keys = ["adId", "slot"]
    slotted_clicks = clicks.select(
        "userId", "adId", floor_time("clickTS", slot).alias("slot")
    )
    user_slots = slotted_clicks.dropna().distinct()
    shared_slots = user_slots.groupBy(ad_slot_keys).count().filter(col("count") > 1)
    memberships = skew_safe_join(
        user_slots, shared_slots, ad_slot_keys, "left_semi"
    ).select("userId", struct(ad_slot_keys))
    return materialize(memberships.toDF("owner", "item"))


def propagate_risk(
    clicks: DataFrame,
    reviews: DataFrame,
    iterations: int = 10,
    seed_weight: float = 0.2,
) -> DataFrame:
    """Score every user and ad by propagating risk from confirmed bots through the click graph."""
    edges = clicks.select("userId", "adId").dropna().distinct()
    confirmed_bots = get_latest_verdicts(reviews).filter("label")
    return _union_user_and_ad_nodes(
        *spread_marks(edges, confirmed_bots, iterations, seed_weight)
    )


def find_repeat_k_core(clicks: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the user-ad graph's k-core (k = `min_degree`); an edge requires two distinct events."""
    event_hash = xxhash64("eventId")
    edges = (
        clicks.dropna(subset=["userId", "adId"])
        .groupBy("userId", "adId")
        .agg((F.min(event_hash) != F.max(event_hash)).alias("tied"))
        .filter("tied")
        .drop("tied")
    )
    node_cols = (
        struct(lit(kind).alias("kind"), col(f"{kind}Id").alias("nodeId"))
        for kind in ("user", "ad")
    )
    k_core = core_degrees(edges.select(*node_cols).toDF("a", "b"), min_degree)
    return k_core.select("node.*", col("degree").alias("coreTies"))


def find_similar_ads(
    clicks: DataFrame, threshold: Fraction = SIMILAR_AUDIENCE, min_users: int = 5
) -> DataFrame:
    """Return ad pairs with at least `min_users` each and audience Jaccard similarity >= `threshold`."""
    audiences = (
        clicks.select("adId", "userId").dropna().distinct().toDF("owner", "item")
    )
    return find_similar_pairs(audiences, threshold, min_users).toDF(
        "adA", "adB", "similarity"
    )


def _union_user_and_ad_nodes(users: DataFrame, ads: DataFrame) -> DataFrame:
    nodes = users.select(lit("user").alias("kind"), "*").union(
        ads.select(lit("ad"), "*")
    )
    return nodes.withColumnRenamed("userId", "nodeId")


def user_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who click implausibly often within one minute."""
    return find_bursts(read_history(spark, data_dir))


def click_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of users who repeatedly click the same ads in the same time slots."""
    return find_rings(read_history(spark, data_dir))


def bot_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from confirmed bots to the ads they clicked and to those ads' other users."""
    return propagate_risk(
        read_history(spark, data_dir), read_table(spark, data_dir, "bot_reviews")
    )


def repeat_click_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core of the repeat-click graph, which may indicate a click farm."""
    return find_repeat_k_core(read_history(spark, data_dir))


def approx_similar_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads with near-identical audiences, a sign of duplicate placements or purchased traffic."""
    return find_similar_ads(read_history(spark, data_dir))
