"""Detect rings: connected components of owners whose sets meet a minimum overlap."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from clickstrata.operators.graphs import connected_components
from clickstrata.operators.joins import skew_safe_join
from clickstrata.operators.overlaps import find_overlapping_pairs
from clickstrata.sources.scratch import materialize


class _Links(NamedTuple):
    """Edges (a, b) that preserve the graph's connectivity, and partial counts (owner, links)."""

    edges: DataFrame
    counts: DataFrame


def find_overlap_components(
    sets: DataFrame, min_overlap: int, hot_item_threshold: int = 200
) -> DataFrame:
    """Return ringId, ringSize and linkCount for each `owner` linked to another.

    Two owners are linked if they share at least `min_overlap` items. Items with more than
    `hot_item_threshold` owners could produce too many links to enumerate, so those links are
    counted per equivalence class of owners. The result does not depend on that threshold.
    """
    pairs = materialize(
        find_overlapping_pairs(sets, min_overlap, max_crowd=hot_item_threshold)
    )
    hot_items = sets.groupBy("item").count().filter(col("count") > hot_item_threshold)
    if hot_items.isEmpty():
        links = _Links(pairs, _endpoint_link_counts(pairs))
    else:
        hot_item_sets = skew_safe_join(sets, hot_items, "item", "left_semi")
        links = _add_hot_item_links(pairs, hot_item_sets, min_overlap)

    rings = connected_components(links.edges).toDF("owner", "ringId")
    sizes = rings.groupBy("ringId").agg(count("*").alias("ringSize"))
    counts = links.counts.groupBy("owner").agg(F.sum("links").alias("linkCount"))
    return skew_safe_join(rings, sizes, "ringId").join(counts, "owner")


def _add_hot_item_links(
    pairs: DataFrame, hot_item_sets: DataFrame, min_overlap: int
) -> _Links:
    """Add the links formed by hot items alone, without double counting."""
    members = _group_identical_sets(hot_item_sets, min_overlap)
    leaders = members.filter(col("owner") == col("leader"))
    class_edges = materialize(
        find_overlapping_pairs(
            hot_item_sets.join(leaders, "owner", "left_semi"), min_overlap
        )
    )
    adjacency = class_edges.union(class_edges.select("b", "a")).union(
        leaders.select("owner", "leader")
    )
    class_counts = (
        adjacency.join(leaders.select(col("owner").alias("b"), "classSize"), "b")
        .groupBy(col("a").alias("leader"))
        .agg((F.sum("classSize") - 1).alias("links"))
    )
    owner_to_leader = members.select("owner", "leader")
    uncounted_pairs = (
        pairs.join(owner_to_leader.toDF("a", "aLeader"), "a", "left")
        .join(owner_to_leader.toDF("b", "bLeader"), "b", "left")
        .join(adjacency.toDF("aLeader", "bLeader"), ["aLeader", "bLeader"], "left_anti")
    )
    member_counts = skew_safe_join(members, class_counts, "leader").select(
        "owner", "links"
    )
    return _Links(
        pairs.union(class_edges).union(owner_to_leader),
        _endpoint_link_counts(uncounted_pairs).union(member_counts),
    )


def _group_identical_sets(sets: DataFrame, min_size: int) -> DataFrame:
    """Group owners with identical sets of at least `min_size` items into equivalence classes.

    Returns each `owner` with its class representative (`leader`) and `classSize`. Sets are
    compared by a 128-bit fingerprint to avoid collecting a set into a single row.
    """
    hashes = [
        bit_xor(xxhash64(lit(seed), "item")).alias(seed) for seed in ("high", "low")
    ]
    fingerprints = materialize(
        sets.groupBy("owner")
        .agg(count("*").alias("size"), struct(*hashes).alias("fingerprint"))
        .filter(col("size") >= min_size)
    )
    classes = fingerprints.groupBy("fingerprint").agg(
        F.min("owner").alias("leader"), count("*").alias("classSize")
    )
    members = skew_safe_join(fingerprints, classes, "fingerprint")
    return materialize(members.select("owner", "leader", "classSize"))


def _endpoint_link_counts(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("a", "b")).alias("owner"), lit(1).alias("links"))
