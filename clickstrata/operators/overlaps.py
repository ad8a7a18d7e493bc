"""Exact set overlap and similarity joins. Sets are given as distinct (`owner`, `item`) rows.

A self-join on item would be quadratic for frequent items. Both joins instead generate candidate
pairs from rare items, or rare combinations of items, and then verify them.
"""

import sys
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from clickstrata.operators.joins import skew_safe_join
from clickstrata.sources.scratch import materialize


def find_overlapping_pairs(
    sets: DataFrame, at_least: int, max_crowd: int = sys.maxsize
) -> DataFrame:
    """Return each unordered pair of owners (`a`, `b`) sharing `at_least` items (minimum 2).

    If `max_crowd` is set, at least one shared item must have no more than that many owners.

    Each row uses the cheaper of two strategies, following size-aware overlap joins (Deng, Tao and
    Li, SIGMOD 2018). If the item's frequency is at most the size of the owner's set, the row is
    joined directly on item. Otherwise the item is frequent for that owner and is paired with the
    owner's other frequent items to form signatures, because few owners share two given items.
    """
    if at_least < 2:
        raise ValueError("at_least must be 2 or more")
    item_counts = (
        sets.groupBy("item").agg(F.count("*").alias("crowd")).filter(col("crowd") > 1)
    )
    sizes = (
        sets.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= at_least)
    )
    enriched = skew_safe_join(skew_safe_join(sets, item_counts, "item"), sizes, "owner")
    set_items = materialize(
        enriched.select("item", "crowd", struct("size", "owner").alias("set"))
    )

    def is_rare_for(side: str) -> Column:
        return col("crowd") <= least(f"{side}.size", lit(max_crowd))

    def generate_pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        a = left.withColumnRenamed("set", "a")
        b = right.withColumnRenamed("set", "b")
        return a.join(b, on).filter(col("a") > col("b")).select("a", "b")

    signatures = _frequent_item_pairs(set_items, at_least - 2, max_crowd)
    item_matches = generate_pairs(
        set_items.filter(is_rare_for("set")), set_items, ["item"]
    ).withColumn("found", lit(1))
    signature_matches = generate_pairs(
        signatures, signatures, ["one", "other"]
    ).withColumn("found", lit(0))
    overlap_count = F.sum("found").alias("found")
    candidates = materialize(
        item_matches.union(signature_matches).groupBy("a", "b").agg(overlap_count)
    )

    # An item that is frequent for the larger set is also frequent for the smaller one.
    frequent_matches = (
        candidates.filter(col("found") < at_least)
        .join(set_items.filter(~is_rare_for("set")).withColumnRenamed("set", "b"), "b")
        .filter(~is_rare_for("a"))
        .join(set_items.withColumnRenamed("set", "a"), ["a", "item"], "left_semi")
        .select("a", "b", lit(1))
    )
    overlaps = candidates.union(frequent_matches).groupBy("a", "b").agg(overlap_count)
    return (
        overlaps.filter(col("found") >= at_least)
        .select("a.owner", "b.owner")
        .toDF("a", "b")
    )


def _frequent_item_pairs(
    set_items: DataFrame, suffix_length: int, max_crowd: int
) -> DataFrame:
    """Build signatures of two frequent items, excluding each set's `suffix_length` most frequent.

    k frequent items account for over k * k rows, so each set collects fewer than sqrt(input rows).
    """
    prefix_length = size("items") - suffix_length
    later_items = F.slice(
        "items.item", col("place") + 2, prefix_length - col("place") - 1
    )
    return (
        set_items.filter(col("crowd") > col("set.size"))
        .groupBy("set")
        .agg(sort_array(collect_list(struct("crowd", "item"))).alias("items"))
        .select("*", posexplode("items").alias("place", "rarer"))
        .filter((col("place") < prefix_length) & (col("rarer.crowd") <= max_crowd))
        .select(
            "set", col("rarer.item").alias("one"), explode(later_items).alias("other")
        )
    )


def find_similar_pairs(
    sets: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return the owner pairs `a` < `b` whose Jaccard `similarity` is at least `threshold`.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008): with items in ascending order of
    frequency, two similar sets must share an item in their prefixes. An item found in nearly
    every set sorts last and generates no candidates. Large sets can match by chance, so a pair is
    verified only if its prefix overlap plus the remaining items could reach the threshold.
    """
    item_counts = sets.groupBy("item").agg(F.count("*").alias("crowd"))
    set_items = materialize(skew_safe_join(sets, item_counts, "item"))
    prefixes = materialize(
        _compute_prefixes(set_items, threshold).filter(col("size") >= min_size)
    )
    shared_items = set_items.filter(col("crowd") > 1)

    def get_prefix_items(side: str) -> DataFrame:
        owner = struct("size", "owner", f"{side}.end", f"{side}.rest").alias(side)
        in_prefix = col("crowd") <= col(f"{side}.end")
        return (
            shared_items.join(prefixes, "owner").filter(in_prefix).select("item", owner)
        )

    larger = col("larger")
    smaller = col("smaller")
    total_size = larger["size"] + smaller["size"]
    max_suffix_overlap = when(larger["end"] < smaller["end"], larger["rest"]).otherwise(
        smaller["rest"]
    )
    candidates = (
        get_prefix_items("larger")
        .join(get_prefix_items("smaller"), "item")
        .filter((larger > smaller) & (larger["owner"] != smaller["owner"]))
        .filter(smaller["size"] >= _multiply_by_fraction(larger["size"], threshold))
        .groupBy(larger, smaller)
        .count()
        .filter(
            col("count") + max_suffix_overlap
            >= _multiply_by_fraction(total_size, threshold / (1 + threshold))
        )
        .select(
            "smaller.owner",
            larger["owner"].alias("partner"),
            total_size.alias("bothSizes"),
        )
    )
    items = shared_items.select("owner", "item")
    overlaps = (
        candidates.join(items, "owner")
        .join(items.toDF("partner", "item"), ["partner", "item"], "left_semi")
        .groupBy("owner", "partner", "bothSizes")
        .agg(F.count("*").alias("overlap"))
    )
    union_size = col("bothSizes") - col("overlap")
    return overlaps.filter(
        col("overlap") >= _multiply_by_fraction(union_size, threshold)
    ).select(
        least("owner", "partner").alias("a"),
        greatest("owner", "partner").alias("b"),
        (col("overlap") / union_size).alias("similarity"),
    )


def _compute_prefixes(set_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's size and its prefixes as the `larger` and the `smaller` set of a pair.

    A prefix is described by its maximum item frequency (`end`) and the suffix length (`rest`).
    Both come from a histogram of item frequencies, which avoids ranking a large set's items.
    """
    owner_window = Window.partitionBy("owner")
    histogram = (
        set_items.groupBy("owner", "crowd")
        .count()
        .withColumn("size", F.sum("count").over(owner_window))
        .withColumn(
            "fromHere", F.sum("count").over(owner_window.orderBy(desc("crowd")))
        )
    )

    def build_prefix(min_overlap_ratio: Fraction) -> Column:
        in_prefix = col("fromHere") >= _multiply_by_fraction(
            col("size"), min_overlap_ratio
        )
        suffix_length = col("fromHere") - col("count")
        return F.max(
            when(
                in_prefix,
                struct(col("crowd").alias("end"), suffix_length.alias("rest")),
            )
        )

    return histogram.groupBy("owner", "size").agg(
        build_prefix(threshold).alias("larger"),
        build_prefix(2 * threshold / (1 + threshold)).alias("smaller"),
    )


def _multiply_by_fraction(count: Column, fraction: Fraction) -> Column:
    return count * fraction.numerator / fraction.denominator
