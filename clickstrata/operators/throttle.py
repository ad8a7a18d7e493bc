"""Throttle billing so that a user's clicks on an ad are charged at most once per cooldown.

Whether a click is charged depends on the last charged click, so each series must be processed in
order. Short series are scanned sequentially. A very long series is split into hourly blocks, which
are evaluated in parallel for every possible first charged click and then chained together.
"""

import sys
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from clickstrata.functions.money import finite_or_null, finite_sum
from clickstrata.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    utc_date,
)
from clickstrata.sources.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_KEYS = ("userId", "campaignId", "adId")

# A segment summarizes consecutive charged clicks: first and last timestamp, count and revenue.
_SEGMENT_COLUMNS = ("first", "last", "clicks", "revenue")


def aggregate_charged_clicks(
    clicks: DataFrame, cooldown: timedelta = MINUTE, long_series_threshold: int = 50_000
) -> DataFrame:
    """Return partial totals per campaignId and UTC `day`: `seen`, charged `clicks` and `revenue`.

    A click is charged if it comes at least `cooldown` after the last charged click in its series.
    Among clicks with the same timestamp, only the cheapest can be charged. Clicks without a user
    or an ad are always charged; they need no ordering, so they are partitioned by timestamp.
    """
    clicks = clicks.select(
        *SERIES_KEYS, unix_micros("clickTS").alias("first"), "revenue"
    )
    clicks = clicks.withColumn("instant", when(_is_exempt(), col("first")))
    series_hash = xxhash64(*SERIES_KEYS, "instant")
    sizes = clicks.groupBy(series_hash.alias("series")).count()
    long_series = materialize(sizes.filter(col("count") > long_series_threshold))
    if long_series.isEmpty():
        return _throttle_short_series(clicks, to_micros(cooldown))
    join_cond = series_hash == long_series["series"]
    short_totals = _throttle_short_series(
        clicks.join(long_series, join_cond, "left_anti"), to_micros(cooldown)
    )
    return short_totals.unionByName(
        _throttle_long_series(
            clicks.join(long_series, join_cond, "left_semi"), to_micros(cooldown)
        )
    )


def _throttle_short_series(clicks: DataFrame, cooldown_us: int) -> DataFrame:
    """Compute charged totals for series of bounded length.

    A gap of at least `cooldown_us` resets the throttle, so each run of more closely spaced clicks
    is aggregated independently, once for each day it spans.
    """
    window = Window.partitionBy(*SERIES_KEYS, "instant").orderBy("first")
    gap = col("first") - lag("first").over(window)
    click_struct = struct(
        "first", "revenue", zeroifnull(finite_or_null()).alias("price"), _utc_day()
    )

    def build_state(cooldown_end: Column, count: Column, revenue: Column) -> Column:
        return struct(
            cooldown_end.alias("due"), count.alias("clicks"), revenue.alias("revenue")
        )

    def update_state(acc: Column, click: Column) -> Column:
        increment = (click["day"] == col("day")).cast("int")
        revenue = acc["revenue"] + increment * click["price"]
        charged = build_state(
            click["first"] + cooldown_us, acc["clicks"] + increment, revenue
        )
        return when(_is_exempt() | (click["first"] >= acc["due"]), charged).otherwise(
            acc
        )

    totals = aggregate(
        "run", build_state(col("run")[0]["first"], lit(0), lit(0.0)), update_state
    )
    seen_count = size(F.filter("run.day", lambda day: day == col("day"))).alias("seen")
    return (
        clicks.withColumn("opens", gap >= cooldown_us)
        .withColumn("number", count_if("opens").over(window))
        .groupBy(*SERIES_KEYS, "instant", "number")
        .agg(sort_array(collect_list(click_struct)).alias("run"))
        .withColumn("day", explode(array_distinct("run.day")))
        .select("campaignId", "day", seen_count, inline(array(totals)))
        .drop("due")
    )


def _throttle_long_series(clicks: DataFrame, cooldown_us: int) -> DataFrame:
    """Compute charged totals for long series, each pre-aggregated to one row per timestamp."""
    timestamp_totals = materialize(
        clicks.groupBy(*SERIES_KEYS, "first").agg(
            F.count("*").alias("seen"),
            F.min("revenue").alias("revenue"),
            finite_sum().alias("all"),
        )
    )
    base_totals = timestamp_totals.select(
        "campaignId",
        _utc_day(),
        "seen",
        when(_is_exempt(), col("seen")).otherwise(0).alias("clicks"),
        when(_is_exempt(), col("all")).otherwise(0.0).alias("revenue"),
    )
    throttled_totals = _merge_block_segments(
        timestamp_totals.filter(~_is_exempt()), cooldown_us
    )
    return base_totals.unionByName(throttled_totals.withColumn("seen", lit(0)))


def _merge_block_segments(timestamp_totals: DataFrame, cooldown_us: int) -> DataFrame:
    """Merge each series' `timestamp_totals` into hourly segments, daily segments, then one path.

    Only clicks within `cooldown_us` of a block's start can be its first charged click, so each
    step emits a small fraction of its input rows and no task processes a whole series.
    """

    def reduce_block(block: pa.Table) -> pa.Table:
        return _compute_block_paths(block.sort_by("first"), cooldown_us)

    def chain_daily_segments(daily_segments: pa.Table) -> pa.Table:
        return _path(daily_segments.sort_by("first"), cooldown_us)

    segments = (
        timestamp_totals.withColumns(
            {"last": col("first"), "clicks": lit(1).cast("long")}
        )
        .withColumn("revenue", zeroifnull(finite_or_null()))
        .select(*SERIES_KEYS, *_SEGMENT_COLUMNS)
    )
    schema = segments.schema.toNullable()
    for duration in (HOUR, DAY):
        blocks = segments.withColumn(
            "block", floor_time(timestamp_micros("first"), duration)
        )
        segments = blocks.groupBy(*SERIES_KEYS, "block").applyInArrow(
            reduce_block, schema
        )
    path = segments.groupBy(*SERIES_KEYS).applyInArrow(chain_daily_segments, schema)
    return path.select("campaignId", _utc_day(), "clicks", "revenue")


def _is_exempt() -> Column:
    return col("userId").isNull() | col("adId").isNull()


def _utc_day() -> Column:
    return utc_date(timestamp_micros("first")).alias("day")


def _compute_block_paths(segments: pa.Table, cooldown_us: int) -> pa.Table:
    """Merge a block's sorted `segments` into one per possible start, running to the block's end."""
    first, last, clicks, revenue = (
        segments[column].to_numpy() for column in _SEGMENT_COLUMNS
    )
    next_index = np.searchsorted(first, last + cooldown_us)
    num_starts = min(np.searchsorted(first, first[0] + cooldown_us) + 1, len(first))

    cursors = np.arange(num_starts)
    total_clicks = clicks[cursors]
    total_revenue = revenue[cursors]
    while (has_next := next_index[cursors] < len(first)).any():
        cursors[has_next] = next_index[cursors[has_next]]
        total_clicks[has_next] += clicks[cursors[has_next]]
        total_revenue[has_next] += revenue[cursors[has_next]]

    key_arrays = [segments[column][:num_starts] for column in SERIES_KEYS]
    totals = [first[:num_starts], last[cursors], total_clicks, total_revenue]
    return pa.table(key_arrays + totals, names=[*SERIES_KEYS, *_SEGMENT_COLUMNS])


def _path(segments: pa.Table, cooldown_us: int) -> pa.Table:
    """Traverse a series' sorted `segments` from the first, skipping any starting in a cooldown."""
    next_index = np.searchsorted(
        segments["first"].to_numpy(), segments["last"].to_numpy() + cooldown_us
    )
    path = [0]
    while next_index[path[-1]] < len(next_index):
        path.append(next_index[path[-1]])
    return segments.take(path)
