"""Detect rapid repeat clicks by the same user on the same ad."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from clickstrata.functions.times import MINUTE, floor_time
from clickstrata.schemas import POSITION_COLUMNS


def find_new_repeat_clicks(
    clicks: DataFrame, batch_time: Column, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Return the clicks newly identified as repeats by the latest batch.

    A repeat comes at most `max_gap` after the user's previous click on the ad, ordered by clickTS
    and then log position. Clicks are grouped into buckets of length `max_gap`, each carrying the
    previous bucket's timestamps, so a micro-batch updates only the buckets near its own clicks.
    Every click after the first in a bucket is a repeat.
    """
    bucket = floor_time("clickTS", max_gap)
    in_bucket = col("bucket") == bucket
    click = struct("clickTS", *POSITION_COLUMNS, "batchTime", "eventId")
    buckets = (
        clicks.withColumn("batchTime", batch_time)
        .withColumn("bucket", explode(array(bucket, bucket + max_gap)))
        .groupBy("userId", "adId", "bucket")
        .agg(
            sort_array(collect_list(when(in_bucket, click))).alias("own"),
            collect_set(when(~in_bucket, struct("clickTS", "batchTime"))).alias(
                "before"
            ),
            F.max("batchTime").alias("now"),
        )
    )

    def is_from_prior_batch(click: Column) -> Column:
        return click["batchTime"] < col("now")

    def is_initial_click(first_index: Column, prev_ts_col: str) -> Column:
        within_gap = coalesce(
            col("click.clickTS") <= col(prev_ts_col) + max_gap, lit(False)
        )
        return (col("place") == first_index) & ~within_gap

    exploded = buckets.withColumns(
        {
            "previous": array_max("before.clickTS"),
            "previousOld": array_max(
                F.filter("before", is_from_prior_batch)["clickTS"]
            ),
            "firstOld": array_position(transform("own", is_from_prior_batch), True) - 1,
        }
    ).select("*", posexplode("own").alias("place", "click"))
    was_flagged = is_from_prior_batch(col("click")) & ~is_initial_click(
        col("firstOld"), "previousOld"
    )
    new_repeats = exploded.filter(~is_initial_click(lit(0), "previous") & ~was_flagged)
    return new_repeats.select("userId", "adId", "click.*").drop("batchTime")
