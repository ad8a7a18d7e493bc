"""Skew-safe deduplication and top-N selection per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key by `order_by`, with the key's row count as `copies`.

    The remaining columns break ties. Uses an aggregate instead of a ranking window, so each task
    emits one row per key regardless of skew.
    """
    return _extreme_per_key(df, key, order_by, F.min)


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Like `first_per_key`, but return the last row per key."""
    return _extreme_per_key(df, key, order_by, F.max)


def deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Keep the earliest click per eventId, with that ID's row count as `copies`."""
    return first_per_key(clicks, "eventId", ["clickTS"])


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group by `order_by`, with their 1-based rank as `place`.

    Spark applies a small rank limit in each task before the shuffle, so large groups are safe.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def _extreme_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [
        column for column in df.columns if column != key and column not in order_by
    ]
    aggregated = df.groupBy(key).agg(
        agg_func(struct(*order_by, *other_cols)).alias("picked"),
        count("*").alias("copies"),
    )
    return aggregated.select(key, "picked.*", "copies").select(*df.columns, "copies")
