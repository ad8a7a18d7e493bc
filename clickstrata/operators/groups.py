"""Add group-level aggregates to each row in a single shuffle, even with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, first, struct

# A key is hot if it takes fewer than this many keys of its size to fill a shuffle partition.
_HOT_KEYS_PER_PARTITION = 4

# Sample fraction for hot key detection, and the minimum count a hot key needs in the sample.
_SAMPLED, _LEAST_SIGHTINGS = 0.01, 10


def with_group_aggregates(
    df: DataFrame, key: str, order_by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add `aggregates`, computed per `key`, to each row of the materialized `df`.

    Also adds `least_<column>` for each `order_by` column, from the group's first row in that order.

    When most groups are tiny, the aggregate is as large as its input, and joining it back
    shuffles everything again. A window needs only one shuffle, but sends each group to a single
    task. Hot keys therefore skip the shuffle and get their aggregates through a broadcast join,
    of at most a few rows per shuffle partition. Both paths produce the same exact values.
    """
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    window = Window.partitionBy(key).orderBy(*order_by).rowsBetween(*full_frame)
    # A windowed min(struct) would build the struct before the shuffle and widen every row.
    first_exprs = {f"least_{name}": first(name) for name in order_by}
    window_exprs = {
        name: expr.over(window) for name, expr in (first_exprs | aggregates).items()
    }
    if not (hot_keys := _hot_keys(df, key)):
        return df.withColumns(window_exprs)

    is_hot = col(key).isin(hot_keys)
    regular_df = df.filter(col(key).isNull() | ~is_hot)
    hot_df = df.filter(is_hot)
    min_exprs = {f"least_{name}": F.min(struct(*order_by))[name] for name in order_by}
    agg_exprs = (expr.alias(name) for name, expr in (min_exprs | aggregates).items())
    hot_aggregates = broadcast(hot_df.groupBy(key).agg(*agg_exprs))
    return regular_df.withColumns(window_exprs).unionByName(
        hot_df.join(hot_aggregates, key)
    )


def _hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null values of `key` that would skew a shuffle, estimated from a sample."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_keys = _HOT_KEYS_PER_PARTITION * num_partitions
    counts = df.select(key).sample(_SAMPLED, seed=0).rollup(key).count()
    # The rollup's grand total is the largest count.
    top = (
        counts.filter(col("count") >= _LEAST_SIGHTINGS)
        .orderBy(desc("count"))
        .take(max_keys)
    )
    return [
        value
        for value, count in top
        if value is not None and count * max_keys > top[0]["count"]
    ]
