"""Exact medians of groups that are too large to sort in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, shiftright

_BANDS_PER_DOUBLING = 1024


def lower_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's lower `median`, the value at rank ceil(n / 2) of its n positive values.

    A histogram with narrow logarithmic buckets locates the bucket containing the median. Only
    that bucket's distinct values, which lie within 0.07% of each other, are then sorted.
    """
    bucket = floor(log2(value_col) * _BANDS_PER_DOUBLING)
    counts = (
        df.groupBy(group_col, value_col)
        .agg(count("*").alias("n"))
        .withColumn("band", bucket)
    )
    group_window = Window.partitionBy(group_col)

    def running_count(order_by: str) -> Column:
        return F.sum("n").over(group_window.orderBy(order_by))

    median_rank = shiftright(F.sum("n").over(group_window) + 1, 1)
    median_buckets = (
        counts.groupBy(group_col, "band")
        .agg(F.sum("n").alias("n"))
        .withColumn("placeInBand", median_rank - (running_count("band") - col("n")))
        .filter(col("placeInBand").between(1, col("n")))
        .drop("n")
    )
    return (
        counts.join(median_buckets, [group_col, "band"])
        .withColumn("reached", running_count(value_col) >= col("placeInBand"))
        .filter("reached")
        .groupBy(group_col)
        .agg(F.min(value_col).alias("median"))
    )
