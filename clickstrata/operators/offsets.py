"""Detect ranges of missing and duplicate log offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from clickstrata.schemas import POSITION_COLUMNS

_LOG_PARTITION_KEY = ("topic", "partition")


def find_offset_anomalies(messages: DataFrame, block_bits: int = 20) -> DataFrame:
    """Return the maximal runs of 'missing' and of 'repeated' offsets in each log partition.

    A log partition is too large to sort in one task. Runs are computed within blocks of
    2 ** `block_bits` offsets, and only each block's first and last runs are merged across blocks.
    """
    offsets = messages.groupBy(*POSITION_COLUMNS).agg(
        (count("*") - 1).alias("rowsAffected")
    )
    initial_runs = offsets.withColumns(
        {
            "block": shiftright("offset", block_bits),
            "firstOffset": col("offset"),
            "lastOffset": col("offset"),
            "before": lit(None).cast("long"),
        }
    )
    window = Window.partitionBy(*_LOG_PARTITION_KEY, "block").orderBy("firstOffset")
    is_interior = (
        col("before").isNotNull() & lead("firstOffset").over(window).isNotNull()
    )
    runs = _merge_adjacent_runs(
        _merge_adjacent_runs(initial_runs).withColumn(
            "block", when(is_interior, col("block"))
        )
    )

    first = col("firstOffset")
    last = col("lastOffset")
    prev_offset = col("before")
    anomalies = array(
        _anomaly_struct(prev_offset + 1, first - 1, "missing", first - prev_offset - 1),
        _anomaly_struct(first, last, "repeated", col("rowsAffected")),
    )
    return runs.select(*_LOG_PARTITION_KEY, inline(anomalies)).filter(
        col("rowsAffected") > 0
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs of the same kind per block. `before` is the previous offset, if known."""
    window = Window.partitionBy(*_LOG_PARTITION_KEY, "block").orderBy("firstOffset")
    is_duplicate = col("rowsAffected") > 0
    prev_offset = lag("lastOffset").over(window)
    is_run_start = (col("firstOffset") != prev_offset + 1) | (
        is_duplicate != lag(is_duplicate).over(window)
    )
    return (
        runs.withColumns(
            {"opens": is_run_start, "before": coalesce("before", prev_offset)}
        )
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*_LOG_PARTITION_KEY, "block", "run")
        .agg(
            F.min("firstOffset").alias("firstOffset"),
            F.max("lastOffset").alias("lastOffset"),
            min_by("before", "firstOffset").alias("before"),
            F.sum("rowsAffected").alias("rowsAffected"),
        )
    )


def _anomaly_struct(
    first: Column, last: Column, kind: str, rows_affected: Column
) -> Column:
    return struct(
        first.alias("firstOffset"),
        last.alias("lastOffset"),
        lit(kind).alias("kind"),
        rows_affected.alias("rowsAffected"),
    )
