"""Lake file maintenance: compaction and cleanup. Neither modifies any rows."""

from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    split,
    substring,
    transform,
    xxhash64,
)

from clickstrata.sources.datasets import read_history
from clickstrata.sources.history import (
    DEFAULT_RETENTION,
    DeletionIncomplete,
    RetentionPolicy,
)
from clickstrata.sources.lake import Lake
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Table

TARGET_FILE_BYTES = 128 << 20

# Duplicate rows compress to almost nothing, so a byte target alone would not bound a task's work.
TARGET_FILE_ROWS = 5_000_000

# Where an interrupted Spark write leaves its files, which a listing would skip as hidden.
_UNCOMMITTED_GLOBS = ("_temporary/*", "_temporary/*/_temporary/*")


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    target_rows: int = TARGET_FILE_ROWS,
) -> DataFrame:
    """Compact the partitions that have at least twice the target file count for their size.

    Returns filesBefore and filesAfter for every partition. If rows are appended concurrently,
    this raises `ConcurrentWrite` and leaves the table unchanged.
    """
    column = table.layout.partition_column
    with table.rewriting():
        before = materialize(table.file_counts())
        # Single-file partitions are never rewritten, so skip counting their rows.
        multi_file_partitions = table.layout.partitions_of(
            before.filter(col("files") > 1)
        )
        row_counts = (
            table.read()
            .filter(table.layout.within(multi_file_partitions))
            .groupBy(column)
            .count()
        )
        target_file_count = ceil(
            greatest(col("bytes") / target_bytes, col("count") / target_rows)
        )
        sizes = before.join(row_counts, column).withColumn("needed", target_file_count)
        fragmented = sizes.filter(col("files") >= 2 * col("needed"))
        if file_counts := dict(
            fragmented.select(col(column).cast("string"), "needed").collect()
        ):
            rows = table.read().filter(table.layout.within(file_counts))
            table.publish(
                _deal(rows, column, file_counts),
                "compaction",
                file_counts,
                rebalance=False,
            )
    after = table.file_counts().select(column, col("files").alias("filesAfter"))
    return before.select(column, col("files").alias("filesBefore")).join(after, column)


def _deal(rows: DataFrame, column: str, files: dict[str, int]) -> DataFrame:
    """Repartition `rows` so that each output file is written by its own task.

    Rows are hashed on source file name and row index, so identical rows also spread evenly.
    """
    task_offsets = list(accumulate(files.values(), initial=0))
    total_tasks = task_offsets.pop()
    task_ranges = pa.table(
        {"share": list(files), "tasks": list(files.values()), "first": task_offsets}
    )
    join_condition = col(column).cast("string") == col("share")
    return (
        rows.withColumn("place", xxhash64("_metadata.file_name", "_metadata.row_index"))
        .join(rows.sparkSession.createDataFrame(task_ranges), join_condition)
        .repartitionById(
            total_tasks, (col("first") + pmod("place", "tasks")).cast("int")
        )
    )


def find_stale_folders(
    lake: Lake, retention: RetentionPolicy = DEFAULT_RETENTION
) -> DataFrame:
    """Return the folders of superseded versions and failed writes, with their `files` and `bytes`.

    Spark lists the files and their sizes without opening them. The log, checkpoints and
    in-flight batches are never included.
    """
    stale_folders, scan_paths = [], []
    for table_name, history in lake.histories().items():
        for folder, reason in history.leftovers(retention):
            stale_folders.append((table_name, folder, reason))
            uncommitted = (
                history.storage.matching(f"{folder}/{pattern}")
                for pattern in _UNCOMMITTED_GLOBS
            )
            scan_paths += chain([folder], *uncommitted)
    folders = lake.spark.createDataFrame(
        stale_folders, "tableName string, folder string, reason string"
    )
    files = lake.spark.read.load(scan_paths, "binaryFile", recursiveFileLookup=True)
    depths = sequence(lit(1), regexp_count("path", lit("/")))
    ancestors = transform(
        depths, lambda depth: array_join(F.slice(split("path", "/"), 1, depth), "/")
    )
    sizes = (
        files.select(explode(ancestors).alias("folder"), "length")
        .groupBy("folder")
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
    )
    relative_path = substring("folder", len(lake.root) + 2, length("folder")).alias(
        "folder"
    )
    report = folders.join(sizes, "folder", "left").fillna(0)
    return materialize(
        report.select("tableName", relative_path, "reason", "files", "bytes")
    )


def clean_up_lake(
    lake: Lake, retention: RetentionPolicy = DEFAULT_RETENTION
) -> DataFrame:
    """Delete the folders reported by `find_stale_folders`, and return that report.

    Folders written by an earlier run are not deleted, and cause `DeletionIncomplete` to be raised.
    """
    report = find_stale_folders(lake, retention)
    histories = lake.histories().values()
    if remaining := [
        folder for history in histories for folder in history.clean_up(retention)
    ]:
        raise DeletionIncomplete(remaining)
    return report.withColumn("removed", lit(True))


def silver_compaction(
    spark: SparkSession, data_dir: str, appends: int = 3
) -> DataFrame:
    """Load silver in several appends, compact it, and return per-partition statistics."""
    silver = Lake.scratch(spark).silver
    history = read_history(spark, data_dir)
    # Assign rows round-robin, so every row is loaded and each append covers nearly all dates.
    assigned_batch = pmod("_metadata.row_index", lit(appends))
    for batch_index in range(appends):
        silver.append(history.filter(assigned_batch == batch_index), rebalance=False)
    file_counts = compact(silver)
    clicks_by_date = silver.read().groupBy("clickDate")
    return clicks_by_date.agg(
        count("*").alias("rowCount"),
        count_distinct("eventId").alias("eventCount"),
        F.min("clickTS").alias("firstClick"),
        F.max("clickTS").alias("lastClick"),
    ).join(file_counts, "clickDate")
