"""Cache intermediate results, or materialize them on shared storage until Spark exits."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from clickstrata.sources.layout import Layout
from clickstrata.sources.storage import Storage

_STEP_SETTINGS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)

_FOLDERS: WeakKeyDictionary[DataFrame, tuple[Storage, str]] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names; only a local session may go without one."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir := configured_dir or spark.sparkContext.getCheckpointDir():
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder and return its path."""
    return _create_folder(spark)[1]


def materialize(
    rows: DataFrame, by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Write `rows` to a scratch folder, optionally partitioned `by` a column, and read them back.

    This truncates lineage and tolerates executor loss. It also gives the planner accurate size
    statistics, so the result is broadcast only if it is below the session's broadcast threshold.
    """
    spark = rows.sparkSession
    storage, folder = _create_folder(spark)
    Layout(rows.schema, by).writer(rows, rebalance).mode("append").save(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _FOLDERS[materialized_df] = storage, folder
    return materialized_df


def discard(*materialized_dfs: DataFrame) -> None:
    """Delete the scratch folders backing `materialize` results, which must not be read again."""
    for df in materialized_dfs:
        storage, folder = _FOLDERS.pop(df)
        storage.remove(folder)


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[None]:
    """Configure the session for a series of materialized steps, restoring its settings on exit.

    Shuffle files are deleted after each step. Otherwise they remain until garbage collection,
    and the job needs enough disk space for all steps at once. Skew join optimization is also
    forced, even if it adds a shuffle.
    """
    original_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    for key in original_conf:
        spark.conf.set(key, "true")
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_folder(spark: SparkSession) -> tuple[Storage, str]:
    checkpoint_root = get_checkpoint_root(spark)
    storage = Storage(spark, checkpoint_root)
    folder = storage.absolute(f"{checkpoint_root}/clickstrata-{uuid4().hex}")
    storage.create_folder(folder, remove_on_exit=True)
    return storage, folder
