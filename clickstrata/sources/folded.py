"""A merge-on-read table whose upsert cost is proportional to the number of changed rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickstrata.sources.folders import VersionedFolder
from clickstrata.sources.history import Version

LOAD_COLUMN = "load"

_BASE_LOAD_ID = 0

# Compaction is due once more than this many loads are pending, regardless of their size.
_MAX_PENDING_LOADS = 100


class MergeOnReadTable:
    """A compacted base plus incremental loads, merged at read time by `merge_fn`.

    `merge_fn` must give the same result regardless of how its input was previously merged. Loads
    are compacted into the base once they exceed its size, which limits write amplification.
    """

    def __init__(
        self, folder: VersionedFolder, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        self._folder, self._combine = folder, merge_fn
        self.history = folder.history

    def upsert(self, changes_df: DataFrame, label: str) -> Version:
        """Write pre-merged changes as a new version, without a table scan. Idempotent per `label`."""
        if existing_version := self.history.find(label):
            return existing_version
        latest = self._folder.latest()
        return self._publish(
            changes_df, latest.number if latest else _BASE_LOAD_ID, label, replaced=[]
        )

    def fold_if_due(self) -> bool:
        """Compact pending loads into the base if their size or count exceeds the threshold."""
        with self._folder.rewriting():
            sizes = self._folder.partition_bytes()
            pending_sizes = [
                size for load_id, size in sizes.items() if load_id != str(_BASE_LOAD_ID)
            ]
            is_due = (
                2 * sum(pending_sizes) > sum(sizes.values())
                or len(pending_sizes) > _MAX_PENDING_LOADS
            )
            if is_due:
                self._publish(self.read(), _BASE_LOAD_ID, "fold", replaced=list(sizes))
        return is_due

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self.read_version(self._folder.latest())

    def read_version(self, version: Version | None) -> DataFrame:
        """Read the table as of `version`."""
        if version is None:
            return self._folder.read().drop(LOAD_COLUMN)
        df = self._folder.read_version(version).drop(LOAD_COLUMN)
        return self._combine(df) if len(self.history.snapshot(version)) > 1 else df

    def _publish(
        self, df: DataFrame, load_id: int, label: str, replaced: list[str]
    ) -> Version:
        load_df = df.withColumn(LOAD_COLUMN, lit(load_id))
        return self._folder.publish(load_df, label, replaced, rebalance=False)
