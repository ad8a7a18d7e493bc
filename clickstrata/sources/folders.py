"""Versioned Parquet storage under a single path, readable without a catalog.

Files are immutable. Appends add files, and any other change is written to a new version folder
that becomes visible on commit. A failed write therefore has no effect, and active readers keep
the files they started with. Each folder supports only one writer at a time.
"""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_extract
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickstrata.sources.history import UNPARTITIONED, VersionHistory, Version
from clickstrata.sources.layout import Layout
from clickstrata.sources.stores import SINK_LOG, StagedVersion, Store


class VersionedFolder(Store):
    """A dataset with the given `layout`, stored in the version folders of `history`."""

    def __init__(self, spark: SparkSession, history: VersionHistory, layout: Layout):
        super().__init__(spark, history, layout)
        self._latest: Version | None = None
        self._sink: str | None = None
        # Maps each partition folder name to its current location, or None if it was emptied.
        self._locations: dict[str, str | None] = {}

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if nothing has been written."""
        self._catch_up()
        return self._latest

    def partitions(self) -> list[str]:
        """List the non-empty partitions."""
        return sorted(self.layout.partitions_named(self._live()))

    def read(self) -> DataFrame:
        """Read the latest version of the dataset."""
        self._finish_moves()
        return self._read(self._live().values())

    def read_version(self, version: Version) -> DataFrame:
        """Read the dataset as of `version`, including any later appends to its folders."""
        return self._read(self.history.snapshot(version))

    def partition_bytes(self) -> dict[str, int]:
        """Return each partition's size in bytes. Intended for datasets with few partitions."""
        locations = self._live()
        return dict(
            zip(
                self.layout.partitions_named(locations),
                map(self._storage.size, locations.values()),
            )
        )

    def file_counts(self) -> DataFrame:
        """Return the number of `files` and `bytes` per partition, without opening any file."""
        partition_field = self.layout.schema[self.layout.partition_column]
        paths = list(self._live().values()) or self.history.empty_folder
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        partition_value = regexp_extract("path", r"=([^/]*)/[^/]*$", 1).cast(
            partition_field.dataType
        )
        return files_df.groupBy(partition_value.alias(partition_field.name)).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def publish(
        self,
        df: DataFrame,
        label: str = "",
        partitions: Collection[str] | None = None,
        rebalance: bool = True,
        draft: StagedVersion | None = None,
    ) -> Version:
        """Overwrite `partitions` with `df`, or the whole dataset if `partitions` is None.

        `df` may be derived from this folder. Other partitions are not rewritten. If `draft` is
        given, `df` is appended to that staged version and committed under its label.
        """
        with self.rewriting():
            version = draft.version if draft else self.history.begin(label)
            self.layout.writer(df, rebalance).mode("append").save(version.folder)
            self._drop_set_aside(draft)
            return self._complete(
                version, self.partitions() if partitions is None else partitions
            )

    def drop_partitions(self, partitions: Collection[str], label: str = "") -> Version:
        """Commit a new version with `partitions` removed."""
        with self.rewriting():
            return self._complete(self.history.begin(label), partitions)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str,
        partitions: Collection[str],
    ) -> Version:
        """Merge `changes_df` into the existing rows. Idempotent per `label`.

        `merge_fn` receives the union of the changes and the existing rows in `partitions`, and
        returns their new contents. `partitions` must include every partition the changes affect.
        """
        if existing_version := self.history.find(label):
            return existing_version
        with self.rewriting():
            locations = self._live()
            subfolders = map(self.layout.subfolder, partitions)
            existing_df = self._read(
                locations[name] for name in subfolders if name in locations
            )
            union_df = existing_df.union(changes_df.select(*self.layout.schema.names))
            return self.publish(merge_fn(union_df), label, partitions)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append `df`. No rows are added if this raises an error."""
        if self._is_unwritten():
            self.publish(df, rebalance=rebalance)
        else:
            super().append(df, rebalance)

    def _content_folder(self, version: Version) -> str:
        return version.folder

    def _is_unwritten(self) -> bool:
        self._finish_moves()
        return self.latest() is None

    def _sink_folder(self) -> str | None:
        self._catch_up()
        return self._sink

    def _start_sink(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start(self._claim_for_sink())

    def _claim_for_sink(self) -> str:
        if not self._sink:
            folder = self.history.begin("stream").folder
            self._storage.ensure_folder(f"{folder}/{SINK_LOG}")
            self._storage.mark_complete(folder)
        return self._sink_folder()

    def _move_in(self, staging_path: str) -> None:
        if self.latest() is None:
            self._storage.mark_complete(self.history.begin().folder)
        locations = self._live()
        latest_folder = self._latest.folder
        if self.layout.partition_column:
            names = self._storage.names_in(staging_path)
            targets = {
                f"{staging_path}/{name}": locations.get(name, f"{latest_folder}/{name}")
                for name in names
            }
        else:
            targets = {staging_path: latest_folder}
        self._storage.move_files(targets, own=self._storage.created(staging_path))
        self._catch_up()

    def _complete(
        self, version: Version, replaced_partitions: Collection[str]
    ) -> Version:
        # An empty folder acts as a tombstone for a partition with no remaining rows.
        for partition in set(replaced_partitions) & set(self.partitions()):
            self._storage.ensure_folder(
                f"{version.folder}/{self.layout.subfolder(partition)}"
            )
        self._commit(version.folder)
        self._catch_up()
        return version

    def _read(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self.layout.schema)
        if self._sink:
            df = reader.parquet(self._sink)
        else:
            paths = list(folders) or [self.history.empty_folder]
            df = reader.option("basePath", self.history.path).parquet(*paths)
        return df.select(*self.layout.schema.names)

    def _live(self) -> dict[str, str]:
        if self._sink_folder():
            return self.history.data_folders([self._latest])
        return {
            name: location for name, location in self._locations.items() if location
        }

    def _catch_up(self) -> None:
        """Refresh the cached metadata with new writes from this run or any other."""
        versions = self.history.versions(
            since=self._latest.number if self._latest else 0
        )
        self._latest = max(versions, default=self._latest)
        if versions and self._has_sink_log(self._latest.folder):
            if not self._sink:
                self._sink = self._latest.folder
                self._announce({UNPARTITIONED: self._sink})
            return
        self._sink = None
        new_locations = {
            name: None if self._storage.is_empty(folder) else folder
            for name, folder in self.history.data_folders(versions).items()
            if folder != self._locations.get(name)
        }
        if changed_locations := dict(new_locations.items() - self._locations.items()):
            self._announce(changed_locations)
            self._locations |= changed_locations

    def _announce(self, locations: dict[str, str | None]) -> None:
        """Hook for catalog-backed subclasses to sync changed locations to the catalog."""
