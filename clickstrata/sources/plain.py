"""A Parquet folder containing only current files, so external tools can read it directly by path."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickstrata.sources.history import VersionHistory, Version
from clickstrata.sources.layout import Layout
from clickstrata.sources.stores import StagedVersion, Store


class PlainFolder(Store):
    """An unpartitioned dataset at `path`. Staged and replaced data is stored under `history`."""

    def __init__(
        self, spark: SparkSession, path: str, history: VersionHistory, layout: Layout
    ):
        super().__init__(spark, history, layout)
        self.path = path
        self._finish_swap()
        if not self._storage.exists(path):
            self._storage.create_folder(path)
        self._finish_moves()

    def read(self) -> DataFrame:
        """Read the current contents of the dataset."""
        self._finish_moves()
        return self.spark.read.schema(self.layout.schema).parquet(self.path)

    def generation(self) -> int:
        """Return the generation number, which starts at 0 and increases with each overwrite."""
        return max((version.number for version in self.history.versions()), default=0)

    def publish(
        self, df: DataFrame, label: str = "", draft: StagedVersion | None = None
    ) -> None:
        """Overwrite the dataset with `df`, which may be derived from this folder.

        If `draft` is given, `df` is appended to that staged version and committed under its label.
        """
        self.replace(self.layout.writer(df).mode("append").save, label, draft)

    def replace(
        self,
        write_fn: Callable[[str], None],
        label: str = "",
        draft: StagedVersion | None = None,
    ) -> None:
        """Populate a new folder with `write_fn`, then swap it in. A failed write has no effect."""
        with self.rewriting():
            version = draft.version if draft else self.history.begin(label)
            write_fn(self._content_folder(version))
            self._drop_set_aside(draft)
            self._commit(version.folder)
        self._finish_swap()

    def _finish_swap(self) -> None:
        for version in self.history.versions()[-1:]:
            if self._storage.exists(self._content_folder(version)):
                if self._storage.exists(self.path):
                    self._storage.move_folder(
                        self.path, self.history.replaced_folder(version)
                    )
                self._storage.move_folder(self._content_folder(version), self.path)

    def _content_folder(self, version: Version) -> str:
        return f"{version.folder}/new"

    def _is_unwritten(self) -> bool:
        output_paths = (self.path, self._sink_streams, self._last_write)
        return not any(map(self._storage.names_in, output_paths))

    def _sink_folder(self) -> str | None:
        return self.path if self._has_sink_log(self.path) else None

    def _start_sink(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start(self.path)

    def _move_in(self, staging_path: str) -> None:
        self._storage.move_files(
            {staging_path: self.path}, own=self._storage.created(staging_path)
        )
