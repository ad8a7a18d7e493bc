"""Fault-tolerant appends that never lose or duplicate rows.

While a stream is a store's only writer, it uses Spark's file sink, whose metadata log commits each
batch atomically. That log would hide files from other writers, so the first batch job to modify
the store archives it. Subsequent appends are fully written to a staging directory and then moved
into place. An interrupted move is completed the next time the store is accessed.
"""

import logging
import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType

from clickstrata.schemas import build_schema
from clickstrata.session import setting
from clickstrata.sources.batches import (
    MicroBatch,
    current_stream_id,
    start_foreach_batch,
)
from clickstrata.sources.history import VersionHistory, Version
from clickstrata.sources.layout import Layout

SINK_LOG = "_spark_metadata"

# Subdirectory of a staged version that holds the excluded rows.
_FILTERED = "_sifted"

_log = logging.getLogger(__name__)


class ConcurrentWrite(RuntimeError):
    """Raised when a rewrite is aborted to avoid losing data from a concurrent writer."""


class StagedVersion(NamedTuple):
    """A partially written `version` and the rows excluded from it (`aside`)."""

    version: Version
    aside: DataFrame


class Store(ABC):
    """Base class for a Parquet dataset with the given `layout` and writes tracked in `history`."""

    def __init__(self, spark: SparkSession, history: VersionHistory, layout: Layout):
        self.spark = spark
        self.history = history
        self.layout = layout
        self._storage = history.storage
        self._storage.ensure_folder(history.empty_folder)
        self._sink_streams = f"{history.path}/_sink_stream"
        self._retired_log = f"{history.path}/_retired_sink_log"
        self._last_write = f"{history.path}/_last_write"
        self._expected_write: list[str] | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows."""

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append all rows of `df`. If this raises an error, no rows are appended."""
        staging_dir = self.history.bulk_staging_folder()
        self._stage(staging_dir, df, rebalance)
        try:
            self._finish_moves()
        except Exception:
            _log.exception(
                "the rows in %s are stored, and are moved in on the next use",
                staging_dir,
            )
        else:
            self._storage.remove(staging_dir)

    def append_batch(
        self, df: DataFrame, batch: MicroBatch, rebalance: bool = True
    ) -> None:
        """Append a micro-batch exactly once. Its staging directory is kept until the next batch."""
        self._stage(self.history.staging_folder(batch.label), df, rebalance)
        self._finish_moves()
        previous_dir = self.history.staging_folder(
            MicroBatch(batch.stream, batch.number - 1).label
        )
        if self._storage.created(previous_dir):
            self._storage.remove(previous_dir)

    def has_batch(self, batch: MicroBatch) -> bool:
        """Return whether a stream's current micro-batch was already committed before a restart."""
        self._retire_sink()
        attempt_dirs = self._storage.matching(
            f"{self.history.staging_folder(batch.label)}/*"
        )
        return any(map(self._storage.is_complete, attempt_dirs))

    @contextmanager
    def appending_batch(self, df: DataFrame, batch: MicroBatch) -> Iterator[DataFrame]:
        """Stage a new micro-batch, yield the staged rows, and append them if the block succeeds."""
        self._retire_sink()
        staging_dir = self.history.staging_folder(batch.label)
        if not self._storage.exists(staging_dir):
            self._storage.create_folder(staging_dir)
        attempt_dir = f"{staging_dir}/{uuid4().hex}"
        self.layout.writer(df).save(attempt_dir)
        yield self.spark.read.schema(self.layout.schema).parquet(attempt_dir)
        self._storage.mark_complete(attempt_dir)
        self.append_batch(df, batch)

    def start_appending(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query that appends to this store without repartitioning."""
        if not (self._sink_folder() or self._is_unwritten()):
            return start_foreach_batch(
                writer, partial(self.append_batch, rebalance=False)
            )
        if self.layout.partition_column:
            writer = writer.partitionBy(self.layout.partition_column)
        query = self._start_sink(writer.format("parquet"))
        if self._storage.names_in(self._sink_streams) not in ([], [query.id]):
            query.stop()
            raise RuntimeError(
                f"{self.history.path} was filled from another checkpoint"
            )
        self._storage.touch(f"{self._sink_streams}/{query.id}")
        return query

    @contextmanager
    def rewriting(self) -> Iterator[None]:
        """Guard a read-modify-write with optimistic locking: a concurrent write fails the commit."""
        if self._expected_write is not None:
            yield
            return
        self._retire_sink()
        self._finish_moves()
        self._expected_write = self._storage.names_in(self._last_write)
        try:
            yield
        finally:
            self._expected_write = None

    def draft(self, df: DataFrame, exclude_col: str, label: str = "") -> StagedVersion:
        """Stage a version from rows where `exclude_col` is false, splitting off those where it is true.

        Both sets are written in a single pass without a shuffle. The version is hidden from readers
        until passed to `publish` in the same `rewriting` block, which also deletes the excluded rows.
        """
        version = self.history.begin(label)
        split_dir = f"{version.folder}/{_FILTERED}"
        retained_dir = f"{split_dir}/{exclude_col}=false"
        excluded_dir = f"{split_dir}/{exclude_col}=true"
        split_layout = Layout(
            build_schema(self.layout.schema, **{exclude_col: BooleanType()})
        )
        partition_cols = [
            name for name in (exclude_col, self.layout.partition_column) if name
        ]
        # Concurrent writers let a task keep a file open per split, avoiding a sort on `exclude_col`.
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
            split_layout.writer(df).partitionBy(*partition_cols).save(split_dir)
        self._storage.move_files(
            {retained_dir: self._content_folder(version)}, own=True
        )
        self._storage.ensure_folder(excluded_dir)
        return StagedVersion(
            version, self.spark.read.schema(self.layout.schema).parquet(excluded_dir)
        )

    @abstractmethod
    def _content_folder(self, version: Version) -> str:
        """Return the data directory for a new `version`."""

    @abstractmethod
    def _is_unwritten(self) -> bool:
        """Return whether the store has never been written to."""

    @abstractmethod
    def _sink_folder(self) -> str | None:
        """Return the directory tracked by a file sink metadata log, if any."""

    @abstractmethod
    def _start_sink(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start Spark's file sink on this store."""

    @abstractmethod
    def _move_in(self, attempt_dir: str) -> None:
        """Move the files of a staged append into place, making them visible to readers."""

    def _has_sink_log(self, path: str) -> bool:
        log_dir = f"{path}/{SINK_LOG}"
        if not self._storage.exists(log_dir):
            return False
        if is_archived := self._storage.exists(self._retired_log):
            # A stale reader can recreate the metadata log empty, which would hide all rows.
            self._storage.rename(log_dir, f"{self._retired_log}/{uuid4().hex}")
        return not is_archived

    def _drop_set_aside(self, staged: StagedVersion | None) -> None:
        if staged:
            self._storage.remove(f"{staged.version.folder}/{_FILTERED}")

    def _commit(self, path: str) -> None:
        """Mark a rewrite's output complete, or raise `ConcurrentWrite` on a write conflict."""
        if self._storage.names_in(self._last_write) != self._expected_write:
            raise ConcurrentWrite(
                f"{self.history.path} was written to during a rewrite"
            )
        self._storage.mark_complete(path)
        self._note_write()
        self._expected_write = self._storage.names_in(self._last_write)

    def _note_write(self) -> None:
        """Rotate the write token so that an in-progress rewrite can detect the conflict."""
        token_path = f"{self._last_write}/{uuid4().hex}"
        for previous_token in self._storage.names_in(self._last_write)[:1]:
            # A concurrent caller completing the same move may have already renamed the token.
            with suppress(OSError, Py4JJavaError):
                self._storage.rename(f"{self._last_write}/{previous_token}", token_path)
        self._storage.touch(token_path)

    def _stage(self, staging_dir: str, df: DataFrame, rebalance: bool) -> None:
        """Write `df` under `staging_dir`, unless a previous attempt already completed."""
        self._retire_sink()
        if not self._storage.exists(staging_dir):
            self._storage.create_folder(staging_dir)
        attempt_dirs = (
            f"{staging_dir}/{name}" for name in self._storage.names_in(staging_dir)
        )
        if not any(map(self._storage.is_complete, attempt_dirs)):
            attempt_dir = f"{staging_dir}/{uuid4().hex}"
            self.layout.writer(df, rebalance).save(attempt_dir)
            self._storage.mark_complete(attempt_dir)

    def _finish_moves(self) -> None:
        for attempt_dir in self.history.unmoved_appends():
            self._note_write()
            self._move_in(attempt_dir)
            self.history.mark_moved(attempt_dir)

    def _retire_sink(self) -> None:
        """Hide uncommitted sink files and archive the metadata log so later writes are visible."""
        sink_dir = self._sink_folder()
        if not sink_dir:
            return
        stream_ids = self._storage.names_in(self._sink_streams)
        active_ids = {query.id for query in self.spark.streams.active} - {
            current_stream_id(self.spark)
        }
        if active_ids.intersection(stream_ids):
            raise ConcurrentWrite(
                f"stop the stream that writes to {self.history.path} first"
            )
        pattern = "*/*.parquet" if self.layout.partition_column else "*.parquet"
        committed_files = set(map(posixpath.basename, self.read().inputFiles()))
        for parent, name in map(
            posixpath.split, self._storage.matching(f"{sink_dir}/{pattern}")
        ):
            if name not in committed_files:
                self._storage.rename(
                    f"{parent}/{name}", f"{parent}/_uncommitted-{name}"
                )
        # The stream may replay its last batch, so record it as committed to avoid duplicates.
        batch_ids = (
            name.partition(".")[0]
            for name in self._storage.names_in(f"{sink_dir}/{SINK_LOG}")
        )
        last_batch_id = max(
            (int(batch_id) for batch_id in batch_ids if batch_id.isdigit()), default=-1
        )
        for stream_id in stream_ids:
            attempt_dir = f"{self.history.staging_folder(MicroBatch(stream_id, last_batch_id).label)}/sink"
            self.history.mark_moved(attempt_dir)
            self._storage.mark_complete(attempt_dir)
        self._storage.rename(f"{sink_dir}/{SINK_LOG}", self._retired_log)
