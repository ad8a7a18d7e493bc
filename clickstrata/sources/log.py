"""The click log, backed by a Kafka topic or by Parquet files with the same schema."""

import posixpath
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    substring_index,
    timestamp_millis,
    unix_micros,
    unix_millis,
)

from clickstrata.schemas import LOG_SCHEMA
from clickstrata.session import configure
from clickstrata.sources.batches import MAX_BATCH_BYTES
from clickstrata.sources.storage import Storage

DEFAULT_TOPIC = "ad-clicks"


class ClickLog(Protocol):
    """An append-only log whose rows conform to `LOG_SCHEMA`."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append `messages_df`, which has the columns key, value, offset and timestamp."""

    def read(self) -> DataFrame:
        """Read all messages currently in the log."""

    def stream(self) -> DataFrame:
        """Read the log as a stream, starting from the earliest message on the first run."""

    def batches(
        self, checkpoint: str, first_batch: int, last_batch: int | None = None
    ) -> DataFrame:
        """Read the messages in a checkpoint's batches `first_batch` through `last_batch`.

        If `last_batch` is None, read to the end of the log, including unconsumed messages.
        """


@dataclass(frozen=True)
class FileLog:
    """A Parquet-backed log that supports one publisher at a time and any number of readers."""

    spark: SparkSession
    path: str
    topic: str = DEFAULT_TOPIC
    max_batch_bytes: int | None = MAX_BATCH_BYTES

    def __post_init__(self) -> None:
        configure(self.spark)

    @property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.path)

    def create(self) -> Self:
        """Create an empty log if none exists."""
        self._storage.ensure_folder(self.path)
        return self

    def publish(self, messages_df: DataFrame) -> None:
        """Append `messages_df` to topic partition 0, preserving the supplied offsets."""
        constant_cols = {
            "topic": lit(self.topic),
            "partition": lit(0),
            "timestampType": lit(0),
        }
        messages_df.withColumns(constant_cols).select(*LOG_SCHEMA.names).write.mode(
            "append"
        ).parquet(self.path)

    def read(self) -> DataFrame:
        """Read all messages currently in the log."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def stream(self) -> DataFrame:
        """Stream the log files, oldest first, with up to `max_batch_bytes` per micro-batch."""
        reader = self.spark.readStream.schema(LOG_SCHEMA)
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        # The file stream source accepts a folder or a glob pattern, but not a single file path.
        folder, name = posixpath.split(self.path)
        pattern = f"{{{name}}}" if self._storage.is_file(self.path) else name
        return reader.parquet(posixpath.join(folder, pattern))

    def batches(
        self, checkpoint: str, first_batch: int, last_batch: int | None = None
    ) -> DataFrame:
        """Read a stream's messages from `first_batch` through `last_batch` or the end of the log."""
        files_df = self.spark.read.load(self.path, "binaryFile").select(
            col("_metadata.file_name").alias("name"),
            unix_millis("modificationTime").alias("written"),
            lit(sys.maxsize).alias("batchId"),
        )
        if Storage(self.spark, checkpoint).exists(f"{checkpoint}/sources/0"):
            source_log_df = self.spark.read.json(
                f"{checkpoint}/sources/0", "path string, batchId long"
            )
            files_df = files_df.union(
                source_log_df.select(
                    substring_index("path", "/", -1), lit(None), "batchId"
                )
            )
        batch_files_df = (
            files_df.groupBy("name")
            .agg(F.min("written").alias("written"), F.min("batchId").alias("batchId"))
            .filter(
                col("batchId").between(
                    first_batch, sys.maxsize if last_batch is None else last_batch
                )
            )
        )
        (min_mtime_ms,) = batch_files_df.agg(F.min("written")).first()
        if min_mtime_ms is None:
            return self.read().limit(0)
        # Filter on modification time to prune older files without opening them.
        mtime_filter = col("_metadata.file_modification_time") >= timestamp_millis(
            lit(min_mtime_ms)
        )
        join_condition = col("_metadata.file_name") == col("name")
        return (
            self.read()
            .filter(mtime_filter)
            .join(batch_files_df, join_condition, "left_semi")
        )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. Requires Spark's Kafka connector, which receives `options` (e.g. auth)."""

    spark: SparkSession
    servers: str
    topic: str = DEFAULT_TOPIC
    max_batch_messages: int | None = 500_000_000
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        configure(self.spark)

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self, starting_offsets: str = "earliest") -> dict[str, str]:
        # Without minPartitions, a large topic partition would be read by a single task.
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        options = {
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
            "minPartitions": min_partitions,
        }
        return options | self._connection

    def publish(self, messages_df: DataFrame) -> None:
        """Write `messages_df` to the topic. The job fails if the broker does not accept a message."""
        writer = messages_df.select("key", "value").write.format("kafka")
        writer.options(**self._connection, topic=self.topic).save()

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        return self.spark.read.format("kafka").options(**self._subscription()).load()

    def stream(self) -> DataFrame:
        """Stream the topic with up to `max_batch_messages` per micro-batch."""
        options = self._subscription()
        if self.max_batch_messages:
            options["maxOffsetsPerTrigger"] = str(self.max_batch_messages)
        return self.spark.readStream.format("kafka").options(**options).load()

    def batches(
        self, checkpoint: str, first_batch: int, last_batch: int | None = None
    ) -> DataFrame:
        """Read a stream's messages from `first_batch` through `last_batch` or the end of the topic."""

        def read_end_offsets(batch_id: int) -> str:
            entry = self.spark.read.text(
                f"{checkpoint}/offsets/{batch_id}", wholetext=True
            ).first()
            return entry.value.splitlines()[-1]

        options = self._subscription(
            read_end_offsets(first_batch - 1) if first_batch else "earliest"
        )
        if last_batch is not None:
            options["endingOffsets"] = read_end_offsets(last_batch)
        return self.spark.read.format("kafka").options(**options).load()


def replay_in_stages(source: ClickLog, target: FileLog, stages: int) -> Iterator[int]:
    """Copy `source` to `target` in time order, preserving offsets and yielding after each stage.

    The stages are roughly equal in size. This simulates a growing log for streaming queries.
    """
    messages_df = source.read()
    timestamp_us = unix_micros("timestamp")
    quantiles = [stage / stages for stage in range(1, stages)]
    boundaries = messages_df.agg(percentile_approx(timestamp_us, quantiles)).first()[
        0
    ] or [0] * len(quantiles)
    for stage, (start, end) in enumerate(
        pairwise([-sys.maxsize, *boundaries, sys.maxsize])
    ):
        messages_df.filter((timestamp_us >= start) & (timestamp_us < end)).write.mode(
            "append"
        ).parquet(target.path)
        yield stage


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """Return the ID of the last batch committed to `checkpoint`, or -1 if there is none."""
    commits = Storage(spark, checkpoint).names_in(f"{checkpoint}/commits")
    return max((int(name) for name in commits if name.isdigit()), default=-1)
