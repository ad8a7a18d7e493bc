"""Helpers to start streaming queries and identify micro-batches for idempotent writes on replay."""

from collections.abc import Callable
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickstrata.sources.scratch import cached

# Triggers. Any other value is a processing-time interval such as "15 seconds".
AVAILABLE_NOW = "available-now"
IMMEDIATE_TRIGGER = "0 seconds"

# Maximum micro-batch size when processing a backlog of files.
MAX_BATCH_BYTES = 64 << 30


class MicroBatch(NamedTuple):
    """A micro-batch identifier. `stream` is stable per checkpoint, so replays compare equal."""

    stream: str
    number: int

    @property
    def label(self) -> str:
        """A path-safe name for this batch."""
        return f"{self.stream}-{self.number}"


def stream_writer(stream: DataFrame, checkpoint: str, trigger: str) -> DataStreamWriter:
    """Build an append-mode writer. With `AVAILABLE_NOW`, the query stops once it has caught up."""
    writer = stream.writeStream.outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_foreach_batch(
    writer: DataStreamWriter,
    handler: Callable[[DataFrame, MicroBatch], None],
    cache: bool = False,
) -> StreamingQuery:
    """Start a query that calls `handler` per batch. Set `cache` if the handler reads it twice."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if cache else nullcontext():
            handler(
                batch_df, MicroBatch(current_stream_id(batch_df.sparkSession), batch_id)
            )

    return writer.foreachBatch(process_batch).start()


def start_update_stream(
    writer: DataStreamWriter,
    handler: Callable[[DataFrame, MicroBatch], None],
    reads_once: bool = False,
) -> StreamingQuery:
    """Start an update-mode aggregation query, passing each batch's updated groups to `handler`.

    `reads_once` skips caching; `handler` must then fully consume every batch, including replays.
    """
    if reads_once:
        return start_foreach_batch(writer.outputMode("update"), handler)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Spark commits state only if every row is consumed, even for a batch already written.
        batch_df.count()
        handler(batch_df, batch)

    return start_foreach_batch(writer.outputMode("update"), process_batch, cache=True)


def current_stream_id(spark: SparkSession) -> str | None:
    """Return the id of the streaming query whose batch this thread is processing, if any."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")
