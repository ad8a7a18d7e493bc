"""Merge and upsert sinks for streaming aggregate tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickstrata.sources.batches import MicroBatch
from clickstrata.sources.folded import MergeOnReadTable
from clickstrata.sources.scratch import cached
from clickstrata.sources.tables import Table

# A merge rewrites every affected partition, so it should run less often than an append.
MERGE_TRIGGER = "1 minute"


def merge_batch(
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: MicroBatch,
) -> None:
    """Idempotently merge a batch's aggregates into `table` and clean up expired versions."""
    if table.latest() is None:
        table.publish(merge_fn(updates_df), batch.label)
        return
    with cached(updates_df):
        table.merge(
            updates_df, merge_fn, batch.label, table.layout.partitions_of(updates_df)
        )
    # Only a stream's last batch can be replayed, so older labels do not need to be retained.
    table.history.clean_up(keep_labels=False)


def upsert_batch(
    table: MergeOnReadTable, updates_df: DataFrame, batch: MicroBatch
) -> None:
    """Idempotently upsert a batch's aggregates. Existing rows are untouched until compaction is due."""
    table.upsert(updates_df, batch.label)
    if table.fold_if_due():
        table.history.clean_up(keep_labels=False)
