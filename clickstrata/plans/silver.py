"""Silver table updates: replays, deduplication, corrections and schema evolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType

from clickstrata.operators.joins import flag_by_bloom_filter, split_by_bloom_filter
from clickstrata.operators.layers import is_valid, to_silver, with_typed_columns
from clickstrata.operators.picks import last_per_key, deduplicate_clicks
from clickstrata.plans.retired import get_known_event_ids, retire_events
from clickstrata.schemas import (
    POSITION_COLUMNS,
    SILVER_SCHEMA,
    payload_fields,
    build_schema,
)
from clickstrata.sources.batches import AVAILABLE_NOW
from clickstrata.sources.datasets import (
    create_lake_with_history,
    open_log,
    read_history,
    read_table,
)
from clickstrata.sources.lake import Lake
from clickstrata.sources.layout import Layout
from clickstrata.sources.scratch import discard, materialize, stepwise
from clickstrata.sources.tables import Table
from clickstrata.streaming.layers import start_silver

_DEDUPLICATED_LAYOUT = Layout(
    build_schema(SILVER_SCHEMA, copies=LongType()), "clickDate"
)

# Columns reported for each click that a correction removes or inserts.
_CHANGE_COLUMNS = ("eventId", "campaignId", "clickTS", "clickDate", "revenue")

# Flags clicks that may match a correction. No column added to silver can have this name.
_CORRECTION_CANDIDATE = "may-be-corrected"


def replay_bronze(bronze: DataFrame, silver: Table) -> DataFrame:
    """Append the valid clicks of `bronze` whose eventId is new to `silver`, and return them.

    Messages archived more than once are deduplicated. Replays are idempotent and do not restore
    deleted, erased or expired clicks.
    """
    fields = payload_fields(silver.layout.schema)
    return add_missing_events(
        to_silver(bronze, POSITION_COLUMNS, fields), silver, POSITION_COLUMNS
    )


def add_missing_events(
    clicks: DataFrame, silver: Table, position_columns: Sequence[str] = ()
) -> DataFrame:
    """Append the valid `clicks` whose eventId has never been in `silver`, and return them.

    If `position_columns` is given, duplicates at the same log position are dropped. `clicks` is
    read twice: missing events are first identified by ID alone, to avoid materializing known clicks.
    """
    with stepwise(silver.spark):
        incoming_ids = materialize(clicks.select("eventId").distinct())
        # The semi join implies this filter; applying it to both joins lets them share a scan and shuffle.
        non_null_ids = incoming_ids.filter(col("eventId").isNotNull())
        known_ids = (
            get_known_event_ids(silver)
            .join(non_null_ids, "eventId", "left_semi")
            .distinct()
        )
        new_ids = materialize(non_null_ids.join(known_ids, "eventId", "left_anti"))
        missing = clicks.join(new_ids, "eventId", "left_semi")
        missing = materialize(
            missing.distinct().drop(*position_columns) if position_columns else missing
        )
    discard(incoming_ids, new_ids)
    silver.append(missing)
    return missing


def write_deduplicated(clicks: DataFrame, lake: Lake) -> DataFrame:
    """Write each event's earliest click to deduplicated_silver, and return the table."""
    table = lake.table("deduplicated_silver", _DEDUPLICATED_LAYOUT)
    table.publish(deduplicate_clicks(clicks.select(*SILVER_SCHEMA.names)))
    return table.read()


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per eventId: a delete, or an upsert of a valid click."""
    change_type = col("change_type")
    valid_corrections = with_typed_columns(corrections).filter(
        ((change_type == "delete") & col("eventId").isNotNull())
        | ((change_type == "upsert") & is_valid())
    )
    return last_per_key(valid_corrections, "eventId", ["issued_at", "correction_id"])


def apply_corrections(corrections: DataFrame, silver: Table) -> DataFrame:
    """Upsert and delete clicks by eventId, rewriting only the affected date partitions.

    Returns the removed clicks with `sign` -1 and the inserted clicks with `sign` 1.
    A single scan stages the clicks that may match a correction. The rest are already partitioned
    by date and are copied without a shuffle. Partitions that receive an upsert are certain to
    change, so they are copied in that same scan. Only partitions with removals alone are reread.
    """
    latest = materialize(get_latest_corrections(corrections))
    is_upsert = col("change_type") == "upsert"
    upserts = latest.filter(is_upsert).select(*SILVER_SCHEMA.names)
    with silver.rewriting():
        existing = silver.read()
        upsert_dates = silver.layout.partitions_of(upserts)
        flagged = flag_by_bloom_filter(
            existing, latest, "eventId", _CORRECTION_CANDIDATE
        )
        to_stage = flagged.filter(
            col(_CORRECTION_CANDIDATE) | silver.layout.within(upsert_dates)
        )
        draft = silver.draft(to_stage, _CORRECTION_CANDIDATE, "corrections")
        removed = draft.aside.join(latest, "eventId", "left_semi").select(
            *_CHANGE_COLUMNS, lit(-1).alias("sign")
        )
        changes = materialize(removed.union(upserts.select(*_CHANGE_COLUMNS, lit(1))))
        dates = silver.layout.partitions_of(changes)
        false_positives = draft.aside.filter(silver.layout.within(dates)).join(
            latest, "eventId", "left_anti"
        )
        merged = false_positives.unionByName(upserts, allowMissingColumns=True).hint(
            "rebalance", "clickDate"
        )
        to_rescan = existing.filter(
            silver.layout.within(set(dates) - set(upsert_dates))
        )
        _, unmatched = split_by_bloom_filter(to_rescan, latest, "eventId")
        retire_events(latest.filter(~is_upsert), silver)
        silver.publish(
            unmatched.unionByName(merged),
            partitions=dates,
            rebalance=False,
            draft=draft,
        )
    return changes


def bronze_replay_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bronze archive into silver, and return the clicks that were recovered."""
    silver = create_lake_with_history(spark, data_dir).silver
    return replay_bronze(read_table(spark, data_dir, "bronze_archive"), silver)


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated silver table with one row per event and its occurrence count."""
    return write_deduplicated(read_history(spark, data_dir), Lake.scratch(spark))


def silver_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed of click corrections to silver, and return the table."""
    silver = create_lake_with_history(spark, data_dir).silver
    apply_corrections(read_table(spark, data_dir, "click_corrections"), silver)
    return silver.read()


def silver_add_placement_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the payload field `placement` to a populated silver table, then load the log into it."""
    lake = create_lake_with_history(spark, data_dir)
    lake.silver.add_text_column("placement")
    start_silver(open_log(spark, data_dir), lake, AVAILABLE_NOW).awaitTermination()
    return lake.silver.read()
