"""Recovery of quarantined clicks whose malformed payloads can be repaired unambiguously."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    timestamp_millis,
    when,
)

from clickstrata.functions.times import format_iso_timestamp
from clickstrata.operators.layers import to_silver
from clickstrata.operators.picks import first_per_key
from clickstrata.plans.silver import add_missing_events
from clickstrata.schemas import POSITION_COLUMNS, payload_fields
from clickstrata.sources.batches import AVAILABLE_NOW
from clickstrata.sources.datasets import open_log
from clickstrata.sources.lake import Lake
from clickstrata.streaming.screening import quarantine, start_silver_with_quarantine

_REPAIR_PATTERNS = {
    # A single flat object, wrapped in an array.
    r"^\s*\[\s*(\{[^{}]*\})\s*\]\s*$": "$1",
    # A decimal comma. A comma followed by three digits could be a thousands separator instead.
    r'"cost"\s*:\s*"(-?\d+),(\d{1,2})"': '"cost":"$1.$2"',
}
_EPOCH_MILLIS_PATTERN = r'"eventTime"\s*:\s*"(\d{13})"'


def repair_payload(payload: Column) -> Column:
    """Fix the unambiguous formatting errors in a payload.

    Currency symbols and ambiguous day/month dates are left as is, since a fix would be a guess.
    """
    for pattern, replacement in _REPAIR_PATTERNS.items():
        payload = regexp_replace(payload, pattern, replacement)
    # Normalize the case of a required ID key only if it has exactly one case-insensitive match.
    for key in ("eventId", "campaignId"):
        key_pattern = lit(rf'(?i)"{key}"\s*:')
        normalized = regexp_replace(payload, key_pattern, lit(f'"{key}":'))
        payload = when(regexp_count(payload, key_pattern) == 1, normalized).otherwise(
            payload
        )
    event_ts = timestamp_millis(
        regexp_extract(payload, _EPOCH_MILLIS_PATTERN, 1).try_cast("long")
    )
    event_time_field = format_string('"eventTime":"%s"', format_iso_timestamp(event_ts))
    return regexp_replace(payload, lit(_EPOCH_MILLIS_PATTERN), event_time_field)


def repair_quarantine(lake: Lake) -> DataFrame:
    """Repair quarantined clicks, append the valid ones to silver, and return the appended rows.

    Events already known to silver are skipped, and duplicates resolve to the first in the log,
    so resends and reruns are not double counted. The quarantined messages are left unchanged.
    """
    repaired = (
        quarantine(lake).read().withColumn("raw_json", repair_payload(col("raw_json")))
    )
    clicks = to_silver(
        repaired, POSITION_COLUMNS, payload_fields(lake.silver.layout.schema)
    )
    deduplicated = first_per_key(clicks, "eventId", POSITION_COLUMNS).drop(
        *POSITION_COLUMNS, "copies"
    )
    return add_missing_events(deduplicated, lake.silver)


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into silver, then recover the rejected clicks that can safely be repaired."""
    lake = Lake.scratch(spark)
    start_silver_with_quarantine(
        open_log(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return repair_quarantine(lake)
