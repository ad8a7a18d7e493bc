"""Tombstones for eventIds deliberately removed from silver, so replays cannot reinsert them."""

from pyspark.sql import DataFrame

from clickstrata.sources.tables import Table


def retire_events(clicks: DataFrame, silver: Table) -> None:
    """Write tombstones for the eventIds of `clicks` before removal. Duplicates are harmless."""
    clicks.select("eventId").write.mode("append").parquet(_folder(silver))


def get_known_event_ids(silver: Table) -> DataFrame:
    """Return every current or retired `eventId` of `silver`, including duplicates."""
    current_ids = silver.read().select("eventId")
    if not silver.history.storage.exists(_folder(silver)):
        return current_ids
    return current_ids.union(
        silver.spark.read.schema(current_ids.schema).parquet(_folder(silver))
    )


def _folder(silver: Table) -> str:
    return f"{silver.history.path}.retired"
