"""Silver retention: expire old partitions while preserving their window totals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StringType

from clickstrata.operators.layers import gold_measures, window_end, window_start
from clickstrata.plans.retired import retire_events
from clickstrata.schemas import GOLD_SCHEMA, build_schema
from clickstrata.sources.history import CURRENT_ONLY, DeletionIncomplete
from clickstrata.sources.lake import Lake
from clickstrata.sources.layout import Layout
from clickstrata.sources.tables import Table

EXPIRED_TOTALS = "expired_totals"

# Rows with a sourceFile are not window totals; they mark that silver file as already aggregated.
_EXPIRED_TOTALS_LAYOUT = Layout(
    build_schema(GOLD_SCHEMA, sourceFile=StringType(), clickDate=DateType()),
    "clickDate",
)


def expire_silver(lake: Lake, cutoff_date: date) -> None:
    """Save the window totals of clicks dated before `cutoff_date`, then drop their partitions.

    Totals and their source file names are saved in a single write. This prevents double counting
    if a run fails before the drop, and lets late-arriving clicks be added to an expired date.
    Files written by an earlier run cannot be deleted; while any remain, this raises
    `DeletionIncomplete` with their folders.
    """
    silver = lake.silver
    with silver.rewriting():
        expiring = silver.file_counts().filter(col("clickDate") < cutoff_date)
        if dates := silver.layout.partitions_of(expiring):
            _save_expired_totals(lake, dates)
            retire_events(silver.read().filter(silver.layout.within(dates)), silver)
            silver.drop_partitions(dates, "expiry")
    if remaining := silver.history.clean_up(CURRENT_ONLY):
        raise DeletionIncomplete(remaining)


def _save_expired_totals(lake: Lake, dates: list[str]) -> None:
    silver = lake.silver
    totals_table = _expired_totals_table(lake)
    expiring = (
        read_unexpired_clicks(lake)
        .filter(silver.layout.within(dates))
        .select("*", window_start())
    )
    window_keys = ["clickDate", "campaignId", "windowStart"]
    file_keys = ["clickDate", "sourceFile"]
    grouped = expiring.groupingSets(
        [window_keys, file_keys], *window_keys, "sourceFile"
    )
    new_totals = grouped.agg(*gold_measures()).select("*", window_end())
    existing_totals = totals_table.read().filter(totals_table.layout.within(dates))
    totals_table.publish(existing_totals.unionByName(new_totals), "expiry", dates)


def read_unexpired_clicks(lake: Lake) -> DataFrame:
    """Return the silver clicks not included in the expired totals, each with its sourceFile."""
    totals_table = _expired_totals_table(lake)
    clicks = lake.silver.read().withColumn("sourceFile", col("_metadata.file_name"))
    common_dates = set(lake.silver.partitions()) & set(totals_table.partitions())
    aggregated_files = (
        totals_table.read()
        .filter(totals_table.layout.within(common_dates))
        .dropna(subset="sourceFile")
    )
    return clicks.join(aggregated_files, ["clickDate", "sourceFile"], "left_anti")


def expired_totals(lake: Lake) -> DataFrame:
    """Return the expired totals in the gold schema. A window may have multiple rows."""
    return (
        _expired_totals_table(lake)
        .read()
        .filter(col("sourceFile").isNull())
        .select(*GOLD_SCHEMA.names)
    )


def _expired_totals_table(lake: Lake) -> Table:
    return lake.table(EXPIRED_TOTALS, _EXPIRED_TOTALS_LAYOUT)
