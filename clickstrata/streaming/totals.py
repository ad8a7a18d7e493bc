"""Streaming campaign aggregates over tumbling, sliding and closed windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampType

from clickstrata.functions.money import finite_sum
from clickstrata.functions.times import HOUR, to_micros, utc_date
from clickstrata.operators.layers import (
    ESSENTIAL_FIELDS,
    GOLD_WINDOW,
    add_up_gold,
    gold_measures,
    to_bronze,
    to_gold,
    to_silver,
    window_end,
    window_start,
    with_window_date,
)
from clickstrata.schemas import (
    CAMPAIGN_WINDOW_SCHEMA,
    GOLD_SCHEMA,
    LOG_POSITION_SCHEMA,
    POSITION_COLUMNS,
    SILVER_SCHEMA,
    build_schema,
)
from clickstrata.sources.batches import AVAILABLE_NOW, MicroBatch, start_foreach_batch
from clickstrata.sources.datasets import open_log
from clickstrata.sources.history import RetentionPolicy
from clickstrata.sources.lake import Lake
from clickstrata.sources.layout import Layout
from clickstrata.sources.log import ClickLog
from clickstrata.sources.plain import PlainFolder
from clickstrata.sources.scratch import cached
from clickstrata.sources.tables import Table
from clickstrata.streaming.merging import MERGE_TRIGGER, merge_batch

# Maximum gap between a click's event time and arrival time for it to count in a closed window.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)

_SLIDING_TOTALS_SCHEMA = build_schema(
    CAMPAIGN_WINDOW_SCHEMA,
    clickCount=LongType(),
    finiteRevenue=DoubleType(),
    windowDate=DateType(),
)

# State of a window that was open before a batch, plus the closing cutoff after that batch.
_RECENT_WINDOW_SCHEMA = build_schema(
    GOLD_SCHEMA, lastClick=TimestampType(), closedUntil=TimestampType()
)


def start_live_gold(
    log: ClickLog, lake: Lake, trigger: str = MERGE_TRIGGER
) -> StreamingQuery:
    """Start a stream that upserts from the log into the dated gold table, with no lateness limit."""
    gold = lake.dated_gold

    def upsert(clicks: DataFrame, batch: MicroBatch) -> None:
        merge_batch(gold, with_window_date(to_gold(clicks)), add_up_gold, batch)

    clicks = to_silver(to_bronze(log.stream()), fields=ESSENTIAL_FIELDS)
    return start_foreach_batch(lake.stream_writer(clicks, "live_gold", trigger), upsert)


def expand_to_sliding_windows(clicks: DataFrame, length: timedelta = HOUR) -> DataFrame:
    """Compute five-minute totals and explode each into the windows of `length` that cover it.

    Clicks are pre-aggregated so that overlapping windows do not multiply the work per click.
    """
    totals = clicks.groupBy("campaignId", window_start()).agg(
        count("*").alias("clickCount"), finite_sum().alias("finiteRevenue")
    )
    last_start = col("windowStart")
    starts = sequence(last_start - (length - GOLD_WINDOW), last_start, lit(GOLD_WINDOW))
    return totals.withColumn("windowStart", explode(starts)).select(
        "*", window_end(length)
    )


def sliding_totals(lake: Lake) -> Table:
    """Return the table of campaign clicks and revenue per one-hour window (five-minute slide)."""
    return lake.table("sliding_totals", Layout(_SLIDING_TOTALS_SCHEMA, "windowDate"))


def start_sliding_totals(
    log: ClickLog, lake: Lake, trigger: str = MERGE_TRIGGER
) -> StreamingQuery:
    """Start the stream that upserts into `sliding_totals`."""
    table = sliding_totals(lake)

    def upsert(clicks: DataFrame, batch: MicroBatch) -> None:
        merge_batch(
            table,
            with_window_date(expand_to_sliding_windows(clicks)),
            add_up_gold,
            batch,
        )

    clicks = to_silver(to_bronze(log.stream()), fields=ESSENTIAL_FIELDS)
    return start_foreach_batch(
        lake.stream_writer(clicks, "sliding_totals", trigger), upsert
    )


def untimely_clicks(lake: Lake) -> Table:
    """Return the table of valid clicks excluded from closed windows for lateness or clock skew."""
    schema = build_schema(LOG_POSITION_SCHEMA, SILVER_SCHEMA, arrivalDate=DateType())
    return lake.table("untimely_clicks", Layout(schema, "arrivalDate"))


def closed_windows(lake: Lake) -> PlainFolder:
    """Return the folder of immutable gold rows published by `start_closed_windows`."""
    return lake.plain_folder("closed_windows", Layout(GOLD_SCHEMA))


def start_closed_windows(
    log: ClickLog, lake: Lake, trigger: str = MERGE_TRIGGER
) -> StreamingQuery:
    """Publish each campaign window once, when it closes; send excluded clicks to `untimely_clicks`.

    The closing cutoff trails the latest on-time click by twice the clock skew tolerance, so a
    far-future timestamp cannot close any window. Batch size is bounded, so one part of the log
    may be read ahead of another, which a watermark cannot detect. A window therefore also stays
    open while an unread message could still belong to it. Clicks that arrive for an already
    closed window are excluded.
    """
    name = "closed_windows"
    closed_sink = closed_windows(lake)
    untimely_sink = untimely_clicks(lake)
    state = lake.folder("recent_windows", Layout(_RECENT_WINDOW_SCHEMA))
    is_closed = coalesce(col("windowEnd") <= col("closedUntil"), lit(False))

    def read_state_after(stream: str, batch_id: int) -> DataFrame:
        version = state.history.find(MicroBatch(stream, batch_id).label)
        return state.read_version(version) if version else state.read().limit(0)

    def close_windows(clicks: DataFrame, batch: MicroBatch) -> None:
        prev_state = read_state_after(batch.stream, batch.number - 1)
        closed_until = _aggregate_as_literal(prev_state, F.max("closedUntil"))
        clicks = clicks.select("*", window_start(), closed_until.alias("closedUntil"))
        clicks = clicks.select("*", window_end())
        skew_micros = F.abs(unix_micros("clickTS") - unix_micros("kafka_timestamp"))
        is_on_time = (skew_micros <= to_micros(CLOCK_SKEW_TOLERANCE)) & ~is_closed
        # Persist the state first so that a replayed batch closes the same windows.
        if not state.history.find(batch.label):
            unread = log.batches(lake.checkpoint(name), batch.number + 1)
            complete_until = (
                _aggregate_as_literal(unread, F.min("timestamp")) - CLOCK_SKEW_TOLERANCE
            )
            with cached(
                _merge_window_totals(
                    prev_state.filter(~is_closed), clicks.filter(is_on_time)
                )
            ) as totals:
                watermark = (
                    _aggregate_as_literal(totals, F.max("lastClick"))
                    - 2 * CLOCK_SKEW_TOLERANCE
                )
                cutoff = greatest(closed_until, least(watermark, complete_until))
                state.publish(totals.withColumn("closedUntil", cutoff), batch.label)
        untimely_sink.append_batch(clicks.filter(~is_on_time), batch)
        closed_sink.append_batch(read_state_after(*batch).filter(is_closed), batch)
        state.history.clean_up(
            RetentionPolicy(versions=2, grace=timedelta(0)), keep_labels=False
        )

    clicks = to_silver(to_bronze(log.stream()), [*POSITION_COLUMNS, "kafka_timestamp"])
    dated_clicks = clicks.withColumn("arrivalDate", utc_date("kafka_timestamp"))
    return start_foreach_batch(
        lake.stream_writer(dated_clicks, name, trigger), close_windows, cache=True
    )


def _merge_window_totals(windows: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add `clicks` to the totals in `windows` and update each window's `lastClick`."""
    group_keys = CAMPAIGN_WINDOW_SCHEMA.names
    new_totals = clicks.groupBy(group_keys).agg(
        *gold_measures(), F.max("clickTS").alias("lastClick")
    )
    sums = (F.sum(column).alias(column) for column in ("clickCount", "totalRevenue"))
    combined = new_totals.unionByName(windows.drop("closedUntil"))
    return combined.groupBy(group_keys).agg(
        *sums, F.max("lastClick").alias("lastClick")
    )


def _aggregate_as_literal(df: DataFrame, aggregate: Column) -> Column:
    """Eagerly evaluate a timestamp `aggregate` over `df` and return it as a literal column."""
    return timestamp_micros(lit(df.agg(unix_micros(aggregate)).first()[0]).cast("long"))


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log directly into the gold table, upserting windows as their clicks arrive."""
    lake = Lake.scratch(spark)
    start_live_gold(open_log(spark, data_dir), lake, AVAILABLE_NOW).awaitTermination()
    return lake.dated_gold.read().drop("windowDate")


def stream_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into each campaign's trailing-hour totals, sliding every five minutes."""
    lake = Lake.scratch(spark)
    start_sliding_totals(
        open_log(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return sliding_totals(lake).read().drop("windowDate")


def stream_gold_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an append-only gold table that contains only closed windows."""
    lake = Lake.scratch(spark)
    start_closed_windows(
        open_log(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return closed_windows(lake).read()
