"""Streaming tables of user sessions and user profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from clickstrata.operators.layers import ESSENTIAL_FIELDS, to_bronze, to_silver
from clickstrata.operators.sessions import join_pieces, build_partial_sessions
from clickstrata.schemas import LOG_POSITION_SCHEMA, POSITION_COLUMNS, build_schema
from clickstrata.sources.batches import AVAILABLE_NOW, MicroBatch, start_foreach_batch
from clickstrata.sources.datasets import open_log
from clickstrata.sources.folded import MergeOnReadTable
from clickstrata.sources.lake import Lake
from clickstrata.sources.log import ClickLog
from clickstrata.streaming.merging import MERGE_TRIGGER, upsert_batch

_SESSION_SCHEMA = build_schema(
    userId=StringType(),
    sessionStart=TimestampType(),
    sessionEnd=TimestampType(),
    clickCount=LongType(),
)

# The last click's log position is stored as a tiebreaker for merges with later batches.
_PROFILE_SCHEMA = build_schema(
    LOG_POSITION_SCHEMA,
    userId=StringType(),
    firstClick=TimestampType(),
    lastClick=TimestampType(),
    clickCount=LongType(),
    lastCampaignId=StringType(),
    lastCountry=StringType(),
    lastDevice=StringType(),
)


def live_sessions(lake: Lake) -> MergeOnReadTable:
    """Return the table of all user sessions, both open and closed."""
    return lake.folded_table("sessions", _SESSION_SCHEMA, join_pieces)


def start_sessions(
    log: ClickLog, lake: Lake, trigger: str = MERGE_TRIGGER
) -> StreamingQuery:
    """Start upserting into `live_sessions`. A late click can extend a session or merge two."""
    table = live_sessions(lake)

    def upsert(clicks: DataFrame, batch: MicroBatch) -> None:
        upsert_batch(table, join_pieces(build_partial_sessions(clicks)), batch)

    clicks = to_silver(to_bronze(log.stream()), fields=(*ESSENTIAL_FIELDS, "userId"))
    return start_foreach_batch(lake.stream_writer(clicks, "sessions", trigger), upsert)


def combine_profiles(profiles: DataFrame) -> DataFrame:
    """Merge each user's partial profiles, taking the last* columns from the latest click."""
    latest = struct(
        "lastClick", *POSITION_COLUMNS, "lastCampaignId", "lastCountry", "lastDevice"
    )
    combined = profiles.groupBy("userId").agg(
        F.min("firstClick").alias("firstClick"),
        F.sum("clickCount").alias("clickCount"),
        F.max(latest).alias("latest"),
    )
    return combined.select("userId", "firstClick", "clickCount", "latest.*")


def live_profiles(lake: Lake) -> MergeOnReadTable:
    """Return the table of each user's first and last click, click count and latest attributes."""
    return lake.folded_table("profiles", _PROFILE_SCHEMA, combine_profiles)


def start_profiles(
    log: ClickLog, lake: Lake, trigger: str = MERGE_TRIGGER
) -> StreamingQuery:
    """Start upserting into `live_profiles`. Late clicks count but never overwrite newer values."""
    table = live_profiles(lake)

    def upsert(partial_profiles: DataFrame, batch: MicroBatch) -> None:
        upsert_batch(table, combine_profiles(partial_profiles), batch)

    clicks = to_silver(to_bronze(log.stream()), POSITION_COLUMNS).dropna(
        subset="userId"
    )
    partial_profiles = clicks.select(
        *POSITION_COLUMNS,
        "userId",
        col("clickTS").alias("firstClick"),
        col("clickTS").alias("lastClick"),
        lit(1).alias("clickCount"),
        col("campaignId").alias("lastCampaignId"),
        col("country").alias("lastCountry"),
        col("device").alias("lastDevice"),
    )
    return start_foreach_batch(
        lake.stream_writer(partial_profiles, "profiles", trigger), upsert
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a live table of user sessions."""
    lake = Lake.scratch(spark)
    start_sessions(open_log(spark, data_dir), lake, AVAILABLE_NOW).awaitTermination()
    return live_sessions(lake).read()


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a live table with one current row per user."""
    lake = Lake.scratch(spark)
    start_profiles(open_log(spark, data_dir), lake, AVAILABLE_NOW).awaitTermination()
    return live_profiles(lake).read().drop(*POSITION_COLUMNS)
