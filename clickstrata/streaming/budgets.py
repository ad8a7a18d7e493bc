"""Live alerts for campaigns that are near or over their daily budget."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType

from clickstrata.functions.money import MONEY_TYPE
from clickstrata.operators.budgets import get_budgeted_clicks
from clickstrata.operators.layers import ESSENTIAL_FIELDS, to_bronze, to_silver
from clickstrata.schemas import build_schema
from clickstrata.sources.batches import AVAILABLE_NOW, MicroBatch, start_foreach_batch
from clickstrata.sources.datasets import open_log, read_table
from clickstrata.sources.lake import Lake
from clickstrata.sources.layout import Layout
from clickstrata.sources.log import ClickLog
from clickstrata.sources.tables import Table
from clickstrata.streaming.merging import MERGE_TRIGGER, merge_batch

BUDGET_WARNING_RATIO = Decimal("0.8")

_SPEND_SCHEMA = build_schema(
    campaignId=StringType(), localDate=DateType(), spend=MONEY_TYPE
)


def compute_budget_alerts(spend_df: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Return campaign days that have spent at least `BUDGET_WARNING_RATIO` of budget, with alert level."""
    level = when(col("spend") >= col("daily_budget"), "over").otherwise("near")
    return (
        spend_df.join(campaigns_df, "campaignId")
        .filter(col("spend") >= col("daily_budget") * BUDGET_WARNING_RATIO)
        .select(*_SPEND_SCHEMA.names, level.alias("level"))
    )


def budget_alerts(lake: Lake) -> Table:
    """Return the table of campaign days that are currently 'near' or 'over' budget."""
    return lake.table(
        "budget_alerts", Layout(build_schema(_SPEND_SCHEMA, level=StringType()))
    )


def start_budget_alerts(
    log: ClickLog, lake: Lake, campaigns_df: DataFrame, trigger: str = MERGE_TRIGGER
) -> StreamingQuery:
    """Start the stream that maintains `budget_alerts`.

    Each batch is merged into a table of daily spend per campaign, from which all alerts are
    recomputed. This creates and updates alerts, and clears them when credits reduce the spend.
    """
    spend_table = lake.table("daily_spend", Layout(_SPEND_SCHEMA, "localDate"))
    alerts_table = budget_alerts(lake)

    def aggregate_spend(charges_df: DataFrame) -> DataFrame:
        total_spend = F.sum("spend").cast(MONEY_TYPE).alias("spend")
        return charges_df.groupBy("campaignId", "localDate").agg(total_spend)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        charges_df = get_budgeted_clicks(batch_df, campaigns_df).withColumnRenamed(
            "amount", "spend"
        )
        merge_batch(spend_table, aggregate_spend(charges_df), aggregate_spend, batch)
        alerts_table.publish(
            compute_budget_alerts(spend_table.read(), campaigns_df), batch.label
        )
        alerts_table.history.clean_up()

    clicks_df = to_silver(to_bronze(log.stream()), fields=ESSENTIAL_FIELDS)
    return start_foreach_batch(
        lake.stream_writer(clicks_df, "budget_alerts", trigger), process_batch
    )


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return alerts for campaigns that are near or over their daily budget."""
    lake = Lake.scratch(spark)
    log = open_log(spark, data_dir)
    campaigns_df = read_table(spark, data_dir, "campaigns")
    start_budget_alerts(log, lake, campaigns_df, AVAILABLE_NOW).awaitTermination()
    return budget_alerts(lake).read()
