"""Preview queries for each layer. Each task keeps only its top N rows, avoiding a global sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from clickstrata.operators.layers import to_gold
from clickstrata.plans.gold import gold_job
from clickstrata.sources.datasets import attach_history, read_history, read_table
from clickstrata.sources.lake import Lake

PAGE_SIZE = 20


def newest_messages(bronze: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return the `n` bronze rows with the highest offsets."""
    return bronze.orderBy(desc("offset"), "topic", "partition").limit(n)


def newest_clicks(silver: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return the `n` latest clicks, breaking ties on the other columns for determinism."""
    tiebreakers = [column for column in silver.columns if column != "clickTS"]
    return silver.orderBy(desc("clickTS"), *tiebreakers).limit(n)


def newest_windows(gold: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return the `n` latest gold rows across all campaigns."""
    return gold.orderBy(desc("windowStart"), "campaignId").limit(n)


def preview_rebuild(silver: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return `n` arbitrary rows each from `silver` and its full gold aggregate, tagged by layer."""
    inputs = silver.limit(n).select(lit("silver").alias("layer"), "*")
    outputs = to_gold(silver).limit(n).select(lit("gold").alias("layer"), "*")
    return inputs.unionByName(outputs, allowMissingColumns=True)


def bronze_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived messages with the highest offsets."""
    return newest_messages(read_table(spark, data_dir, "bronze_archive"))


def silver_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored clicks."""
    return newest_clicks(attach_history(Lake.scratch(spark), data_dir))


def gold_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table and return its latest campaign windows."""
    return newest_windows(gold_job(spark, data_dir))


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the input and the output of a gold rebuild without writing anything."""
    return preview_rebuild(read_history(spark, data_dir))
