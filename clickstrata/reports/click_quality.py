"""Data quality checks on stored clicks: issues that pass validation, and their revenue impact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when, zeroifnull

from clickstrata.functions.money import finite_or_null, finite_sum
from clickstrata.functions.times import utc_date
from clickstrata.operators.picks import deduplicate_clicks
from clickstrata.schemas import CLICK_FIELDS
from clickstrata.sources.datasets import read_history, read_table


def profile_fields(clicks: DataFrame) -> DataFrame:
    """Compute null, empty, padded and distinct counts and max length per date and click field."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        clicks.unpivot("clickDate", list(CLICK_FIELDS), "fieldName", "value")
        .groupBy("clickDate", "fieldName", "value")
        .count()
        .groupBy("clickDate", "fieldName")
        .agg(
            F.sum("count").alias("rowCount"),
            count_rows_where(value.isNull()).alias("nullCount"),
            count_rows_where(value == "").alias("emptyCount"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "paddedCount"
            ),
            count(value).alias("distinctCount"),
            F.max(length(value)).alias("maxLength"),
        )
    )


def measure_duplicate_overcount(clicks: DataFrame) -> DataFrame:
    """Compute the clicks and revenue from duplicate events per campaign and UTC day.

    The surplus is all clicks minus deduplicated clicks, which avoids a join on a hot eventId. It
    is counted per price to avoid the precision loss of subtracting large sums of doubles.
    """

    def tag_clicks(df: DataFrame, is_original: bool) -> DataFrame:
        day = utc_date("clickTS").alias("day")
        return df.select(
            "campaignId", day, "revenue", lit(is_original).alias("original")
        )

    row_count = count_if(~col("original"))
    original_count = count_if("original")
    return (
        tag_clicks(clicks, False)
        .union(tag_clicks(deduplicate_clicks(clicks), True))
        .groupBy("campaignId", "day", "revenue")
        .agg(row_count.alias("rows"), (row_count - original_count).alias("surplus"))
        .groupBy("campaignId", "day")
        .agg(
            F.sum("rows").alias("clickCount"),
            F.sum("surplus").alias("surplusClicks"),
            zeroifnull(F.sum(col("surplus") * finite_or_null())).alias(
                "surplusRevenue"
            ),
        )
    )


def classify_repeated_ids(clicks: DataFrame) -> DataFrame:
    """Classify duplicate eventIds: 'copy' (exact), 'resend' (time differs) or 'clash' (conflict)."""
    content_fields = [field for field in CLICK_FIELDS if field != "eventTime"]
    variants = clicks.groupBy(content_fields).agg(
        count("*").alias("rows"),
        F.min("clickTS").alias("first"),
        F.max("clickTS").alias("last"),
    )
    duplicate_kind = (
        when(count("*") > 1, "clash")
        .when(F.min("first") < F.max("last"), "resend")
        .otherwise("copy")
    )
    events = variants.groupBy("eventId").agg(
        F.sum("rows").alias("rowCount"),
        count("*").alias("variantCount"),
        duplicate_kind.alias("kind"),
        F.min("first").alias("firstClick"),
        F.max("last").alias("lastClick"),
    )
    return events.filter(col("rowCount") > 1)


def count_date_mismatches(clicks: DataFrame) -> DataFrame:
    """Count clicks per campaign whose clickDate differs from the UTC date of their clickTS."""
    return (
        clicks.withColumn("utcDate", utc_date("clickTS"))
        .filter(col("clickDate") != col("utcDate"))
        .groupBy("campaignId", "clickDate", "utcDate")
        .agg(count("*").alias("clickCount"), finite_sum().alias("finiteRevenue"))
    )


def audit_bookings(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Report clicks outside any booking and bookings without clicks, per campaign and finding."""
    daily_totals = clicks.groupBy("campaignId", utc_date("clickTS").alias("day")).agg(
        count("*").alias("clicks"), finite_sum().alias("revenue")
    )
    finding = (
        when(col("booked").isNull(), "unknown_campaign")
        .when(col("day").isNull(), "no_clicks")
        .when(col("day") < col("start_date"), "before_start")
        .when(col("day") > col("end_date"), "after_end")
    )
    return (
        daily_totals.join(
            campaigns.withColumn("booked", lit(True)), "campaignId", "full"
        )
        .withColumn("finding", finding)
        .dropna(subset="finding")
        .groupBy("campaignId", "finding")
        .agg(
            zeroifnull(F.sum("clicks")).alias("clickCount"),
            zeroifnull(F.sum("revenue")).alias("finiteRevenue"),
        )
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each click field per silver partition."""
    return profile_fields(read_history(spark, data_dir))


def duplicate_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events inflate each campaign's daily clicks and revenue."""
    return measure_duplicate_overcount(read_history(spark, data_dir))


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish harmless redeliveries and resends from event id collisions."""
    return classify_repeated_ids(read_history(spark, data_dir))


def click_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks stored outside the partition for their UTC date."""
    return count_date_mismatches(read_history(spark, data_dir))


def campaign_booking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks on unknown campaigns or outside booked dates, and campaigns with no clicks."""
    return audit_bookings(
        read_history(spark, data_dir), read_table(spark, data_dir, "campaigns")
    )
