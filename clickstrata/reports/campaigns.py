"""Reports on campaign performance over time.

Clicks are always pre-aggregated per campaign and period. Downstream window functions therefore
sort one row per period, regardless of a campaign's click volume.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    date_trunc,
    desc,
    explode,
    inline,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    unix_micros,
    unix_seconds,
    zeroifnull,
)

from clickstrata.functions.dimensions import normalize_country, normalize_device
from clickstrata.functions.money import (
    to_decimal_amount,
    finite_or_null,
    finite_sum,
    is_billable,
)
from clickstrata.functions.times import DAY, HOUR, floor_time, to_micros, utc_date
from clickstrata.operators.layers import GOLD_WINDOW, to_gold
from clickstrata.operators.picks import top_per_group
from clickstrata.sources.datasets import read_history

TIME_GRAINS = ("hour", "day", "week", "month")

# Approximate maximum number of (subtotal, user) pairs that one task deduplicates.
_PAIRS_PER_TASK = 1_000_000


def roll_up_by_period(gold: DataFrame) -> DataFrame:
    """Roll up gold per campaign and UTC period for each of `TIME_GRAINS`, with the peak window."""

    def aggregate_by_period(df: DataFrame, *period_cols: Column | str) -> DataFrame:
        return df.groupBy("campaignId", *period_cols).agg(
            F.sum("clickCount").alias("clickCount"),
            F.sum("totalRevenue").alias("totalRevenue"),
            F.min("peak").alias("peak"),
        )

    peak_key = struct((-col("clickCount")).alias("rank"), "windowStart")
    hourly_totals = aggregate_by_period(
        gold.withColumn("peak", peak_key), floor_time("windowStart", HOUR).alias("hour")
    )
    periods = [
        struct(
            lit(grain).alias("grain"), date_trunc(grain, "hour").alias("periodStart")
        )
        for grain in TIME_GRAINS
    ]
    totals = aggregate_by_period(
        hourly_totals.select("*", inline(array(periods))), "grain", "periodStart"
    )
    peak_cols = {
        "peakClicks": -col("peak.rank"),
        "peakWindowStart": col("peak.windowStart"),
    }
    return totals.withColumns(peak_cols).drop("peak")


def cube_by_dimensions(clicks: DataFrame) -> DataFrame:
    """Cube clicks, users and revenue by campaign, country and device; null marks a subtotal.

    Clicks and revenue are cubed without userId. Distinct users are counted separately, keyed by
    (subtotal, user), so a null or hot userId does not skew its many combinations into one task.

    Spark sizes tasks by input bytes, ignoring that each row expands into eight subtotals. The
    clicks are therefore counted first to determine the number of partitions.
    """
    dimensions = ["campaignId", "country", "device"]
    grouping_options = [
        (col(name), lit(None).cast("string").alias(name)) for name in dimensions
    ]
    grouping_sets = inline(
        array([struct(*values) for values in product(*grouping_options)])
    )
    totals = _aggregate_campaign_totals(
        clicks, normalize_country(), normalize_device()
    ).select(grouping_sets, "clickCount", lit(0).alias("userCount"), "finiteRevenue")
    min_partitions = clicks.count() * 2 ** len(dimensions) // _PAIRS_PER_TASK + 1
    num_partitions = max(
        min_partitions, clicks.sparkSession.sparkContext.defaultParallelism
    )
    users = (
        clicks.select("campaignId", normalize_country(), normalize_device(), "userId")
        .dropna(subset="userId")
        .distinct()
        .repartition(num_partitions, "userId", *dimensions)
        .select(grouping_sets, "userId")
        .distinct()
        .select(*dimensions, lit(0), lit(1), lit(0.0))
    )
    sums = (
        F.sum(name).alias(name) for name in ("clickCount", "userCount", "finiteRevenue")
    )
    return totals.union(users).groupBy(dimensions).agg(*sums)


def hourly_series(clicks: DataFrame) -> DataFrame:
    """Build a zero-filled 24-hour series per campaign and active UTC day, with daily running totals."""
    hourly_totals = _aggregate_campaign_totals(
        clicks, floor_time("clickTS", HOUR).alias("hourStart")
    )
    entry = struct("hourStart", struct("clickCount", "finiteRevenue"))
    campaign_days = hourly_totals.groupBy(
        "campaignId", floor_time("hourStart", DAY).alias("midnight")
    ).agg(map_from_entries(collect_list(entry)).alias("byHour"))
    hour_spine = sequence("midnight", col("midnight") + (DAY - HOUR), lit(HOUR))
    metrics = try_element_at("byHour", col("hourStart"))
    count = zeroifnull(metrics["clickCount"])
    revenue = zeroifnull(metrics["finiteRevenue"])
    running_window = Window.partitionBy("campaignId", "midnight").orderBy("hourStart")
    return campaign_days.withColumn("hourStart", explode(hour_spine)).select(
        "campaignId",
        "hourStart",
        count.alias("clickCount"),
        revenue.alias("finiteRevenue"),
        F.sum(count).over(running_window).alias("runningClicks"),
        F.sum(revenue).over(running_window).alias("runningRevenue"),
    )


def daily_trend(clicks: DataFrame) -> DataFrame:
    """Compute totals per campaign and UTC day, with 1- and 7-day click lags and 7-day revenue."""
    day_window = Window.partitionBy("campaignId").orderBy(unix_date("day"))

    def lag_clicks(days: int) -> Column:
        return zeroifnull(
            F.sum("clickCount").over(day_window.rangeBetween(-days, -days))
        )

    return _aggregate_campaign_totals(
        clicks, utc_date("clickTS").alias("day")
    ).withColumns(
        {
            "previousDayClicks": lag_clicks(1),
            "previousWeekClicks": lag_clicks(7),
            "weekRatio": try_divide("clickCount", lag_clicks(7)),
            "trailingRevenue": F.sum("finiteRevenue").over(
                day_window.rangeBetween(-6, 0)
            ),
        }
    )


def rank_campaigns_by_hour(clicks: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` campaigns by exact spend in each UTC hour."""
    spend = (
        clicks.filter(is_billable())
        .groupBy(floor_time("clickTS", HOUR).alias("hourStart"), "campaignId")
        .agg(
            F.count("*").alias("clickCount"), F.sum(to_decimal_amount()).alias("spend")
        )
    )
    order_by = [desc("spend"), desc("clickCount"), "campaignId"]
    top_campaigns = top_per_group(spend, "hourStart", order_by, n)
    return top_campaigns.select(
        "hourStart", "place", "campaignId", "clickCount", "spend"
    )


def leading_ads(clicks: DataFrame, n: int = 3) -> DataFrame:
    """Return each campaign's top `n` ads by clicks, with their click share and mean cost."""
    ad_stats = (
        clicks.dropna(subset="adId")
        .groupBy("campaignId", "adId")
        .agg(
            F.count("*").alias("clickCount"), avg(finite_or_null()).alias("averageCost")
        )
    )
    top_ads = top_per_group(ad_stats, "campaignId", [desc("clickCount"), "adId"], n)
    share = (col("clickCount") / col("count")).alias("clickShare")
    return top_ads.join(clicks.groupBy("campaignId").count(), "campaignId").select(
        "campaignId", "place", "adId", "clickCount", share, "averageCost"
    )


def find_spikes(gold: DataFrame, min_clicks: int = 10, factor: int = 5) -> DataFrame:
    """Return windows with at least `min_clicks` and over `factor` times the prior hour's mean."""
    time_window = Window.partitionBy("campaignId").orderBy(unix_micros("windowStart"))
    prior_clicks = zeroifnull(
        F.sum("clickCount").over(time_window.rangeBetween(-to_micros(HOUR), -1))
    )
    hourly_rate = col("clickCount") * (HOUR // GOLD_WINDOW)
    return (
        gold.select(
            "campaignId",
            "windowStart",
            "clickCount",
            prior_clicks.alias("priorHourClicks"),
        )
        .filter(col("clickCount") >= min_clicks)
        .filter(hourly_rate > factor * col("priorHourClicks"))
    )


def find_activity_gaps(
    gold: DataFrame, min_windows: int = HOUR // GOLD_WINDOW
) -> DataFrame:
    """Return gaps of at least `min_windows` empty windows between a campaign's clicks."""
    time_window = Window.partitionBy("campaignId").orderBy("windowStart")
    gaps = gold.select(
        "campaignId",
        lag("windowEnd").over(time_window).alias("gapStart"),
        col("windowStart").alias("gapEnd"),
    )
    gap_seconds = unix_seconds("gapEnd") - unix_seconds("gapStart")
    empty_windows = (gap_seconds / GOLD_WINDOW.total_seconds()).cast("long")
    return gaps.withColumn("emptyWindows", empty_windows).filter(
        col("emptyWindows") >= min_windows
    )


def _aggregate_campaign_totals(clicks: DataFrame, *by: Column | str) -> DataFrame:
    return clicks.groupBy("campaignId", *by).agg(
        F.count("*").alias("clickCount"), finite_sum().alias("finiteRevenue")
    )


def gold_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll five-minute campaign totals up to hours, days, weeks and months."""
    return roll_up_by_period(to_gold(read_history(spark, data_dir)))


def campaign_country_device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break clicks, users and revenue down by campaign, country and device, with subtotals."""
    return cube_by_dimensions(read_history(spark, data_dir))


def campaign_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series of each campaign's active days, for charts."""
    return hourly_series(read_history(spark, data_dir))


def campaign_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's daily clicks day over day and week over week."""
    return daily_trend(read_history(spark, data_dir))


def top_campaigns_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five campaigns with the most revenue in each hour."""
    return rank_campaigns_by_hour(read_history(spark, data_dir))


def top_ads_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each campaign's three most clicked ads."""
    return leading_ads(read_history(spark, data_dir))


def campaign_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag five-minute windows in which a campaign's clicks spike relative to the previous hour."""
    return find_spikes(to_gold(read_history(spark, data_dir)))


def campaign_silent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of an hour or more in a campaign's clicks, which may indicate delivery outages."""
    return find_activity_gaps(to_gold(read_history(spark, data_dir)))
