"""Tests that sketch- and sample-based estimates stay within their error tolerances."""

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    length,
    lit,
    timestamp_add,
    when,
)

from clickstrata.reports import estimates
from clickstrata.sources.datasets import read_history
from tests.helpers import (
    NOON,
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)


def test_reach_is_exact_at_low_cardinality(spark, odd_dir):
    reach_df = estimates.approx_rolling_reach(spark, odd_dir)
    assert_matches_reference_sql(reach_df, "exact_rolling_reach", odd_dir)


def test_reach_is_within_five_percent_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact_reach = {
        row[:2]: row[2:]
        for row in run_reference_sql("exact_rolling_reach", data_dir)[1]
    }
    rows = estimates.approx_rolling_reach(spark, data_dir).collect()
    assert len(rows) == len(exact_reach)
    assert all(row[2:] == pytest.approx(exact_reach[row[:2]], rel=0.05) for row in rows)


def test_high_cardinality_sketches_have_bounded_size_and_merge_without_double_counting(
    spark,
):
    day = floor(col("id") / 100_000).cast("int")
    clicks_df = spark.range(900_000).select(
        lit("c").alias("campaignId"),
        (col("id") - day * 50_000).cast("string").alias("userId"),
        timestamp_add("DAY", day, lit(NOON)).alias("clickTS"),
    )
    sketches_df = estimates.build_reach_sketches(clicks_df)
    assert sketches_df.agg(F.max(length("users"))).first()[0] < 17_000
    for index, row in enumerate(
        estimates.estimate_rolling_reach(sketches_df).orderBy("day").collect()
    ):
        assert row.dayUsers == pytest.approx(100_000, rel=0.03)
        assert row.weekUsers == pytest.approx(
            100_000 + 50_000 * min(index, 6), rel=0.03
        )


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, data_root, odd_dir):
    for data_dir in (f"{data_root}/sf0.1", odd_dir):
        prices = defaultdict(list)
        for campaign, revenue in read_history(spark, data_dir)[
            "campaignId", "revenue"
        ].collect():
            if math.isfinite(revenue):
                prices[campaign].append(revenue)
        rows = estimates.approx_cost_quantiles(spark, data_dir).collect()
        assert {row.campaignId: row.clickCount for row in rows} == {
            campaign: len(values) for campaign, values in prices.items()
        }
        for row in rows:
            values = sorted(prices[row.campaignId])
            for name, probability in estimates.QUANTILES.items():
                lower_rank = bisect.bisect_left(values, row[name])
                upper_rank = bisect.bisect_right(values, row[name])
                assert lower_rank < upper_rank
                assert lower_rank <= (probability + 0.005) * len(values) + 1
                assert upper_rank >= (probability - 0.005) * len(values) - 1


def test_finds_heavy_hitter_at_threshold_among_infrequent_users(spark):
    row_id = col("id")
    user = when(row_id % 500 == 0, "heavy").when(row_id % 1001 == 1, "light")
    clicks_df = spark.range(100_000).select(
        coalesce(user, row_id.cast("string")).alias("userId")
    )
    assert_same_rows(estimates.find_heavy_hitters(clicks_df), [("heavy", 200, 100_000)])


def test_sample_is_deterministic_weighted_and_unbiased_over_time(spark, data_root):
    clicks_df = read_history(spark, f"{data_root}/sf0.01")
    sample = estimates.sample_events(clicks_df).collect()
    assert_same_rows(
        estimates.sample_events(clicks_df.union(clicks_df).repartition(5)), sample
    )

    events_by_campaign = defaultdict(dict)
    sample_by_campaign = defaultdict(list)
    for row in clicks_df.orderBy(desc("clickTS")).collect():
        events_by_campaign[row.campaignId][row.eventId] = row.clickTS
    for row in sample:
        assert events_by_campaign[row.campaignId][row.eventId] == row.firstClick
        sample_by_campaign[row.campaignId].append(row)
    before_median = []
    for campaign, first_seen in events_by_campaign.items():
        assert len({row.eventId for row in sample_by_campaign[campaign]}) == min(
            len(first_seen), 100
        )
        assert sum(row.weight for row in sample_by_campaign[campaign]) == pytest.approx(
            len(first_seen)
        )
        if len(first_seen) > 100:
            median = sorted(first_seen.values())[len(first_seen) // 2]
            before_median += [
                row.firstClick < median for row in sample_by_campaign[campaign]
            ]
    assert abs(sum(before_median) / len(before_median) - 0.5) <= 2.5 / math.sqrt(
        len(before_median)
    )
