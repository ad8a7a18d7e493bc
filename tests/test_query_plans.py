"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, when, xxhash64

from clickstrata import newest_clicks
from clickstrata.operators.groups import with_group_aggregates
from clickstrata.operators.joins import skew_safe_join
from clickstrata.operators.layers import (
    validate_messages,
    parse_requests,
    to_bronze,
    to_gold,
    to_messages,
    to_silver,
)
from clickstrata.reports import billing, campaigns, estimates
from clickstrata.sources.datasets import (
    open_log,
    read_history,
    read_click_requests,
    read_table,
)
from tests.helpers import assert_same_rows, click, make_df


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.debug.maxToStringFields": "1000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_every_payload_is_parsed_once(spark, odd_dir, plan_of):
    bronze = to_bronze(open_log(spark, odd_dir).read())
    messages = to_messages(parse_requests(read_table(spark, odd_dir, "click_requests")))
    for df in (
        to_silver(bronze),
        validate_messages(bronze).dropna(subset="reason"),
        messages,
    ):
        assert plan_of(df).count("from_json") == 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_log_and_requests_are_read_without_shuffle_at_any_scale(
    spark, data_root, plan_of, scale
):
    data_dir = f"{data_root}/{scale}"
    for df in (open_log(spark, data_dir).read(), read_click_requests(spark, data_dir)):
        assert "Exchange" not in plan_of(df)


def test_cube_never_shuffles_by_user_alone(spark, odd_dir, plan_of):
    plan = plan_of(campaigns.cube_by_dimensions(read_history(spark, odd_dir)))
    keys_per_shuffle = [
        line.count("#") for line in plan.splitlines() if "Exchange" in line
    ]
    assert min(keys_per_shuffle) >= 3


@pytest.mark.parametrize("n_clicks", [2_000, 8_000])
def test_cube_expansion_parallelism_scales_with_click_count(
    spark, plan_of, monkeypatch, n_clicks
):
    monkeypatch.setattr(campaigns, "_PAIRS_PER_TASK", 80)
    clicks = make_df(spark, [click(userId=str(n)) for n in range(n_clicks)])
    plan_below_generate = plan_of(campaigns.cube_by_dimensions(clicks)).rpartition(
        "Generate"
    )[2]
    n_tasks, shuffle_origin = re.search(
        r"Exchange .*, (\d+)\), (\w+)", plan_below_generate
    ).groups()
    assert 8 * n_clicks / int(n_tasks) <= 80 and shuffle_origin == "REPARTITION_BY_NUM"


def test_gold_prunes_columns_and_shuffles_partial_aggregates_once(
    spark, odd_dir, plan_of
):
    plan = plan_of(to_gold(read_history(spark, odd_dir)))
    assert "struct<campaignId:string,clickTS:timestamp,revenue:double>" in plan
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_total_and_billable_clicks_are_counted_in_one_scan(spark, odd_dir, plan_of):
    assert (
        plan_of(billing.count_billable(read_history(spark, odd_dir))).count("FileScan")
        == 1
    )


def test_newest_clicks_avoids_global_sort(spark, odd_dir, plan_of):
    plan = plan_of(newest_clicks(read_history(spark, odd_dir)))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize("report", [campaigns.leading_ads, estimates.sample_events])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, odd_dir, plan_of, report
):
    lines = plan_of(report(read_history(spark, odd_dir))).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_join_to_aggregate_splits_skewed_partition(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 90_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    joined_df = skew_safe_join(df, df.groupBy("key").count(), "key").agg(
        F.max(F.hash("*"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_group_aggregates_are_exact_and_avoid_partition_skew(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key = expr("CASE WHEN id % 3 = 0 THEN -1 WHEN id > 10 THEN id DIV 4 END").alias(
        "key"
    )
    df = spark.range(0, 30_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    result_df = with_group_aggregates(df, "key", ["value"], size=count("*"))
    window = Window.partitionBy("key")
    assert_same_rows(
        result_df, df.select("*", F.min("value").over(window), count("*").over(window))
    )
    assert (
        max(
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        )
        < 4_000
    )
    assert with_group_aggregates(df.limit(0), "key", ["value"]).isEmpty()
