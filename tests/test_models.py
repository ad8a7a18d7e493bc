"""Tests for model accuracy on held-out data, data leakage and edge-case inputs."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, date_trunc, expr

from clickstrata.models import bots, forecast, prices, recommendations, segments
from clickstrata.sources.datasets import read_history, read_table
from tests.helpers import assert_same_rows, click, column, make_df
from tests.odd_tables import SCHEMAS

TEST_FROM = datetime(2026, 3, 25, tzinfo=UTC)
CUTOFF = datetime(2026, 3, 9, tzinfo=UTC)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_bot_scores_meet_auc_threshold_on_test_split(spark, data_dir):
    users_pdf = bots.bot_user_scores(spark, data_dir).toPandas()
    test_pdf = users_pdf[users_pdf.split == "test"]
    scores = test_pdf.score.to_numpy()
    is_bot = test_pdf.label.to_numpy(bool)
    bot_scores = scores[is_bot]
    human_scores = scores[~is_bot]
    assert users_pdf.userId.is_unique and users_pdf.score.between(0, 1).all()
    assert (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2 >= 0.85


def test_held_out_labels_do_not_affect_scores(spark, data_root):
    clicks_df = read_history(spark, f"{data_root}/sf0.01")
    reviews_df = read_table(spark, f"{data_root}/sf0.01", "bot_reviews")
    scores_df = bots.score_users(clicks_df, reviews_df, TEST_FROM)
    is_held_out = col("userId").isin(
        column(scores_df.where("split = 'test'"), "userId")
    )
    flipped_df = reviews_df.withColumn("is_bot", col("is_bot") != is_held_out)
    rescored_df = bots.score_users(clicks_df, flipped_df, TEST_FROM)
    assert_same_rows(rescored_df.drop("label"), scores_df.drop("label"))


def test_label_uses_latest_review_and_split_uses_earliest(spark):
    train_ts = datetime(2026, 3, 24)
    test_ts = datetime(2026, 3, 25)
    reviews = [
        (1, "a", train_ts, True),
        (3, "a", test_ts, False),
        (2, "a", test_ts, True),
    ]
    reviews += [
        (4, "b", train_ts, None),
        (5, "b", test_ts, True),
        (6, "c", test_ts, None),
    ]
    clicks_df = make_df(spark, [click(userId=user) for user in ("a", "b", "c", None)])
    assert_same_rows(
        bots.score_users(
            clicks_df, make_df(spark, reviews, SCHEMAS["bot_reviews"]), TEST_FROM
        ),
        [
            ("a", "train", False, 0.5),
            ("b", "test", True, 0.5),
            ("c", "unlabelled", None, 0.5),
        ],
    )


def test_cost_estimates_beat_median_baseline(spark, data_dir):
    def filter_paid_clicks(pdf):
        return pdf[np.isfinite(pdf.revenue) & (pdf.revenue > 0)]

    estimates_pdf = prices.click_cost_estimates(spark, data_dir).toPandas()
    baseline = filter_paid_clicks(
        read_history(spark, data_dir).select("revenue").toPandas()
    ).revenue.median()
    eval_pdf = filter_paid_clicks(estimates_pdf)
    median_abs_error = (eval_pdf.revenue - eval_pdf.estimatedCost).abs().median()
    assert median_abs_error <= 0.6 * (eval_pdf.revenue - baseline).abs().median()
    assert estimates_pdf.revenue.isna().any()


def test_prices_are_finite_and_positive_for_unseen_categories_and_extreme_training_values(
    spark,
):
    train_rows = [
        click(revenue=revenue, campaignId=str(revenue)) for revenue in (1e308, 5e-324)
    ]
    train_rows.append(click(revenue=math.nan))
    scoring_rows = [
        click(campaignId="new", country=None, device="toaster"),
        *train_rows,
    ]
    model = prices.fit_prices(make_df(spark, train_rows))
    costs = column(
        prices.estimate_costs(model, make_df(spark, scoring_rows)), "estimatedCost"
    )
    assert len(costs) == 4 and all(0 < cost < math.inf for cost in costs)


def test_forecast_beats_zero_and_seasonal_naive_baselines(spark, data_dir):
    shifted_hour = date_trunc("hour", "clickTS") + expr("INTERVAL 7 DAYS")
    last_week = read_history(spark, data_dir).groupBy(
        "campaignId", shifted_hour.alias("hourStart")
    )
    forecast_df = forecast.campaign_click_forecast(spark, data_dir)
    hourly_pdf = (
        forecast_df.join(last_week.count(), ["campaignId", "hourStart"], "left")
        .fillna(0)
        .toPandas()
    )
    predictions = (hourly_pdf.forecastClicks, 0, hourly_pdf["count"])
    model_sse, *baseline_sses = (
        ((hourly_pdf.actualClicks - pred) ** 2).sum() for pred in predictions
    )
    assert model_sse < min(baseline_sses)
    assert (
        set(hourly_pdf.groupby("campaignId").size()) == {168}
        and (hourly_pdf.forecastClicks > 0).all()
    )


def test_clicks_outside_training_window_do_not_affect_forecast(spark, odd_dir):
    clicks_df = read_history(spark, odd_dir)
    train_df = clicks_df.where(
        (col("clickTS") >= "2026-02-16") & (col("clickTS") < CUTOFF)
    )
    full_forecast_df, train_forecast_df = (
        forecast.forecast_week(df, CUTOFF) for df in (clicks_df, train_df)
    )
    assert_same_rows(
        full_forecast_df.drop("actualClicks"), train_forecast_df.drop("actualClicks")
    )
    test_df = clicks_df.where(
        (col("clickTS") >= CUTOFF) & (col("clickTS") < "2026-03-16")
    )
    assert sum(column(full_forecast_df, "actualClicks")) == test_df.count() > 0


def test_segments_have_low_variance_and_assign_users_to_nearest_centroid(
    spark, data_dir
):
    clicks_pdf = read_history(spark, data_dir).dropna(subset="userId").toPandas()
    features = [clicks_pdf.clickTS.dt.hour // 6 == daypart for daypart in range(4)]
    features += [
        clicks_pdf.device == device for device in ("mobile", "desktop", "tablet")
    ]
    profiles = np.column_stack(
        [feature.groupby(clicks_pdf.userId).mean() for feature in features]
    )
    users_pdf = segments.user_segments(spark, data_dir).toPandas().sort_values("userId")
    assert list(users_pdf.clickCount) == list(clicks_pdf.groupby("userId").size())

    labels = users_pdf.segment.to_numpy()
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(8)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(labels)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("devices", [["tv"], ["tv", None, "mobile", "mobile"]])
def test_fewer_profiles_than_segments(spark, devices):
    clicks = [
        click(userId=str(index), device=device) for index, device in enumerate(devices)
    ]
    segment_ids = column(segments.segment_users(make_df(spark, clicks)), "segment")
    assert len(segment_ids) == len(devices)
    assert len(set(segment_ids)) == len({device == "mobile" for device in devices})


def test_recommendation_hit_rate_beats_popularity_baseline(spark, data_dir):
    train_campaigns = defaultdict(set)
    test_campaigns = defaultdict(set)
    recommended = defaultdict(set)
    clicks_df = read_history(spark, data_dir).dropna(subset="userId")
    for user, campaign, is_train in clicks_df[
        "userId", "campaignId", clicks_df.clickTS < CUTOFF
    ].collect():
        (train_campaigns if is_train else test_campaigns)[user].add(campaign)
    for user, _, campaign in recommendations.campaign_recommendations(
        spark, data_dir
    ).collect():
        recommended[user].add(campaign)
    user_counts = Counter(
        campaign for campaigns in train_campaigns.values() for campaign in campaigns
    )
    popular = sorted(
        user_counts, key=lambda campaign: (-user_counts[campaign], campaign)
    )

    hits = baseline_hits = 0
    for user, clicked in train_campaigns.items():
        assert len(recommended[user] - clicked) == 5
        hits += bool(recommended[user] & test_campaigns[user])
        baseline_hits += bool(
            set([c for c in popular if c not in clicked][:5]) & test_campaigns[user]
        )
    assert hits > baseline_hits


def test_blockwise_ranking_matches_brute_force_for_thousands_of_campaigns(spark):
    rng = np.random.default_rng(0)
    histories = {
        f"u{user}": {
            f"c{c}" for c in (*rng.zipf(1.5, 3) % 50, *rng.integers(20_000, size=12))
        }
        for user in range(220)
    }
    user_counts = Counter(
        campaign for clicked in histories.values() for campaign in clicked
    )
    cooccurrences = defaultdict(Counter)
    for clicked in histories.values():
        for campaign in clicked:
            cooccurrences[campaign].update(clicked)
    expected = []
    for user, clicked in histories.items():
        scores = Counter()
        for a in clicked:
            scores.update(
                {
                    b: 1_000_000 * n // user_counts[a]
                    for b, n in cooccurrences[a].items()
                }
            )
        ranked = sorted(
            user_counts.keys() - clicked, key=lambda c: (-scores[c], -user_counts[c], c)
        )
        expected += [
            (user, *ranked_campaign) for ranked_campaign in enumerate(ranked[:5], 1)
        ]

    assert len(user_counts) > 2_048
    clicks = [
        click(userId=user, campaignId=c)
        for user, clicked in histories.items()
        for c in clicked
    ]
    assert_same_rows(
        recommendations.recommend(make_df(spark, clicks), block_cells=20_000), expected
    )


def test_recommendations_are_limited_to_available_candidates(spark):
    histories = {"all": "abc", "most": "ab", "other": "d"}
    clicks = [
        click(userId=user, campaignId=c) for user in histories for c in histories[user]
    ]
    rows = recommendations.recommend(make_df(spark, clicks)).orderBy("place").collect()
    recommended = {
        u: "".join(row.campaignId for row in rows if row.userId == u) for u in histories
    }
    assert recommended == {"all": "d", "most": "cd", "other": "abc"}
