"""Estimate cost per click with a multiplicative model: base price times one factor per feature."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    zeroifnull,
)

from clickstrata.functions.dimensions import normalize_country, normalize_device
from clickstrata.functions.money import PRICE_LIMIT, is_finite
from clickstrata.operators.layers import (
    REQUIRED_COLUMNS,
    is_valid,
    parse_clicks,
    to_bronze,
)
from clickstrata.schemas import POSITION_COLUMNS
from clickstrata.sources.datasets import open_log, read_history
from clickstrata.sources.scratch import materialize

# Pseudo-count of clicks at the expected price, shrinking each feature value's effect towards zero.
_PRIOR_CLICKS = 0.5


class PriceModel(NamedTuple):
    """The log base price and, for each feature, the log factor of every observed value."""

    base: float
    effects: dict[str, DataFrame]


def fit_prices(clicks: DataFrame) -> PriceModel:
    """Fit the price model on clicks with finite, positive revenue.

    Clicks are aggregated once per feature combination. Each feature is then fitted to the
    residuals of the previous ones, in log space to limit the influence of outliers.
    """
    features = _price_features()
    group_stats = materialize(
        clicks.filter(is_finite() & (col("revenue") > 0))
        .withColumns(features)
        .groupBy(*features)
        .agg(count("*").alias("clicks"), avg(log("revenue")).alias("rest"))
    )
    weighted_residual = F.sum(col("rest") * col("clicks"))
    intercept = group_stats.agg(weighted_residual / F.sum("clicks")).first()[0] or 0.0
    group_stats = group_stats.withColumn("rest", col("rest") - intercept)
    effects = {}
    for feature in features:
        effect = (weighted_residual / (F.sum("clicks") + _PRIOR_CLICKS)).alias("effect")
        effects[feature] = materialize(group_stats.groupBy(feature).agg(effect))
        with_effect = group_stats.join(effects[feature], feature)
        group_stats = with_effect.withColumn("rest", col("rest") - col("effect")).drop(
            "effect"
        )
    return PriceModel(intercept, effects)


def estimate_costs(model: PriceModel, clicks: DataFrame) -> DataFrame:
    """Add `estimatedCost` to `clicks`. Feature values not seen in training have no effect."""
    priced = clicks.withColumns({**_price_features(), "logCost": lit(model.base)})
    for feature, effects in model.effects.items():
        log_cost = col("logCost") + zeroifnull("effect")
        priced = (
            priced.join(effects, feature, "left")
            .withColumn("logCost", log_cost)
            .drop("effect")
        )
    log_limit = math.log(PRICE_LIMIT)
    cost = exp(greatest(lit(-log_limit), least("logCost", lit(log_limit))))
    return priced.select(*clicks.columns, cost.alias("estimatedCost"))


def _price_features() -> dict[str, Column]:
    """Return price features from low to high cardinality, so sparse features are fitted last."""
    return {
        "market": normalize_country(),
        "screen": normalize_device(),
        "campaign": col("campaignId"),
    }


def click_cost_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit prices on silver and estimate them for the click log, even where cost is unparseable."""
    model = fit_prices(read_history(spark, data_dir))
    required_except_revenue = [
        column for column in REQUIRED_COLUMNS if column != "revenue"
    ]
    clicks = parse_clicks(to_bronze(open_log(spark, data_dir).read()), POSITION_COLUMNS)
    estimated = estimate_costs(model, clicks.filter(is_valid(required_except_revenue)))
    return estimated.select(*POSITION_COLUMNS, "campaignId", "revenue", "estimatedCost")
