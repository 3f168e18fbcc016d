"""Measure distribution drift between stored and new events, as a signal to retrain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import named
from shelfrank.operators.ordering import with_running_aggregates
from shelfrank.workspace import materialize

CATEGORICAL_FEATURES = ("event_type", "product_id", "category_id", "brand")

_POPULATION_SUMS = {"old": "sum(old)", "new": "sum(new)"}


def population_stability(
    baseline: DataFrame, current: DataFrame, price_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index ``psi`` and its occupied, new and lost bin counts.

    Each distinct value, including null, is a bin. Prices are binned at the exact baseline quantiles.
    Bin counts are smoothed by adding 0.5 on both sides, and ``psi`` is null if either side is empty.
    """
    features = (*CATEGORICAL_FEATURES, "price")
    combined = baseline.selectExpr(*features, "1 AS old", "0 AS new").union(
        current.selectExpr(*features, "0", "1")
    )
    values = [
        *(f"'{name}', string({name}), NULL" for name in CATEGORICAL_FEATURES),
        "'price', NULL, price",
    ]
    stacked = combined.selectExpr(
        "old",
        "new",
        f"stack({len(values)}, {', '.join(values)}) AS (feature, bin, price)",
    )
    counts = materialize(
        stacked.groupBy("feature", "bin", "price").agg(*named(**_POPULATION_SUMS))
    )
    binned_prices = _bin_by_quantile(counts.filter("price IS NOT NULL"), price_bins)
    bins = materialize(
        counts.filter("price IS NULL")
        .select("feature", *_POPULATION_SUMS)
        .union(binned_prices)
    )

    totals = bins.groupBy("feature").agg(
        *named(bins="count(*)", all_old="sum(old)", all_new="sum(new)")
    )
    expected, actual = (
        f"(({side} + 0.5D) / (all_{side} + 0.5D * bins))" for side in _POPULATION_SUMS
    )
    metric_exprs = named(
        bins="count(*)",
        new_bins="count_if(old = 0)",
        lost_bins="count_if(new = 0)",
        psi=f"sum(({actual} - {expected}) * ln({actual} / {expected})) FILTER (WHERE all_old > 0 AND all_new > 0)",
    )
    # The totals have one row per feature, so they are safe to broadcast.
    metrics = (
        bins.join(F.broadcast(totals), "feature").groupBy("feature").agg(*metric_exprs)
    )
    all_features = baseline.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )
    return all_features.join(metrics, "feature", "left").fillna(
        0, ["bins", "new_bins", "lost_bins"]
    )


def _bin_by_quantile(prices: DataFrame, num_bins: int) -> DataFrame:
    """Sum per-price counts by quantile bin. A price is above edge k if at least k / num_bins of baseline prices are lower."""
    cumulative = with_running_aggregates(
        prices.withColumn("reached", F.col("old")),
        ["feature"],
        ["price"],
        reached="sum",
    )
    with_total = cumulative.withColumn("all_old", prices.agg(F.sum("old")).scalar())
    bin_index = F.expr(
        f"least({num_bins} * (reached - old) DIV greatest(all_old, 1), {num_bins - 1})"
    )
    return (
        with_total.groupBy("feature", bin_index)
        .agg(*named(**_POPULATION_SUMS))
        .select("feature", *_POPULATION_SUMS)
    )
