"""Hierarchical smoothing of low-sample conversion rates toward a prior: global, then category, then product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import funnel
from shelfrank.functions.columns import named_exprs, named
from shelfrank.operators import features, pricing
from shelfrank.operators.joins import join_skewed
from shelfrank.settings import SmoothingConfig
from shelfrank.workspace import materialize


def compute_global_rates(events: DataFrame) -> DataFrame:
    """Aggregate all ``events`` into a single row of funnel counts and conversion rates."""
    return events.agg(*named(**funnel.COUNTS)).withColumns(
        named_exprs(**funnel.PLAIN_RATES)
    )


def smooth_categories(
    categories: DataFrame,
    global_rates: DataFrame,
    config: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Smooth each category's rates toward ``global_rates``, which must have a single row."""
    with_prior = categories.withColumn(
        "prior", global_rates.select(F.struct(*funnel.RATES)).scalar()
    )
    return _shrink_to_prior(
        with_prior,
        {"views": config.category_views, "carts": config.category_carts},
        config,
    )


def smooth_products(
    products: DataFrame,
    categories: DataFrame,
    config: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Smooth each product's rates toward its category's rates. Products without a category are dropped."""
    priors = categories.select("category_id", F.struct(*funnel.RATES).alias("prior"))
    with_prior = join_skewed(products, priors, "category_id")
    return _shrink_to_prior(
        with_prior,
        {"views": config.product_views, "carts": config.product_carts},
        config,
    )


def build_product_table(
    events: DataFrame,
    cleaned_events: DataFrame,
    config: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Build the product table used for ranking: features, smoothed rates and relative price.

    The global prior is computed from the raw ``events``, so it includes duplicate cart events.
    """
    aggregates = materialize(features.aggregate_events(cleaned_events))
    categories = smooth_categories(
        features.compute_category_funnel(aggregates),
        compute_global_rates(events),
        config,
    )
    return smooth_products(
        pricing.with_relative_price(features.compute_product_features(aggregates)),
        categories,
        config,
    )


def _shrink_to_prior(
    rows: DataFrame, thresholds: dict[str, int], config: SmoothingConfig
) -> DataFrame:
    rate_exprs = {
        rate: funnel.smoothed_rate(
            rate, f"prior.{rate}", sample_col, thresholds[sample_col]
        )
        for rate, (_, sample_col) in funnel.RATES.items()
    }
    if config.prior_fills_gaps:
        rate_exprs = {
            rate: f"coalesce({expr}, prior.{rate})" for rate, expr in rate_exprs.items()
        }
    return rows.withColumns(named_exprs(**rate_exprs)).drop("prior")
