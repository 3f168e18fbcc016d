"""Popularity, user history and funnel reports that do not require a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import behaviour, features, history, popularity, pricing
from shelfrank.plans.features import smooth_product_rates
from shelfrank.plans.shop import ShopDataset


def top_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most purchased products with their features."""
    return popularity.get_top_purchased_products(smooth_product_rates(spark, data_dir))


def top_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 user-product pairs by interaction strength."""
    return popularity.get_top_interactions(ShopDataset(spark, data_dir).matrix)


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by visit count."""
    shop = ShopDataset(spark, data_dir)
    return popularity.get_popular_products(shop.cleaned, shop.catalogue)


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by approximate visit count."""
    shop = ShopDataset(spark, data_dir)
    return popularity.estimate_popular_products(shop.cleaned, shop.catalogue)


def popular_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by visit count in each category, including ties."""
    shop = ShopDataset(spark, data_dir)
    return popularity.get_popular_by_category(shop.cleaned, shop.catalogue)


def user_interaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested user's time-decayed interaction history, most purchased first."""
    shop = ShopDataset(spark, data_dir)
    return history.get_interaction_history(shop.requests, shop.cleaned, shop.catalogue)


def user_session_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products and category codes each requested user interacted with, per session."""
    shop = ShopDataset(spark, data_dir)
    return history.get_session_products(shop.requests, shop.cleaned, shop.catalogue)


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each requested user's events by category code, to compare preferences with recommendations."""
    shop = ShopDataset(spark, data_dir)
    return history.count_events_by_category(shop.requests, shop.cleaned, shop.catalogue)


def product_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category code of every event for each anchor product."""
    shop = ShopDataset(spark, data_dir)
    return history.get_category_codes(
        shop.requests.selectExpr("anchor_id AS product_id"),
        shop.cleaned,
        shop.catalogue,
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time span, funnel counts, browsing breadth and revenue of each session."""
    return behaviour.session_funnel(ShopDataset(spark, data_dir).events)


def daily_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 7-day funnel counts and conversion rates per category."""
    return behaviour.daily_category_funnel(ShopDataset(spark, data_dir).events)


def approx_rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct user counts per category."""
    return behaviour.approx_rolling_audience(ShopDataset(spark, data_dir).events)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that a user added to their cart with no subsequent purchase."""
    return behaviour.abandoned_carts(ShopDataset(spark, data_dir).events)


def conversion_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by price band, with prices relative to each product's category."""
    products = features.get_categorised_products(ShopDataset(spark, data_dir).cleaned)
    return behaviour.conversion_by_price_band(pricing.with_relative_price(products))
