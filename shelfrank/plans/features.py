"""Product, category and user features, and the implicit feedback used to train the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions import funnel
from shelfrank.jobs.features import LogFeatures
from shelfrank.operators import features, feedback, pricing, smoothing
from shelfrank.operators.cleaning import clean_events
from shelfrank.plans.shop import ShopDataset


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's category, funnel counts, mean price, time span and conversion rates."""
    return features.compute_product_features(
        features.aggregate_events(_read_cleaned_events(spark, data_dir))
    )


def category_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's mean price, using the first observed price of each product."""
    return features.compute_category_average_price(
        features.aggregate_events(_read_cleaned_events(spark, data_dir), "price")
    )


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's code, size, funnel counts, conversion rates and average product price."""
    return features.compute_category_features(_read_cleaned_events(spark, data_dir))


def category_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price quartiles in bounded memory, regardless of category size."""
    return pricing.estimate_quartiles(product_features(spark, data_dir))


def relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price relative to its category, using a measure that is robust to outliers."""
    products = features.get_categorised_products(_read_cleaned_events(spark, data_dir))
    return pricing.with_relative_price(
        products.select("product_id", "category_id", "price")
    )


def enrich_relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events of categorised products, enriched with the product's relative price."""
    prices = pricing.compute_relative_prices(_read_cleaned_events(spark, data_dir))
    return pricing.join_relative_price(
        clean_events(ShopDataset(spark, data_dir).events), prices
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's funnel counts, activity breadth, price preferences, time span and conversion rates."""
    shop = ShopDataset(spark, data_dir)
    return features.user_features(
        shop.cleaned, pricing.compute_relative_prices(shop.cleaned)
    )


def global_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global conversion rates used as the top-level smoothing prior."""
    return smoothing.compute_global_rates(ShopDataset(spark, data_dir).events)


def smooth_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth category rates toward the global rates where the sample size is small."""
    categories = category_features(spark, data_dir).select(
        "category_id", *funnel.FUNNEL_STEPS, *funnel.RATES
    )
    return smoothing.smooth_categories(categories, global_rates(spark, data_dir))


def smooth_product_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product table used for ranking: features, relative price and rates smoothed toward the category prior."""
    return smoothing.build_product_table(
        ShopDataset(spark, data_dir).events, _read_cleaned_events(spark, data_dir)
    )


def feature_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user and product tables as CSV, read them back with their schemas and union their common columns."""
    shop = ShopDataset(spark, data_dir)
    store = LogFeatures(shop.events).publish(
        shop.new_folder("features"), tables=("users", "products")
    )
    metric_cols = [*funnel.FUNNEL_STEPS, *funnel.RATES]
    time_span_cols = list(funnel.TIME_SPAN)
    products = store.products.selectExpr(
        "'product' AS side",
        "product_id AS id",
        "category_code",
        *metric_cols,
        "relative_price",
        *time_span_cols,
    )
    users = store.users.selectExpr(
        "'user'",
        "user_id",
        "NULL",
        *metric_cols,
        "avg_relative_price_purchased",
        *time_span_cols,
    )
    return products.union(users)


def event_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age in days of each cleaned event of a categorised product, relative to the latest such event."""
    return recency_decay(spark, data_dir).drop("recency_coef")


def recency_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events of categorised products with their age and decay weight (20-day half-life)."""
    shop = ShopDataset(spark, data_dir)
    events = feedback.filter_to_catalogue(shop.cleaned, shop.catalogue)
    events = events.select("user_id", "product_id", "event_type", "event_time")
    return feedback.with_recency(events, feedback.get_latest_event_time(shop.catalogue))


def decayed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed view, cart and purchase counts per user-product pair."""
    shop = ShopDataset(spark, data_dir)
    return feedback.compute_decayed_interactions(shop.cleaned, shop.catalogue)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: one time-decayed interaction strength per user-product pair."""
    return ShopDataset(spark, data_dir).matrix


def _read_cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned event log for queries that scan it only once."""
    return clean_events(ShopDataset(spark, data_dir).events.drop("brand"))
