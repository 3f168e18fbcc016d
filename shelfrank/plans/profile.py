"""Data profiling queries over the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.profiling import profile_files
from shelfrank.operators import drift, profiling
from shelfrank.plans.shop import ShopDataset


def profile_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delivered files: nulls, event type distribution, cardinalities, consistency and daily sessions."""
    return profile_files(spark, ShopDataset(spark, data_dir).delivery_as_files())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the event log."""
    return profiling.count_nulls(ShopDataset(spark, data_dir).events)


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of event types in the event log."""
    return profiling.compute_event_type_distribution(
        ShopDataset(spark, data_dir).events
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of products, categories, category codes, users and sessions."""
    return profiling.count_distinct_ids(ShopDataset(spark, data_dir).events)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cheap approximations of the distinct counts and the size of the user-product matrix."""
    return profiling.estimate_distinct_ids(ShopDataset(spark, data_dir).events)


def single_category_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently products map to exactly one category."""
    return profiling.profile_category_consistency(ShopDataset(spark, data_dir).events)


def coded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories that have a human-readable category code."""
    return profiling.profile_category_code_coverage(ShopDataset(spark, data_dir).events)


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions per UTC day."""
    return profiling.count_daily_sessions(ShopDataset(spark, data_dir).events)


def pair_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw views, carts and purchases per user-product pair, ordered by cart count descending."""
    return profiling.count_pair_events(ShopDataset(spark, data_dir).events)


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products logged under multiple categories, with the time range of each assignment."""
    return profiling.find_product_category_conflicts(
        ShopDataset(spark, data_dir).events
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift from the event log to the delivery for event type, product, category, brand and price."""
    shop = ShopDataset(spark, data_dir)
    return drift.population_stability(shop.events, shop.new_events())
