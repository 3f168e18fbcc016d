"""Queries that run each streaming job until it has processed all available files in its input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.shop import ShopDataset
from shelfrank.sources.shop import stream_table
from shelfrank.streaming.counters import (
    DailyActivityJob,
    InteractionsJob,
    ProductFunnelJob,
    TrendingProductsJob,
)
from shelfrank.streaming.events import DeduplicateCartsJob, IngestEventsJob
from shelfrank.streaming.requests import ServeRequestsJob
from shelfrank.workspace import create_scratch_folder


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered lines exactly once, quarantining invalid records, and return the typed event table."""
    return IngestEventsJob(spark, create_scratch_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, "event_lines")
    )


def stream_dedup_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cart events within each session."""
    return DeduplicateCartsJob(spark, create_scratch_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, "shop_events")
    )


def stream_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current funnel counts and conversion rates for each product."""
    return ProductFunnelJob(spark, create_scratch_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, "shop_events")
    )


def stream_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current daily counts of events, users and sessions."""
    return DailyActivityJob(spark, create_scratch_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, "shop_events")
    )


def stream_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current time-decayed interaction strength for each user-product pair."""
    return InteractionsJob(spark, create_scratch_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, "shop_events")
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending products in each one-day sliding window."""
    job = TrendingProductsJob(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "shop_events"))


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each streamed request exactly once with the deployed model and return the responses."""
    job = ServeRequestsJob(
        spark,
        create_scratch_folder(spark, "stream"),
        ShopDataset(spark, data_dir).deployed_recommender(),
    )
    return job.catch_up(stream_table(spark, data_dir, "rec_requests"))
