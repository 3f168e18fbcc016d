"""Reading, validating, cleaning and merging events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.event_log import EventLog
from shelfrank.jobs.ingestion import FileIngestor
from shelfrank.jobs.refresh import InteractionTable, ProductFeatureTable
from shelfrank.jobs.screening import screen_log
from shelfrank.operators import cleaning
from shelfrank.operators.feedback import PAIR_KEY
from shelfrank.plans.shop import ShopDataset
from shelfrank.sources.event_files import read_event_text
from shelfrank.workspace import run_concurrently


def read_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files as string columns, preserving malformed lines."""
    return read_event_text(spark, ShopDataset(spark, data_dir).delivery_as_files())


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered rows with timestamps, ids and prices parsed. Unparseable values become null."""
    return ShopDataset(spark, data_dir).delivered_events


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery into event and quarantine tables, and count each file's lines by outcome."""
    shop = ShopDataset(spark, data_dir)
    ingestor = FileIngestor(spark, shop.new_folder("intake"))
    ingestor.load(shop.delivered_lines)
    return ingestor.report()


def dedup_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cart events by product, user and session, and count the occurrences of each."""
    return cleaning.dedup_carts(ShopDataset(spark, data_dir).events)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events with no event type and deduplicate cart events."""
    return cleaning.clean_events(ShopDataset(spark, data_dir).events)


def merge_event_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log partitioned by day, merge in the delivery, and count skipped and inserted rows per day."""
    shop = ShopDataset(spark, data_dir)
    event_log = EventLog(spark, shop.new_folder("event-log"))
    event_log.append(shop.events)
    return event_log.merge(shop.accepted_events)


def upsert_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log's product features, upsert the delivery, and label each row with its change type."""
    shop = ShopDataset(spark, data_dir)
    product_table = ProductFeatureTable(spark, shop.new_folder("products"))
    new_events, _ = run_concurrently(
        spark, shop.new_events, lambda: product_table.apply(shop.events, "log")
    )
    existing_ids = product_table.read().selectExpr("product_id", "true AS stored")
    product_table.apply(new_events, "delivery")

    products = product_table.read()
    changed_ids = product_table.changed_by("delivery").selectExpr(
        "product_id", "true AS touched"
    )
    change_expr = "CASE WHEN stored IS NULL THEN 'inserted' WHEN touched THEN 'updated' ELSE 'kept' END AS change"
    flagged_products = products.join(existing_ids, "product_id", "left").join(
        changed_ids, "product_id", "left"
    )
    return flagged_products.selectExpr(*products.columns, change_expr)


def refresh_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log's interaction matrix, update it incrementally with the delivery, and flag new pairs."""
    shop = ShopDataset(spark, data_dir)
    product_table = ProductFeatureTable(spark, shop.new_folder("products"))
    interaction_table = InteractionTable(spark, shop.new_folder("pairs"))
    new_events, *_ = run_concurrently(
        spark,
        shop.new_events,
        lambda: product_table.apply(shop.events, "log"),
        lambda: interaction_table.apply(shop.events, "log"),
    )
    existing_pairs = interaction_table.read(product_table.catalogue()).selectExpr(
        *PAIR_KEY, "true AS stored"
    )
    run_concurrently(
        spark,
        lambda: product_table.apply(new_events, "delivery"),
        lambda: interaction_table.apply(new_events, "delivery"),
    )

    matrix = interaction_table.read(product_table.catalogue())
    return matrix.join(existing_pairs, list(PAIR_KEY), "left").selectExpr(
        *matrix.columns, "stored IS NULL AS is_new"
    )


def screen_abnormal_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine crawler and bulk buyer events from the event log, and return a per-account report."""
    shop = ShopDataset(spark, data_dir)
    screened_log = screen_log(shop.events, shop.new_folder("screening"))
    event_user_ids = screened_log.events.select("user_id").union(
        screened_log.quarantine.select("user_id")
    )
    return (
        event_user_ids.groupBy("user_id")
        .count()
        .toDF("user_id", "events")
        .join(screened_log.accounts, "user_id")
    )
