"""Streaming aggregations whose results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.functions import funnel
from shelfrank.functions.columns import named_exprs, named
from shelfrank.functions.times import utc_day
from shelfrank.jobs.refresh import BUCKETS, InteractionTable
from shelfrank.operators.cleaning import CART_KEY
from shelfrank.operators.ordering import top_k_per_group
from shelfrank.settings import Feedback
from shelfrank.sources import schemas
from shelfrank.sources.commits import KeyedTable
from shelfrank.streaming.base import StreamJob, deduplicate_stream, upsert_into


class ProductFunnelJob(StreamJob):
    """Maintains funnel counts and conversion rates per product. Cart events are deduplicated per session."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/funnel", schemas.PRODUCT_FUNNEL, ["product_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        events = stream.filter("product_id IS NOT NULL").select("event_type", *CART_KEY)
        carts = deduplicate_stream(events.filter("event_type = 'cart'"), CART_KEY)
        cleaned = events.filter("event_type != 'cart'").union(carts)
        counts = cleaned.groupBy("product_id").agg(*named(**funnel.COUNTS))
        return upsert_into(
            self.table, counts.withColumns(named_exprs(**funnel.CATALOGUE_RATES))
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DailyActivityJob(StreamJob):
    """Maintains exact counts of events, distinct users and distinct sessions per UTC day."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/days", schemas.DAILY_ACTIVITY, ["day"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        events = stream.filter("event_time IS NOT NULL").withColumn(
            "day", F.expr(utc_day("event_time"))
        )
        # Streaming does not support distinct aggregations, so deduplicate users and sessions per day before counting.
        daily_ids = events.selectExpr(
            "day",
            "stack(2, user_id, NULL, NULL, user_session) AS (user_id, user_session)",
        )
        distinct_ids = deduplicate_stream(daily_ids, daily_ids.columns)
        combined = events.selectExpr("day", "true AS is_event").unionByName(
            distinct_ids, allowMissingColumns=True
        )
        counts = named(
            events="count(is_event)",
            users="count(user_id)",
            sessions="count(user_session)",
        )
        return upsert_into(self.table, combined.groupBy("day").agg(*counts))

    def read(self) -> DataFrame:
        return self.table.read()


class InteractionsJob(StreamJob):
    """Maintains time-decayed user-product interaction strengths. A late cart event can replace one already counted."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Feedback = Feedback(),
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, folder)
        self.ledger = InteractionTable(spark, f"{folder}/pairs", settings, buckets)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        events = stream.filter("event_time IS NOT NULL").select(
            "event_time", "event_type", *CART_KEY
        )
        return self.for_each_batch(events, self.ledger.apply)

    def read(self) -> DataFrame:
        return self.ledger.read()


class TrendingProductsJob(StreamJob):
    """Maintains the top ``k`` products by points per 24-hour window, sliding every six hours (UTC)."""

    # Points that each event type contributes to a product's total.
    POINTS = {"view": 1, "cart": 3, "purchase": 10}

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        self.k = k
        self.table = KeyedTable(
            spark, f"{folder}/leaders", schemas.TRENDING, ["period_start"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        when_clauses = " ".join(
            f"WHEN '{event_type}' THEN {points}"
            for event_type, points in self.POINTS.items()
        )
        points = (
            stream.filter(
                f"event_time IS NOT NULL AND product_id IS NOT NULL AND {funnel.IS_FUNNEL_EVENT}"
            )
            .groupBy(F.window("event_time", "24 hours", "6 hours"), "product_id")
            .agg(*named(points=f"sum(CASE event_type {when_clauses} END)"))
            .selectExpr("window.start AS period_start", "product_id", "points")
        )
        return self.for_each_batch(points, self._update_leaders).outputMode("update")

    def read(self) -> DataFrame:
        return self.table.read()

    def _update_leaders(self, updates: DataFrame, batch_id: str) -> None:
        """Re-rank each window's previous top k with the updated products. This suffices because points only increase."""
        join_keys = ["period_start", "product_id"]
        unchanged = (
            self.table.read_keys(updates)
            .drop("rank")
            .join(updates.select(join_keys), join_keys, "left_anti")
        )
        candidates = updates.unionByName(unchanged)
        self.table.upsert(
            top_k_per_group(
                candidates, ["period_start"], "points DESC, product_id", self.k
            ),
            batch_id,
        )
