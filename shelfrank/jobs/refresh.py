"""Incrementally update product features and the interaction matrix without rescanning the event log.

Views and purchases are additive. Cart events are not: only the earliest per session and product counts,
and a late-arriving event can supersede it. The deduplicated carts are therefore stored alongside the sums.

Every batch has an ID, and each table applies a given ID only once. A batch that was interrupted between
table writes can be completed by reapplying it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs.event_log import EventLog
from shelfrank.operators import features, feedback
from shelfrank.operators.cleaning import CART_KEY, dedup_carts
from shelfrank.operators.joins import prepare_lookup, join_skewed, semi_join
from shelfrank.settings import Feedback
from shelfrank.sources import schemas
from shelfrank.sources.commits import KeyedTable
from shelfrank.workspace import run_concurrently, materialize, scratch_scope

# A batch reads and compacts only the buckets containing its keys. For large datasets, use about one bucket per GB.
BUCKETS = 8


class ProductFeatureTable:
    """Incrementally maintained product features. Only products with new events are rewritten."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self._carts = KeyedTable(
            spark, f"{folder}/carts", schemas.EVENTS, CART_KEY, buckets, ["product_id"]
        )
        self._tallies = KeyedTable(
            spark,
            f"{folder}/tallies",
            schemas.PRODUCT_AGGREGATES,
            ["product_id"],
            buckets,
        )
        self._features = KeyedTable(
            spark,
            f"{folder}/features",
            schemas.PRODUCT_FEATURES,
            ["product_id"],
            buckets,
        )

    def read(self) -> DataFrame:
        return self._features.read()

    def applied(self) -> list[str]:
        """Return the IDs of all fully applied batches."""
        return self._features.names()

    def changed_by(self, batch_id: str) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        return self._features.read_change(batch_id)

    def catalogue(self) -> DataFrame:
        """Return the products that have a category."""
        return self.read().filter("category_id IS NOT NULL")

    def apply(self, events: DataFrame, batch_id: str) -> None:
        """Apply a materialized batch of new raw events."""
        events = events.filter("event_type IS NOT NULL AND product_id IS NOT NULL")
        carts = events.filter("event_type = 'cart'")
        non_carts = events.filter("event_type != 'cart'")
        non_cart_aggs = features.aggregate_events(non_carts).unionByName(
            self._tallies.read_keys(non_carts)
        )
        run_concurrently(
            self.spark,
            lambda: self._carts.upsert(
                dedup_carts(carts.unionByName(self._carts.read_keys(carts))), batch_id
            ),
            lambda: self._tallies.upsert(
                features.merge_partial_aggregates(non_cart_aggs), batch_id
            ),
        )
        changes = (
            table.read_change(batch_id).select("product_id")
            for table in (self._carts, self._tallies)
        )
        changed_ids = DataFrame.union(*changes)
        cart_aggs = features.aggregate_events(
            semi_join(self._carts.read_buckets(changed_ids), changed_ids, "product_id")
        )
        all_aggs = cart_aggs.unionByName(self._tallies.read_keys(changed_ids))
        self._features.upsert(features.compute_product_features(all_aggs), batch_id)


class InteractionTable:
    """Time-decayed views, carts and purchases per user and product, each row with its decay reference time.

    Pairs without new events are not rewritten; their remaining decay is applied on read. Products
    without a category are also kept, since a late-arriving event can still assign one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Feedback = Feedback(),
        buckets: int = BUCKETS,
    ):
        self.settings = settings
        self._carts = KeyedTable(
            spark, f"{folder}/cart_times", schemas.CART_TIMES, CART_KEY, buckets
        )
        self._sums = KeyedTable(
            spark, f"{folder}/sums", schemas.DECAYED_PAIRS, feedback.PAIR_KEY, buckets
        )

    def applied(self) -> list[str]:
        """Return the IDs of all fully applied batches."""
        return self._carts.names()

    def read(self, catalogue: DataFrame | None = None) -> DataFrame:
        """Return the interaction matrix for ``catalogue`` (default: all products), decayed to its latest event."""
        sums = self._sums.read()
        if catalogue is None:
            return feedback.build_matrix_as_of(
                sums, sums.agg(F.max("aged_to")).scalar(), self.settings
            )
        # Few products lack a category, so anti-joining on them avoids shuffling the pairs even for a large catalogue.
        product_ids = self._sums.read_versions().select("product_id").distinct()
        excluded_ids = materialize(
            product_ids.join(catalogue.select("product_id"), "product_id", "left_anti")
        )
        catalogue_sums = join_skewed(
            sums, prepare_lookup(excluded_ids), "product_id", "left_anti"
        )
        return feedback.build_matrix_as_of(
            catalogue_sums, feedback.get_latest_event_time(catalogue), self.settings
        )

    @scratch_scope()
    def apply(self, events: DataFrame, batch_id: str) -> None:
        """Apply a materialized batch of new raw events."""
        events = events.select(*CART_KEY, "event_type", "event_time").dropna(
            subset=["event_type", *feedback.PAIR_KEY]
        )
        carts = dedup_carts(events)
        existing = self._carts.read_buckets(carts).selectExpr(
            *CART_KEY, "event_time AS known_time", "true AS known"
        )
        is_earliest = "known IS NULL OR event_time < known_time OR (known_time IS NULL AND event_time IS NOT NULL)"
        cart_updates = materialize(
            join_skewed(carts, existing, CART_KEY, "left", nulls_match=True).filter(
                is_earliest
            )
        )

        # Add each new earliest cart and retract the one it supersedes. Other carts only mark the pair as seen.
        deltas = cart_updates.selectExpr(
            *feedback.PAIR_KEY, "event_type", "stack(2, event_time, 1, known_time, -1)"
        )
        signed = events.selectExpr(
            *feedback.PAIR_KEY,
            "event_type",
            "event_time",
            "int(event_type != 'cart') AS sign",
        )
        sums = feedback.compute_daily_pair_sums(
            signed.union(deltas), self.settings
        ).unionByName(self._sums.read_keys(events))

        # Upsert the sums first: they must be computed from the previous cart times.
        self._sums.upsert(feedback.merge_pair_sums(sums, self.settings), batch_id)
        self._carts.upsert(cart_updates, batch_id)


class IncrementalTables:
    """An event log in ``folder``, with incrementally maintained product features and interaction matrix."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Feedback = Feedback(),
        buckets: int = BUCKETS,
    ):
        self.spark = spark
        self.log = EventLog(spark, f"{folder}/events")
        self.products = ProductFeatureTable(spark, f"{folder}/products", buckets)
        self.pairs = InteractionTable(spark, f"{folder}/pairs", settings, buckets)

    def take_delivery(self, batch: DataFrame) -> DataFrame:
        """Merge typed events into the log, update both derived tables, and return the merge report."""
        report = self.log.merge(batch)
        run_concurrently(
            self.spark,
            lambda: self._follow(self.products),
            lambda: self._follow(self.pairs),
        )
        return report

    def interactions(self) -> DataFrame:
        """Return the current interaction matrix."""
        return self.pairs.read(self.products.catalogue())

    def _follow(self, table: ProductFeatureTable | InteractionTable) -> None:
        applied_ids = set(table.applied())
        for batch_id in self.log.changes():
            if batch_id not in applied_ids:
                table.apply(self.log.inserted_by(batch_id), batch_id)
