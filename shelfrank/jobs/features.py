"""Derive the feature tables from an event log and publish them for serving."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from shelfrank.operators.cleaning import clean_for_features
from shelfrank.operators.features import user_features
from shelfrank.operators.feedback import interaction_matrix
from shelfrank.operators.joins import few_listed
from shelfrank.operators.smoothing import build_product_table
from shelfrank.settings import Feedback, SmoothingConfig
from shelfrank.sources import folders
from shelfrank.sources.feature_store import FeatureStore
from shelfrank.workspace import run_concurrently, materialize


@dataclass
class LogFeatures:
    """Feature tables derived from a raw event log, each computed lazily on first access."""

    events: DataFrame
    smoothing: SmoothingConfig = SmoothingConfig()
    feedback: Feedback = Feedback()

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean_for_features(self.events)

    @cached_property
    def products(self) -> DataFrame:
        return materialize(
            build_product_table(self.events, self.cleaned, self.smoothing)
        )

    @cached_property
    def users(self) -> DataFrame:
        return user_features(self.cleaned, self.products)

    @cached_property
    def interactions(self) -> DataFrame:
        return interaction_matrix(self.cleaned, self.products, self.feedback)

    def of_users(self, users: DataFrame) -> LogFeatures:
        """Return a copy filtered to the given ``user_id`` values, with interactions materialized for reuse."""
        subset = replace(self)
        subset.cleaned, subset.products = (
            few_listed(self.cleaned, users, "user_id"),
            self.products,
        )
        subset.interactions = materialize(subset.interactions)
        return subset

    def publish(
        self, output_dir: str, tables: Sequence[str] = tuple(FeatureStore.TABLES)
    ) -> FeatureStore:
        """Write the given tables (all three by default). Fails before writing if any of them already exists."""
        store = FeatureStore(self.events.sparkSession, output_dir)
        folders.require_absent(store.spark, *map(store.path, tables))
        run_concurrently(
            store.spark,
            *(partial(store.write, table, getattr(self, table)) for table in tables),
        )
        return store
