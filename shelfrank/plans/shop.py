"""Shared inputs for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.event_log import find_new_events
from shelfrank.jobs.features import LogFeatures
from shelfrank.jobs.ingestion import accepted_events
from shelfrank.jobs.serving import Recommender
from shelfrank.operators import features, feedback
from shelfrank.operators.cleaning import clean_for_features, cast_events
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.hashing import HashIndex
from shelfrank.operators.vectors import normalise_vectors
from shelfrank.settings import RankingConfig
from shelfrank.sources import event_files, schemas
from shelfrank.sources.feature_store import FeatureStore
from shelfrank.sources.shop import read_table
from shelfrank.workspace import run_concurrently, materialize, create_scratch_folder


@dataclass
class ShopDataset:
    """Accessor for a data directory's event log, latest delivery, requests and deployed model."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def new_folder(self, purpose: str) -> str:
        """Create an empty scratch folder on shared storage for query output."""
        return create_scratch_folder(self.spark, purpose)

    @cached_property
    def events(self) -> DataFrame:
        """The raw event log."""
        return self.table("shop_events")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("rec_requests")

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean_for_features(self.events)

    @cached_property
    def catalogue(self) -> DataFrame:
        """Categorised products from the event log, with their category and latest event time."""
        return features.catalogue(self.cleaned)

    @property
    def matrix(self) -> DataFrame:
        """The user-product interaction matrix built from the event log."""
        return feedback.interaction_matrix(self.cleaned, self.catalogue)

    @property
    def delivered_lines(self) -> DataFrame:
        """The delivered CSV lines, excluding headers and blank lines."""
        return event_files.filter_data_lines(self.table("event_lines"))

    @property
    def delivered_events(self) -> DataFrame:
        """All delivered records, cast to the event schema where possible."""
        return cast_events(
            event_files.split_lines(self.delivered_lines).selectExpr(
                *schemas.EVENT_COLUMNS
            )
        )

    @property
    def accepted_events(self) -> DataFrame:
        """The delivered records that pass validation."""
        return accepted_events(self.delivered_lines)

    def new_events(self) -> DataFrame:
        """Materialize and return the valid records that are not yet in the event log."""
        return materialize(
            find_new_events(materialize(self.accepted_events), self.events)
        )

    def delivery_as_files(self) -> str:
        """Export the archived delivery to a folder of CSV files and return its path."""
        folder = f"{self.new_folder('delivery')}/csv"
        event_files.export_archive(self.table("event_lines"), folder)
        return folder

    @cached_property
    def model(self) -> FactorModel:
        return FactorModel(self.table("user_factors"), self.table("product_factors"))

    @cached_property
    def vectors(self) -> DataFrame:
        return normalise_vectors(self.table("product_factors"))

    @cached_property
    def index(self) -> HashIndex:
        return HashIndex.from_table(self.table("hash_directions"))

    def recommender(self, config: RankingConfig = RankingConfig()) -> Recommender:
        """Build a recommender for ad hoc analysis from the deployed model, computing features from the event log."""
        return Recommender(
            self.model, self.vectors, self.index, LogFeatures(self.events), config
        )

    def deployed_recommender(
        self,
        config: RankingConfig = RankingConfig(),
        tables: Sequence[str] = tuple(FeatureStore.TABLES),
    ) -> Recommender:
        """Publish the feature ``tables`` and build a recommender that loads them, as in production."""
        publish = partial(
            LogFeatures(self.events).publish, self.new_folder("features"), tables
        )
        store, index = run_concurrently(self.spark, publish, lambda: self.index)
        return Recommender(self.model, self.vectors, index, store, config)
