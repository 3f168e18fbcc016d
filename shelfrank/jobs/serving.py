"""Serve batches of requests from a saved model. Serving depends on training only through its output files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from types import SimpleNamespace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import ranking
from shelfrank.operators.candidates import CandidateSearch
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.feedback import PAIR_KEY
from shelfrank.operators.hashing import HashIndex
from shelfrank.operators.joins import prepare_lookup, join_skewed
from shelfrank.operators.neighbours import NeighbourSearch
from shelfrank.settings import RankingConfig, SearchLimits
from shelfrank.sources import folders, schemas
from shelfrank.sources.commits import KeyedTable
from shelfrank.sources.feature_store import FeatureStore
from shelfrank.sources.model_store import ModelStore
from shelfrank.workspace import (
    DerivedTables,
    run_concurrently,
    materialize,
    scratch_scope,
    write_table,
)

CONTEXT_KEY = ["user_id", "anchor_id"]


class FeatureTables(Protocol):
    """Feature tables used for ranking: a ``FeatureStore``, or ``LogFeatures`` computed directly from events."""

    products: DataFrame
    users: DataFrame
    interactions: DataFrame


@dataclass(frozen=True)
class Recommender:
    """Ranks products for users, for viewed products and for users who are viewing a product.

    Every method takes a DataFrame of ids and processes them in one query plan. Null, unknown and
    duplicate ids add no rows, and each result is independent of the rest of the batch. The catalogue's
    search layouts are built once, or loaded from ``layouts`` if training has saved them.
    """

    model: FactorModel
    vectors: DataFrame
    index: HashIndex | None
    features: FeatureTables
    settings: RankingConfig = RankingConfig()
    limits: SearchLimits = SearchLimits()
    layouts: DerivedTables = DerivedTables()

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        settings: RankingConfig = RankingConfig(),
        limits: SearchLimits = SearchLimits(),
    ) -> Recommender:
        """Load a recommender from the output directory of a training run."""
        store = ModelStore(spark, model_dir)
        features = FeatureStore(spark, model_dir)
        model = store.read_model()
        vectors = store.read_vectors()
        index = store.read_index()
        return cls(model, vectors, index, features, settings, limits, store.layouts)

    @cached_property
    def candidates(self) -> CandidateSearch:
        return CandidateSearch(
            self.model.products, limits=self.limits, tables=self.layouts
        )

    @cached_property
    def neighbours(self) -> NeighbourSearch:
        return NeighbourSearch(
            self.vectors, self.index, limits=self.limits, tables=self.layouts
        )

    def opened(self) -> Recommender:
        """Return a copy warmed up for repeated calls, with its CSV tables materialized and its searches initialized."""
        products, users = self._side_by_side(
            lambda: materialize(self.features.products),
            lambda: materialize(self.features.users),
        )
        features = SimpleNamespace(
            products=products, users=users, interactions=self.features.interactions
        )
        recommender = replace(self, features=features)
        recommender._side_by_side(
            lambda: recommender.candidates, lambda: recommender.neighbours
        )
        return recommender

    def user_signals(
        self,
        users: DataFrame,
        candidate_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the candidates and scoring signals for each ``user_id``, applying ``candidate_filter`` if given."""
        requested_users = prepare_lookup(users.select("user_id").distinct())

        def filter_to_requested_users(df: DataFrame) -> DataFrame:
            return join_skewed(df, requested_users, "user_id", "left_semi")

        def compute_signals() -> DataFrame:
            factors = filter_to_requested_users(self.model.users)
            candidates = self.candidates.best_rated(factors, self.settings.candidates)
            user_features = filter_to_requested_users(self.features.users)
            estimated_rows = factors.count() * self.settings.candidates
            if candidate_filter:
                candidates = candidate_filter(
                    ranking.repartition_by_user(candidates, estimated_rows)
                )
            return ranking.with_user_signals(
                candidates, self.features.products, user_features, estimated_rows
            )

        def load_seen_pairs() -> DataFrame:
            # Materialize so that Spark can tell whether these users' pairs are small enough to broadcast.
            return materialize(
                filter_to_requested_users(self.features.interactions.select(*PAIR_KEY))
            )

        if not self.settings.exclude_seen:
            return compute_signals()
        return ranking.anti_join_pairs(
            *self._side_by_side(compute_signals, load_seen_pairs)
        )

    def for_users(self, users: DataFrame) -> DataFrame:
        """Return ranked recommendations for each ``user_id``."""
        return ranking.rank_by_score(self._user_scores(users), ["user_id"])

    def similar(self, anchors: DataFrame) -> DataFrame:
        """Return ranked similar products for each ``anchor_id``. Without an index, all products are candidates."""
        return ranking.rank_by_score(self._similar_scores(anchors), ["anchor_id"])

    def in_context(self, requests: DataFrame) -> DataFrame:
        """Return ranked recommendations for each (user_id, anchor_id)."""
        return self.context_sheets(requests).select(schemas.CONTEXT_LISTS.names)

    def context_sheets(self, requests: DataFrame) -> DataFrame:
        """Return the ``in_context`` recommendations with all their score components."""
        valid_requests = requests.select(CONTEXT_KEY).dropna()
        similar_lists, _ = self._side_by_side(
            lambda: materialize(self._similar_scores(valid_requests)),
            lambda: self.candidates,
        )
        return self._blend(
            valid_requests,
            self._needed_scores(valid_requests, similar_lists),
            similar_lists,
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return (request_id, product_id, kind, score, rank) rows; each request's ids determine its kind of list."""
        return self.answer_in_detail(requests).select(schemas.RESPONSES.names)

    def answer_in_detail(self, requests: DataFrame) -> DataFrame:
        """Return the ``answer`` rows with each request's user, anchor and the score components for its kind.

        Each user's and each anchor's list is computed once, however many requests share it.
        """
        similar_lists, _ = self._side_by_side(
            lambda: materialize(self.similar(requests)), lambda: self.candidates
        )
        user_lists = materialize(
            ranking.rank_by_score(
                self._needed_scores(requests, similar_lists), ["user_id"]
            )
        )
        return ranking.assign_lists_to_requests(
            requests,
            user_lists,
            similar_lists,
            self._blend(requests, user_lists, similar_lists),
        )

    def _user_scores(self, users: DataFrame) -> DataFrame:
        return ranking.score_for_users(
            self.user_signals(users), self.settings.user_weights
        )

    def _needed_scores(
        self, requests: DataFrame, similar_lists: DataFrame
    ) -> DataFrame:
        """Score all of a user's candidates for a request without an anchor, otherwise only those in the anchor's list."""
        anchor_candidates = join_skewed(
            requests.select(CONTEXT_KEY).dropna().distinct(), similar_lists, "anchor_id"
        )
        candidate_filter = partial(
            ranking.needed_entries,
            users=requests.filter("anchor_id IS NULL"),
            pairs=anchor_candidates,
        )
        return ranking.score_for_users(
            self.user_signals(requests, candidate_filter), self.settings.user_weights
        )

    def _similar_scores(self, anchors: DataFrame) -> DataFrame:
        neighbours = self.neighbours.nearest_others(
            anchors, self.settings.neighbours - 1
        )
        return ranking.score_similar(neighbours, self.features.products, self.settings)

    def _side_by_side(self, *steps: Callable[[], DataFrame]) -> list[DataFrame]:
        """Run steps concurrently, after loading the product table that they share."""
        return run_concurrently(self.features.products.sparkSession, *steps)

    def _blend(
        self, requests: DataFrame, user_lists: DataFrame, similar_lists: DataFrame
    ) -> DataFrame:
        pairs = requests.select(CONTEXT_KEY).dropna().distinct()
        pairs = join_skewed(
            pairs, self.model.users.select("user_id"), "user_id", "left_semi"
        )
        blended = ranking.blend(pairs, similar_lists, user_lists, self.settings)
        return ranking.rank_by_score(blended, CONTEXT_KEY, "paired_score")


class ContextRecommendationTable:
    """Stores the recommendations for every (user, anchor) served, keyed by user, anchor and rank."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, schemas.CONTEXT_LISTS, CONTEXT_KEY)

    def write(self, requests: DataFrame, recommendations: DataFrame) -> None:
        """Upsert the recommendations for the requested pairs, leaving other pairs unchanged."""
        # Add a null-rank marker row per pair so that an empty result also overwrites the previous list.
        marker_rows = requests.select(CONTEXT_KEY).dropna().distinct()
        self.table.upsert(
            recommendations.unionByName(marker_rows, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("rank IS NOT NULL")


def serve_in_context(
    recommender: Recommender, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert recommendations for each (user_id, anchor_id) into the table at ``output_dir``, and return that table."""
    table = ContextRecommendationTable(requests.sparkSession, output_dir)
    table.write(requests, recommender.in_context(requests))
    return table.read()


@scratch_scope()
def serve(
    spark: SparkSession, model_dir: str, requests: DataFrame, output_path: str
) -> DataFrame:
    """Serve all three kinds of request from a saved model, write the responses to a new table and return it."""
    folders.require_absent(spark, output_path)
    return write_table(Recommender.load(spark, model_dir).answer(requests), output_path)
