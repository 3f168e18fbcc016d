"""Exact top-k product retrieval for each user (maximum inner product search) without scoring every product.

A rating is a dot product, so it is bounded by the product of the two vectors' norms, and product
norms are highly skewed (Teflioudi et al., 2015). A bounded *head* of the largest-norm products is
broadcast to seed each user's top-k list. The rest of the catalogue, the *tail*, is scanned in bands of
decreasing norm, and each user is scored only against bands that could still beat their k-th rating.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import double, named
from shelfrank.functions.vectors import length
from shelfrank.kernels.arrays import split_batches, to_lists
from shelfrank.kernels.matches import Matches
from shelfrank.kernels.scans import NEGLIGIBLE, TIE_MARGIN, VectorBlock, NormSortedItems
from shelfrank.kernels.sweeps import TopKAccumulator
from shelfrank.operators.cells import VoronoiCells
from shelfrank.operators.ordering import top_k_per_group
from shelfrank.operators.ranking import score_sort_order, exclude_seen
from shelfrank.operators.sweeps import scan_top_k
from shelfrank.operators.tiles import (
    MATCH_SCHEMA,
    PACKED_LIST_SCHEMA,
    merge_packed_lists,
    scan_tiles,
    unpack_lists,
)
from shelfrank.operators.vectors import VECTOR_KEY, with_fingerprint
from shelfrank.settings import RankingConfig, SearchLimits
from shelfrank.workspace import DerivedTables, materialize, repartition_by_row_count

_BANDS_PER_HALVING = 8
_LAST_BAND = 127
_EXCESS_DUPLICATES_CELL = -1
_HEAD_CELL = -2

# Up to this k, Spark applies the per-group limit before the shuffle. A larger k is still exact, only slower.
_USUAL_LENGTH = 1000


class CandidateSearch:
    """A product index that is built once and reused across searches. ``tables`` may already hold it.

    With ``probes``, the head is the size of one cell, the tail is partitioned into cells, and each user
    searches only the ``probes`` cells whose centres score highest. This trades a little recall for a
    cost that is bounded even if all norms are equal, and it applies at every catalogue size.
    """

    def __init__(
        self,
        product_factors: DataFrame,
        probes: int | None = None,
        limits: SearchLimits = SearchLimits(),
        tables: DerivedTables = DerivedTables(),
    ):
        spark = product_factors.sparkSession
        self.probes = probes
        self.limits = limits
        self._tail = None
        products = product_factors.selectExpr("product_id AS id", "features AS vector")
        size = limits.broadcast_rows if probes is None else limits.cell_rows
        if products.count() <= size:
            self._shared = spark.sparkContext.broadcast((products.toArrow(),) * 2)
            return

        # Excess duplicates of a vector matter only for an unusually large k, and must not fill up the head.
        self._usual = min(_USUAL_LENGTH, size)
        banded = tables.get(
            spark,
            f"banded-{size}",
            lambda: _assign_norm_bands(products, size, self._usual),
        )
        lowest_ids = tables.get(
            spark, f"lowest-{size}", lambda: products.orderBy("id").limit(self._usual)
        )
        head = banded.filter(f"cell = {_HEAD_CELL}").toArrow()
        self._head_lengths = head["length"].to_numpy()
        self._tail = banded.filter(f"cell != {_HEAD_CELL}").drop("length")
        self._shared = spark.sparkContext.broadcast((head, lowest_ids.toArrow()))

    def best_rated(self, user_factors: DataFrame, k: int) -> DataFrame:
        """Return each user's top ``k`` products as (user_id, product_id, rating, rank). Ties go to the smaller id."""
        users = user_factors.selectExpr(
            "user_id AS id", "features AS vector", f"{k}L AS wanted"
        )
        return self._search(users, merge=True)

    def best_unseen(
        self, user_factors: DataFrame, seen: DataFrame, k: int
    ) -> DataFrame:
        """Return each user's top ``k`` products, excluding the pairs in the materialized table ``seen``.

        Over-fetches by each user's number of seen products, so enough candidates remain after filtering.
        """
        seen_counts = seen.groupBy("user_id").agg(*named(seen="count(*)"))
        users = user_factors.join(seen_counts, "user_id", "left").selectExpr(
            "user_id AS id", "features AS vector", f"{k} + coalesce(seen, 0) AS wanted"
        )
        candidates = self._search(users, merge=False).drop("rank")
        return top_k_per_group(
            exclude_seen(candidates, seen), ["user_id"], score_sort_order("rating"), k
        )

    def _search(self, users: DataFrame, merge: bool) -> DataFrame:
        """Return the top ``wanted`` products for each (id, vector, wanted) row, or a superset if ``merge`` is false."""
        if self._tail is None:
            matches = self._scan_head(users)
        elif self.probes is None:
            matches = self._sweep(users)
        else:
            head_matches = materialize(self._scan_head(users))
            packed_lists = head_matches.drop("vector").union(
                self._scan_tail(head_matches)
            )
            matches = unpack_lists(
                merge_packed_lists(packed_lists) if merge else packed_lists
            )
        return matches.toDF("user_id", "product_id", "rating", "rank")

    def _sweep(self, users: DataFrame) -> DataFrame:
        """Return every user's exact top-k list as unpacked rows."""
        head_broadcast = self._shared
        k_threshold = self._usual
        max_norm = self._head_lengths.max()

        def make_accumulator_factory() -> (
            Callable[[pa.RecordBatch, bool], TopKAccumulator]
        ):
            head = NormSortedItems.of(*map(VectorBlock.of, head_broadcast.value))

            def create_accumulator(
                batch: pa.RecordBatch, include_head: bool
            ) -> TopKAccumulator:
                block = VectorBlock.of(batch)
                k_per_user = batch["wanted"].to_numpy()
                head_matches = head.best_for(block, k_per_user)
                user_norms = np.linalg.norm(block.vectors, axis=1)
                needs_tail = (k_per_user > k_threshold) | (
                    user_norms * max_norm >= NEGLIGIBLE
                )

                def can_improve(
                    cell: int, items: VectorBlock, score_thresholds: np.ndarray
                ) -> np.ndarray:
                    passes_bound = (
                        user_norms * np.linalg.norm(items.vectors, axis=1).max()
                        >= score_thresholds - TIE_MARGIN
                    )
                    return passes_bound & (
                        k_per_user > k_threshold
                        if cell == _EXCESS_DUPLICATES_CELL
                        else needs_tail
                    )

                initial_matches = head_matches if include_head else Matches.joined([])
                return TopKAccumulator(
                    block,
                    k_per_user,
                    head_matches.floors(k_per_user),
                    initial_matches,
                    can_improve,
                    by_distance=False,
                )

            return create_accumulator

        return scan_top_k(
            users, self._tail, make_accumulator_factory, self.limits, packed=False
        )

    def _scan_head(self, users: DataFrame) -> DataFrame:
        """Rank the head for every user. Return unpacked rows, or packed lists with the user vector if there is a tail."""
        head_broadcast = self._shared
        has_tail = self._tail is not None

        def rank_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            head = NormSortedItems.of(*map(VectorBlock.of, head_broadcast.value))
            for batch in split_batches(batches):
                block = VectorBlock.of(batch)
                k_per_user = batch["wanted"].to_numpy()
                matches = head.best_for(block, k_per_user)
                if has_tail:
                    yield matches.pack(block.ids, k_per_user).append_column(
                        "vector", to_lists(block.vectors)
                    )
                else:
                    yield matches.rows(block.ids)

        schema = (
            f"{PACKED_LIST_SCHEMA}, vector array<double>" if has_tail else MATCH_SCHEMA
        )
        return repartition_by_row_count(
            users, "id", users.count(), self.limits.tile_rows
        ).mapInArrow(rank_head, schema)

    def _scan_tail(self, head_matches: DataFrame) -> DataFrame:
        """Return one packed list per scanned tile for each user whose top-k is not final after the head scan."""
        max_norm = double(self._head_lengths.max())
        cutoff_norm = double(self._head_lengths.min())
        has_large_k = f"wanted > {self._usual}"
        required_norm = f"try_divide(floor - {double(TIE_MARGIN)}, length)"
        bands = f"sequence(if({has_large_k}, {_EXCESS_DUPLICATES_CELL}, 0), {_norm_band(required_norm, cutoff_norm)})"
        pending_users = materialize(
            head_matches.withColumn("length", F.expr(length("vector")))
            .filter(
                f"{has_large_k} OR (length * {max_norm} >= {double(NEGLIGIBLE)} AND {required_norm} <= {cutoff_norm})"
            )
            .selectExpr("id", "vector", "wanted", "floor", f"{bands} AS cells")
        )
        if self.probes is None or self._probed_tail is None:
            return scan_tiles(pending_users, self._tail, self.limits, by_distance=False)
        # A few cells might not hold enough products for a large k, so those users still scan the norm bands.
        cells, assigned_products = self._probed_tail
        probe_users = materialize(
            cells.best_rated(
                pending_users.filter(f"NOT {has_large_k}").drop("cells"), self.probes
            )
        )
        exact_matches = scan_tiles(
            pending_users.filter(has_large_k),
            self._tail,
            self.limits,
            by_distance=False,
        )
        return exact_matches.union(
            scan_tiles(probe_users, assigned_products, self.limits, by_distance=False)
        )

    @cached_property
    def _probed_tail(self) -> tuple[VoronoiCells, DataFrame] | None:
        tail_products = self._tail.filter(f"cell != {_EXCESS_DUPLICATES_CELL}").drop(
            "cell"
        )
        cells = VoronoiCells.fit(tail_products, self.limits)
        return (
            (cells, materialize(cells.place(tail_products)))
            if len(cells.centres)
            else None
        )


def user_candidates(
    user_factors: DataFrame,
    product_factors: DataFrame,
    k: int = RankingConfig.candidates,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Run a single exact ``CandidateSearch.best_rated`` search."""
    return CandidateSearch(product_factors, limits=limits).best_rated(user_factors, k)


def unseen_candidates(
    user_factors: DataFrame,
    product_factors: DataFrame,
    seen: DataFrame,
    k: int = 10,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Run a single exact ``CandidateSearch.best_unseen`` search."""
    return CandidateSearch(product_factors, limits=limits).best_unseen(
        user_factors, seen, k
    )


def _assign_norm_bands(
    products: DataFrame, head_rows: int, max_duplicates: int
) -> DataFrame:
    """Add each product's norm as ``length`` and its ``cell``: the head, a norm band or the excess duplicates."""
    retained = top_k_per_group(
        with_fingerprint(products), VECTOR_KEY, "id", max_duplicates
    )
    retained = materialize(
        retained.selectExpr("id", "vector", f"{length('vector')} AS length")
    )
    head = _top_by_norm(retained.drop("vector"), head_rows)
    cutoff_norm = double(head["length"][-1].as_py())
    last_id = head["id"][-1]
    cell_expr = f"if(length > {cutoff_norm} OR (length = {cutoff_norm} AND id <= {last_id}), {_HEAD_CELL}, {_norm_band('length', cutoff_norm)})"
    excess_duplicates = products.join(
        retained.select("id"), "id", "left_anti"
    ).withColumn("cell", F.lit(_EXCESS_DUPLICATES_CELL))
    banded = retained.withColumn("cell", F.expr(cell_expr)).unionByName(
        excess_duplicates, allowMissingColumns=True
    )
    return banded.sortWithinPartitions("cell")


def _top_by_norm(products: DataFrame, count: int) -> pa.Table:
    """Return the ``count`` largest-norm products. An approximate quantile prefilters them, so the limit merges few rows."""
    fraction = count / products.count()
    (min_norm,) = products.approxQuantile(
        "length", [max(1 - 3 * fraction, 0.0)], min(fraction, 0.01)
    )
    return (
        products.filter(f"length >= {double(min_norm)}")
        .orderBy(F.desc("length"), "id")
        .limit(count)
        .toArrow()
    )


def _norm_band(size: str, max_norm: str) -> str:
    """Return a SQL expression for the band of the norm ``size``: 0 for the largest, the last band for norms near 0."""
    raw_band = f"floor({_BANDS_PER_HALVING} * log2(try_divide({max_norm}, {size})))"
    return f"int(least(coalesce({raw_band}, {_LAST_BAND}), {_LAST_BAND}))"
