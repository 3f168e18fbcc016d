"""Nearest-neighbour search over products, using the distance between unit vectors.

The catalogue is broadcast if its row count is small enough. Otherwise it is partitioned into Voronoi
cells (Lu et al., 2012): each anchor searches its own cell first, and the distance to the farthest
neighbour found there is used to prune cells during a streaming scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import named
from shelfrank.kernels.arrays import to_matrix
from shelfrank.kernels.geometry import is_cell_within_radius
from shelfrank.kernels.matches import Matches
from shelfrank.kernels.scans import (
    VectorBlock,
    count_bucket_collisions,
    scan_neighbours,
)
from shelfrank.kernels.sweeps import TopKAccumulator
from shelfrank.operators.cells import VoronoiCells
from shelfrank.operators.hashing import HashIndex
from shelfrank.operators.joins import prepare_lookup, join_skewed, semi_join
from shelfrank.operators.ordering import rank_large_groups
from shelfrank.operators.sweeps import scan_top_k
from shelfrank.operators.tiles import (
    MATCH_SCHEMA,
    apply_to_tiles,
    merge_packed_lists,
    scan_tiles,
    unpack_lists,
)
from shelfrank.operators.vectors import VECTOR_KEY, with_fingerprint
from shelfrank.settings import RankingConfig, SearchLimits
from shelfrank.workspace import DerivedTables, materialize, repartition_by_row_count

# Maximum number of hash tables for which candidates are counted by aggregating over every subset of tables.
_MAX_SUBSET_TABLES = 8


class NeighbourSearch:
    """Nearest-neighbour search with a reusable catalogue layout, which may already be cached in ``tables``.

    With an ``index``, only products that share a bucket with the anchor are candidates. Buckets are
    used as a filter and never as a join key, since a single bucket can hold a large part of the
    catalogue. With ``probes``, each anchor searches at most that many cells besides its own, trading
    a little recall for bounded work. Setting ``probes`` forces a cell-based search at any catalogue size.
    """

    def __init__(
        self,
        vectors: DataFrame,
        index: HashIndex | None = None,
        probes: int | None = None,
        limits: SearchLimits = SearchLimits(),
        tables: DerivedTables = DerivedTables(),
    ):
        self.spark = vectors.sparkSession
        self.probes = probes
        self.limits = limits
        self._shared = None
        self._point = ["vector", "buckets"] if index else ["vector"]
        self._size = vectors.count()

        def build_items() -> DataFrame:
            hashed = index.with_buckets(vectors) if index else vectors
            return hashed.selectExpr(
                "product_id AS id", "norm_vector AS vector", *self._point[1:]
            )

        def fit_centres() -> DataFrame:
            points = materialize(_deduplicate_points(build_items(), ["vector"]))
            return self.spark.createDataFrame(
                VoronoiCells.fit(points, limits).to_table()
            )

        def assign_cells() -> DataFrame:
            """Return the products with their ``cell`` and their ``rank`` by id among products with the same vector."""
            ranked = materialize(rank_large_groups(build_items(), "vector", ["id"]))
            return (
                self._cells.place(ranked)
                .repartitionByRange("cell", "id")
                .sortWithinPartitions("cell")
            )

        if not self._size or (probes is None and self._size <= limits.broadcast_rows):
            self._items = build_items()
            self._shared = self.spark.sparkContext.broadcast(self._items.toArrow())
        else:
            layout_key = f"{limits.cell_rows}-{limits.coarse_cells}-{limits.max_cells}"
            self._cells = VoronoiCells.from_table(
                tables.get(self.spark, f"centres-{layout_key}", fit_centres)
            )
            self._items = tables.get(
                self.spark,
                f"placed-{layout_key}-{index.name if index else 'all'}",
                assign_cells,
            )

    def nearest_others(self, anchors: DataFrame | None, k: int) -> DataFrame:
        """Return the ``k`` nearest other products for each ``anchor_id``, or for every product if ``anchors`` is None."""
        queries = self._items
        if anchors is not None:
            queries = semi_join(queries, anchors.selectExpr("anchor_id AS id"), "id")
        matches = (
            self._search_cells(queries, k)
            if self._shared is None
            else self._search_broadcast(queries, k)
        )
        return matches.selectExpr(
            "id AS anchor_id", "product_id", "abs(score) AS distance", "rank"
        )

    def _search_broadcast(self, queries: DataFrame, k: int) -> DataFrame:
        broadcast_items = self._shared

        def rank_neighbours(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            products = VectorBlock.of(broadcast_items.value)
            for batch in batches:
                anchors = VectorBlock.of(batch)
                yield scan_neighbours(anchors, products, k).rows(anchors.ids)

        return repartition_by_row_count(
            queries, "id", self._size, self.limits.tile_rows
        ).mapInArrow(rank_neighbours, MATCH_SCHEMA)

    def _search_cells(self, queries: DataFrame, k: int) -> DataFrame:
        # Search once per distinct anchor vector, fetching k + 1 matches since each anchor also matches itself.
        # At most k + 1 identical items can appear in a result, so duplicates add no work on either side.
        num_matches = k + 1
        point_columns = self._point
        limits = self.limits
        unique_queries = materialize(
            _deduplicate_points(queries, [*point_columns, "cell"]).withColumn(
                "wanted", F.expr(f"{num_matches}L")
            )
        )
        candidates = self._items.filter(f"rank <= {num_matches}").drop("rank")

        local_queries = unique_queries.selectExpr(
            "id",
            *point_columns,
            "wanted",
            "double('-inf') AS floor",
            "array(cell) AS cells",
        )
        local_matches = scan_tiles(local_queries, candidates, limits, by_distance=True)
        matches = (
            self._sweep(unique_queries, local_matches, candidates)
            if self.probes is None
            else self._probe(unique_queries, local_matches, candidates)
        )
        matches = matches.selectExpr("id AS searcher", "matches")

        representatives = with_fingerprint(
            unique_queries.filter("copies > 1").selectExpr(
                "id AS stand_in", "vector", "cell"
            )
        )
        anchors = join_skewed(
            with_fingerprint(queries), representatives, [*VECTOR_KEY, "cell"], "left"
        )
        anchors = anchors.selectExpr("id", "coalesce(stand_in, id) AS searcher")
        return unpack_lists(
            join_skewed(anchors, matches.hint("merge"), "searcher"), others=k
        )

    def _sweep(
        self, queries: DataFrame, local_matches: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Run an exact search. ``local_matches`` only supplies score thresholds; each query's own cell is rescanned."""
        centres = self._cells.centres

        def create_accumulator(batch: pa.RecordBatch, _first: bool) -> TopKAccumulator:
            block = VectorBlock.of(batch)
            query_centres = centres[batch["home"].to_numpy()]

            def should_scan_cell(
                cell: int, _items: VectorBlock, thresholds: np.ndarray
            ) -> np.ndarray:
                return is_cell_within_radius(
                    block.vectors, query_centres, -thresholds, centres[cell]
                )

            num_matches = batch["wanted"].to_numpy()
            thresholds = batch["floor"].to_numpy()
            return TopKAccumulator(
                block,
                num_matches,
                thresholds,
                Matches.joined([]),
                should_scan_cell,
                by_distance=True,
            )

        bounded_queries = _with_score_thresholds(queries, local_matches).selectExpr(
            "id", *self._point, "wanted", "floor", "cell AS home"
        )
        return scan_top_k(
            materialize(bounded_queries),
            candidates,
            lambda: create_accumulator,
            self.limits,
            packed=True,
        )

    def _probe(
        self, queries: DataFrame, local_matches: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Merge the matches from each query's own cell with those from the nearest cells within its search radius."""
        local_matches = materialize(local_matches)
        with_probe_cells = self._cells.around(
            _with_score_thresholds(queries, local_matches).withColumn(
                "radius", F.expr("-floor")
            ),
            self.probes,
        )
        probe_queries = materialize(
            with_probe_cells.select("id", *self._point, "wanted", "floor", "cells")
        )
        return merge_packed_lists(
            local_matches.union(
                scan_tiles(probe_queries, candidates, self.limits, by_distance=True)
            )
        )


def nearest_others(
    anchors: DataFrame | None,
    vectors: DataFrame,
    k: int,
    index: HashIndex | None = None,
    probes: int | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Run one ``NeighbourSearch`` and return (anchor_id, product_id, distance, rank). Without ``anchors``, query all products."""
    return NeighbourSearch(vectors, index, probes, limits).nearest_others(anchors, k)


def find_nearest_products(
    anchors: DataFrame,
    vectors: DataFrame,
    k: int = RankingConfig.neighbours,
    index: HashIndex | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return up to ``k`` rows per known anchor: the anchor itself, followed by its nearest neighbours."""
    known_anchors = semi_join(
        vectors.selectExpr("product_id AS anchor_id"), anchors, "anchor_id"
    )
    self_matches = known_anchors.selectExpr(
        "anchor_id", "anchor_id AS product_id", "0D AS distance", "1 AS rank"
    )
    neighbours = nearest_others(anchors, vectors, k - 1, index, limits=limits)
    return self_matches.union(neighbours.withColumn("rank", F.expr("rank + 1")))


def compute_index_recall(
    anchors: DataFrame,
    vectors: DataFrame,
    index: HashIndex,
    k: int = RankingConfig.neighbours,
) -> DataFrame:
    """Compute the index's candidate count and its recall of the true neighbours for each anchor.

    The hashed search ranks a subset of the products in the same order, so it always finds a true
    neighbour that shares a bucket with the anchor. Only the exact search therefore needs to run.
    """
    buckets = materialize(index.with_buckets(vectors).select("product_id", "buckets"))
    known_anchors = semi_join(
        buckets.toDF("anchor_id", "anchor_buckets"), anchors, "anchor_id"
    )
    lookup = prepare_lookup(buckets)
    hits = (
        join_skewed(nearest_others(anchors, vectors, k - 1), lookup, "product_id")
        .join(lookup.toDF("anchor_id", "anchor_buckets"), "anchor_id")
        .groupBy("anchor_id")
        .agg(
            *named(
                listed="count(*)",
                hit="count_if(array_max(zip_with(buckets, anchor_buckets, (a, b) -> a = b)))",
            )
        )
    )
    candidate_counts = join_skewed(
        known_anchors,
        _count_bucket_candidates(known_anchors, buckets, len(index.directions)),
        "anchor_buckets",
        "left",
    )
    return candidate_counts.join(hits, "anchor_id", "left").selectExpr(
        "anchor_id",
        "coalesce(mates - 1, 0) AS candidates",
        "coalesce(listed, 0) AS true_neighbours",
        "coalesce(hit, 0) AS found",
        "hit / listed AS recall",
    )


def _count_bucket_candidates(
    anchors: DataFrame, products: DataFrame, tables: int
) -> DataFrame:
    """Count the products that share at least one bucket with each distinct ``anchor_buckets`` value.

    By inclusion-exclusion, this is a signed sum, over subsets of the hash tables, of the number of
    products that match on the whole subset. Those are plain grouped counts, so candidates are never enumerated.
    """
    if tables > _MAX_SUBSET_TABLES:
        return _count_bucket_candidates_tiled(anchors, products)
    subsets_expr = (
        f"explode(slice(sequence(0, {2**tables - 1}), 2, {2**tables})) AS subset"
    )

    def explode_subsets(signatures: DataFrame, column: str) -> DataFrame:
        masked_buckets = ", ".join(
            f"if(bit_get(subset, {table}) = 1, {column}[{table}], 0)"
            for table in range(tables)
        )
        return signatures.selectExpr("*", subsets_expr).withColumn(
            "agreed", F.expr(f"array({masked_buckets})")
        )

    key = ["subset", "agreed"]
    subset_counts = (
        explode_subsets(products.groupBy("buckets").count(), "buckets")
        .groupBy(key)
        .agg(*named(products="sum(count)"))
    )
    anchor_subsets = explode_subsets(
        anchors.select("anchor_buckets").distinct(), "anchor_buckets"
    )
    terms = join_skewed(anchor_subsets, subset_counts.hint("merge"), key)
    return terms.groupBy("anchor_buckets").agg(
        *named(mates="sum(if(bit_count(subset) % 2 = 1, products, -products))")
    )


def _count_bucket_candidates_tiled(
    anchors: DataFrame, products: DataFrame
) -> DataFrame:
    """Count candidates by comparing anchor and product blocks. Used when there are too many table subsets to enumerate."""

    def count_tile_collisions(queries: pa.Table, items: pa.Table) -> pa.Table:
        query_buckets, item_buckets = (
            to_matrix(table["buckets"], dtype=np.int64) for table in (queries, items)
        )
        return pa.table(
            {
                "anchor_buckets": queries["buckets"],
                "mates": count_bucket_collisions(query_buckets, item_buckets),
            }
        )

    anchor_signatures = anchors.selectExpr(
        "xxhash64(anchor_buckets) AS id",
        "anchor_buckets AS buckets",
        "array(0) AS cells",
    )
    product_signatures = products.selectExpr("product_id AS id", "buckets", "0 AS cell")
    schema = "anchor_buckets array<bigint>, mates bigint"
    counts = apply_to_tiles(
        materialize(anchor_signatures.distinct()),
        product_signatures,
        count_tile_collisions,
        schema,
        SearchLimits(),
    )
    return counts.groupBy("anchor_buckets").agg(*named(mates="sum(mates)"))


def _with_score_thresholds(queries: DataFrame, matches: DataFrame) -> DataFrame:
    thresholds = matches.groupBy("id").agg(*named(floor="max(floor)"))
    return queries.join(thresholds, "id", "left").fillna({"floor": float("-inf")})


def _deduplicate_points(points: DataFrame, columns: list[str]) -> DataFrame:
    return points.groupBy(columns).agg(*named(id="min(id)", copies="count(*)"))
