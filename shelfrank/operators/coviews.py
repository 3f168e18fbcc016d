"""Model-free product similarity based on co-views within a visit (a user session).

Enumerating all product pairs is only feasible for short visits; a crawler's visit may cover the whole
catalogue. Long visits are still counted exactly, but their pairs are never enumerated. Products that
occur in exactly the same long visits form a *cohort*, identified by its smallest product id, and only
the smallest ids of a cohort can win a tie. Visits shared by cohorts are counted in tiles of bounded size.
A tile returns each cohort's top partners, plus the counts for the candidate pairs from short visits.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import named
from shelfrank.kernels.overlaps import count_shared_visits
from shelfrank.operators.joins import join_skewed
from shelfrank.operators.ordering import top_k_per_group
from shelfrank.workspace import materialize, repartition_by_row_count

VISIT_KEY = ["user_id", "user_session"]

_COHORT_PAIR_KEY = ["anchor", "partner"]
_TILE_ROWS_PER_COHORT = 1000


def top_coviewed_products(
    events: DataFrame,
    k: int = 10,
    max_short_visit_size: int = 64,
    cohorts_per_tile: int = 1024,
) -> DataFrame:
    """Return, for each product, the ``k`` others that share the most visits with it. Counts are exact.

    ``max_short_visit_size`` and ``cohorts_per_tile`` only partition the work; they never change the result.
    """
    views = materialize(
        events.filter("event_type = 'view'")
        .select(*VISIT_KEY, "product_id")
        .dropna()
        .distinct()
    )
    long_visits = (
        views.groupBy(VISIT_KEY).count().filter(f"count > {max_short_visit_size}")
    )
    long_visits = materialize(
        long_visits.withColumn("visit", F.monotonically_increasing_id())
    )
    long_visit_views = join_skewed(views, long_visits, VISIT_KEY).select(
        "visit", "product_id"
    )
    cohorts = materialize(_assign_cohorts(long_visit_views))
    anchor_cohorts = cohorts.toDF("anchor_id", "anchor")
    partner_cohorts = cohorts.toDF("product_id", "partner")

    short_pairs = _pairs_in_short_visits(
        join_skewed(views, long_visits, VISIT_KEY, "left_anti")
    )
    short_pairs = join_skewed(short_pairs, anchor_cohorts, "anchor_id", "left")
    short_pairs = materialize(
        join_skewed(short_pairs, partner_cohorts, "product_id", "left")
    )
    visit_cohorts = join_skewed(
        long_visit_views, cohorts.filter("product_id = cohort"), "product_id"
    ).select("visit", "cohort")
    overlaps = materialize(
        _count_in_tiles(
            materialize(visit_cohorts),
            short_pairs.select(_COHORT_PAIR_KEY).dropna(),
            k + 1,
            cohorts_per_tile,
        )
    )

    # Keep k + 1 rows at each step, since one of them may be the anchor itself.
    smallest_ids = top_k_per_group(
        partner_cohorts, ["partner"], "product_id", k + 1
    ).drop("rank")
    top_partners = top_k_per_group(
        join_skewed(overlaps, smallest_ids, "partner"),
        ["anchor"],
        "shared DESC, product_id",
        k + 1,
    )
    long_pairs = join_skewed(anchor_cohorts, top_partners, "anchor").select(
        "anchor_id", "product_id", "shared"
    )
    with_overlaps = join_skewed(
        short_pairs.dropna(), overlaps, _COHORT_PAIR_KEY, "left"
    )
    candidates = (
        short_pairs.filter("anchor IS NULL OR partner IS NULL")
        .select("anchor_id", "product_id", "visits")
        .union(
            with_overlaps.selectExpr(
                "anchor_id", "product_id", "visits + coalesce(shared, 0)"
            )
        )
        .union(long_pairs.filter("anchor_id != product_id"))
    )
    # Each pair appears at most twice, so the top 2k rows contain the top k distinct pairs.
    order = "visits DESC, product_id"
    top_pairs = top_k_per_group(candidates, ["anchor_id"], order, 2 * k).groupBy(
        "anchor_id", "product_id"
    )
    return top_k_per_group(
        top_pairs.agg(*named(visits="max(visits)")), ["anchor_id"], order, k
    )


def _pairs_in_short_visits(views: DataFrame) -> DataFrame:
    """Count the ``visits`` shared by each product pair. Visits are short, so the fan-out is bounded."""
    baskets = (
        views.groupBy(VISIT_KEY)
        .agg(*named(products="collect_list(product_id)"))
        .filter("size(products) > 1")
    )
    anchors = baskets.selectExpr("explode(products) AS anchor_id", "products")
    pairs = anchors.selectExpr("anchor_id", "explode(products) AS product_id").filter(
        "anchor_id != product_id"
    )
    return pairs.groupBy("anchor_id", "product_id").agg(*named(visits="count(*)"))


def _assign_cohorts(long_visit_views: DataFrame) -> DataFrame:
    """Return (product_id, cohort). Visit sets are compared by 128-bit fingerprint to avoid collecting them."""
    hash_exprs = {
        half: f"bit_xor(xxhash64(visit, '{half}'))" for half in ("high", "low")
    }
    fingerprints = long_visit_views.groupBy("product_id").agg(*named(**hash_exprs))
    cohort_ids = fingerprints.groupBy(*hash_exprs).agg(*named(cohort="min(product_id)"))
    return join_skewed(fingerprints, cohort_ids, list(hash_exprs)).select(
        "product_id", "cohort"
    )


def _count_in_tiles(
    visit_cohorts: DataFrame, requested_pairs: DataFrame, k: int, cohorts_per_tile: int
) -> DataFrame:
    """Return (anchor, partner, shared) for each cohort's top ``k`` partners and for ``requested_pairs``.

    Anchors are hash-partitioned into strips. A strip receives one copy of the cohorts of each visit
    that its anchors occur in, and is split by partner into as many tiles as its row count requires.
    """
    num_strips = max(
        1,
        math.ceil(visit_cohorts.select("cohort").distinct().count() / cohorts_per_tile),
    )
    strip_expr = f"pmod(xxhash64(anchor), {num_strips}) AS strip"
    anchors = visit_cohorts.toDF("visit", "anchor").selectExpr("*", strip_expr)
    requested_pairs = requested_pairs.distinct().selectExpr("*", strip_expr)
    strip_visits = anchors.select("strip", "visit").distinct()
    partners = join_skewed(
        visit_cohorts.toDF("visit", "partner"), strip_visits, "visit"
    )
    partners = partners.unionByName(requested_pairs, allowMissingColumns=True)

    row_counts = join_skewed(
        strip_visits, visit_cohorts.groupBy("visit").count(), "visit"
    ).select("strip", "count")
    parts_expr = f"ceil(sum(count) / {cohorts_per_tile * _TILE_ROWS_PER_COHORT})"
    splits = materialize(
        row_counts.union(requested_pairs.groupBy("strip").count())
        .groupBy("strip")
        .agg(*named(parts=parts_expr))
    )
    rows = join_skewed(partners, splits, "strip").withColumn(
        "part", F.expr("pmod(xxhash64(partner, 'part'), parts)")
    )
    replicated_anchors = join_skewed(anchors, splits, "strip").withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    rows = rows.unionByName(replicated_anchors, allowMissingColumns=True)
    rows = rows.selectExpr(
        f"part * {num_strips} + strip AS tile", "visit", *_COHORT_PAIR_KEY
    )

    def count_tile(tile: pa.Table) -> pa.Table:
        return count_shared_visits(tile, k)

    tiles = repartition_by_row_count(
        rows, "tile", splits.agg(F.sum("parts")).first()[0] or 0, per_task=1
    ).groupBy("tile")
    return tiles.applyInArrow(
        count_tile, "anchor bigint, partner bigint, shared bigint"
    )
