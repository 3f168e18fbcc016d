"""Popularity rankings that need no model: best sellers, most visited products and cold-start recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import round_for_ordering, named
from shelfrank.functions.sketches import distinct_sketch
from shelfrank.operators.feedback import filter_to_catalogue
from shelfrank.operators.joins import few_listed, join_skipping_null_keys, join_skewed
from shelfrank.operators.ordering import rank_small_groups, top_k_overall
from shelfrank.workspace import run_concurrently, materialize

# A visit is a distinct (user, session) pair. Pairs with a null in either column are not counted.
_VISIT_COUNT_EXPR = "count(DISTINCT user_id, user_session)"


def get_top_purchased_products(products: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` products with the most purchases."""
    return top_k_overall(products, [F.desc("purchases"), "product_id"], k)


def get_top_interactions(matrix: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` user-product pairs with the highest values in an interaction matrix."""
    return top_k_overall(
        matrix,
        [F.expr(round_for_ordering("interaction")).desc(), "user_id", "product_id"],
        k,
    )


def get_popular_products(
    cleaned_events: DataFrame, catalogue: DataFrame, k: int = 50
) -> DataFrame:
    """Return the ``k`` catalogue products with the most visits.

    A product's event count is an upper bound on its visits. Distinct visits are therefore counted only for
    the top ``k`` products by event count, and for those whose event count reaches the lowest visit count among them.
    """

    def count_visits(products: DataFrame) -> DataFrame:
        product_events = few_listed(cleaned_events, products, "product_id")
        return product_events.groupBy("product_id").agg(
            *named(unique_combinations=_VISIT_COUNT_EXPR)
        )

    event_counts = materialize(
        filter_to_catalogue(cleaned_events.groupBy("product_id").count(), catalogue)
    )
    initial_top_k = materialize(
        count_visits(event_counts.orderBy(F.desc("count"), "product_id").limit(k))
    )
    (min_visits,) = initial_top_k.agg(F.min("unique_combinations")).first()
    other_candidates = event_counts.filter(F.col("count") >= F.lit(min_visits)).join(
        initial_top_k, "product_id", "left_anti"
    )
    return top_k_overall(
        initial_top_k.union(count_visits(other_candidates)),
        [F.desc("unique_combinations"), "product_id"],
        k,
    )


def estimate_popular_products(
    cleaned_events: DataFrame, catalogue: DataFrame, k: int = 50
) -> DataFrame:
    """Approximate ``get_popular_products``. Each task shuffles one HLL sketch per product instead of every visit."""
    estimate_expr = f"hll_sketch_estimate({distinct_sketch('user_id', 'user_session')})"
    visit_counts = cleaned_events.groupBy("product_id").agg(
        *named(estimate=estimate_expr)
    )
    return top_k_overall(
        filter_to_catalogue(visit_counts, catalogue),
        [F.desc("estimate"), "product_id"],
        k,
    )


def get_popular_by_category(
    cleaned_events: DataFrame, catalogue: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most visited products per category logged on the events. Ties share a rank and are all kept."""
    visit_counts = cleaned_events.groupBy("category_id", "product_id").agg(
        *named(unique_combinations=_VISIT_COUNT_EXPR)
    )
    rank_expr = "rank() OVER (PARTITION BY category_id ORDER BY unique_combinations DESC) AS rank"
    return (
        filter_to_catalogue(visit_counts, catalogue)
        .selectExpr(*visit_counts.columns, rank_expr)
        .filter(f"rank <= {k}")
    )


def recommend_cold_start(
    requests: DataFrame,
    known_users: DataFrame,
    cleaned_events: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Recommend popular products for requests from anonymous users and users not in ``known_users``.

    A request gets the popular products in its anchor's category if there are any besides the anchor
    itself, and falls back to the overall ranking otherwise.
    """
    by_category, overall = run_concurrently(
        cleaned_events.sparkSession,
        lambda: materialize(
            get_popular_by_category(cleaned_events, catalogue)
            .filter("category_id IS NOT NULL")
            .drop("rank")
        ),
        lambda: materialize(
            get_popular_products(cleaned_events, catalogue).drop("rank")
        ),
    )
    product_id_bounds = by_category.groupBy("category_id").agg(
        *named(lowest="min(product_id)", highest="max(product_id)")
    )
    eligible_anchors = (
        join_skewed(catalogue, product_id_bounds, "category_id")
        .filter("lowest != product_id OR highest != product_id")
        .selectExpr("product_id AS anchor_id", "category_id")
    )

    unique_requests = requests.select("request_id", "user_id", "anchor_id").distinct()
    cold_start_requests = materialize(
        join_skipping_null_keys(
            unique_requests, known_users.select("user_id"), "user_id", "left_anti"
        )
    )
    routed_requests = join_skipping_null_keys(
        cold_start_requests, eligible_anchors, "anchor_id", "left"
    )
    # The overall ranking gets a null category_id, so the null-safe join matches it to requests without a category.
    popular_products = by_category.unionByName(overall, allowMissingColumns=True)
    candidates = join_skewed(
        routed_requests, popular_products, "category_id", nulls_match=True
    ).filter("NOT product_id <=> anchor_id")
    source_expr = "if(category_id IS NULL, 'overall', 'category') AS source"
    recommendations = candidates.selectExpr(
        "request_id", "product_id", source_expr, "unique_combinations"
    )
    return rank_small_groups(
        recommendations, ["request_id"], "unique_combinations DESC, product_id"
    )
