"""Look up the interaction history of given users and products to explain their recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import round_for_ordering, named
from shelfrank.functions.vectors import distance
from shelfrank.operators.feedback import (
    filter_to_catalogue,
    compute_decayed_interactions,
)
from shelfrank.operators.joins import join_skewed, semi_join
from shelfrank.operators.ordering import rank_large_groups
from shelfrank.operators.vectors import get_vector_size
from shelfrank.settings import Feedback


def get_interaction_history(
    users: DataFrame,
    cleaned_events: DataFrame,
    catalogue: DataFrame,
    feedback: Feedback = Feedback(),
) -> DataFrame:
    """Return each given user's time-decayed interactions per product, ranked by purchases."""
    pairs = compute_decayed_interactions(
        semi_join(cleaned_events, users, "user_id"), catalogue, feedback
    )
    return rank_large_groups(
        pairs, "user_id", [F.expr(round_for_ordering("purchases")).desc(), "product_id"]
    )


def get_session_products(
    users: DataFrame, cleaned_events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the product, session and category code of the given users' cleaned events that have a session."""
    user_events = semi_join(
        cleaned_events.filter("user_session IS NOT NULL"), users, "user_id"
    )
    return filter_to_catalogue(user_events, catalogue).select(
        "user_id", "product_id", "user_session", "category_code"
    )


def count_events_by_category(
    users: DataFrame, cleaned_events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count the rows of ``get_session_products`` per user and category code."""
    session_products = get_session_products(users, cleaned_events, catalogue)
    return session_products.groupBy("user_id", "category_code").agg(
        *named(events="count(*)")
    )


def get_category_codes(
    products: DataFrame, cleaned_events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the category code of every cleaned event for the given products."""
    return filter_to_catalogue(
        cleaned_events, semi_join(catalogue, products, "product_id")
    ).select("product_id", "category_code")


def explain(
    recommendations: DataFrame,
    matrix: DataFrame,
    vectors: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Annotate each recommendation with the nearest product and the same-category count from the user's history.

    Every history row is joined to all of the user's recommendations, so truncate the lists first. The
    joined rows are aggregated within their partition and are not shuffled.
    """
    product_details = products.select("product_id", "category_id").join(
        vectors.select("product_id", "norm_vector"), "product_id", "left"
    )
    recommended = join_skewed(
        recommendations.select("user_id", "product_id"), product_details, "product_id"
    )
    positive_pairs = semi_join(
        matrix.filter("interaction > 0"), recommendations, "user_id"
    )
    history = join_skewed(positive_pairs, product_details, "product_id").selectExpr(
        "user_id",
        "product_id AS seen_id",
        "category_id AS seen_category",
        "norm_vector AS seen_vector",
    )
    distance_expr = distance(
        "norm_vector", "seen_vector", get_vector_size(vectors, "norm_vector")
    )
    nearest_expr = f"min(struct({round_for_ordering('gap')}, seen_id, gap)) FILTER (WHERE gap IS NOT NULL)"
    explanations = (
        join_skewed(history, recommended.hint("merge"), "user_id")
        .withColumn("gap", F.expr(distance_expr))
        .groupBy("user_id", "product_id")
        .agg(
            *named(
                nearest=nearest_expr,
                same_category="count_if(seen_category = category_id)",
            )
        )
    )
    return recommendations.join(
        explanations, ["user_id", "product_id"], "left"
    ).selectExpr(
        "user_id",
        "product_id",
        "rank",
        "nearest.seen_id AS because_of",
        "nearest.gap AS distance",
        "coalesce(same_category, 0) AS same_category",
    )
