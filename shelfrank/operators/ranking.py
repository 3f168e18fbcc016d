"""Batch scoring and ranking of retrieved candidates into recommendation lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import scores
from shelfrank.functions.columns import round_for_ordering, double, named
from shelfrank.operators.joins import prepare_lookup, fits_broadcast, join_skewed
from shelfrank.operators.ordering import rank_small_groups
from shelfrank.settings import RankingConfig, ScoreWeights
from shelfrank.sources import schemas
from shelfrank.workspace import materialize, repartition_by_row_count

SIGNAL_COLUMNS = ("purchase_per_view", "relative_price")

# Number of list entries a task can sort without spilling.
_ENTRIES_PER_TASK = 1_000_000


def score_sort_order(score: str) -> str:
    """Return the sort expression used for all lists: score descending, nulls last, ties broken by lowest product id."""
    return f"{round_for_ordering(score)} DESC NULLS LAST, product_id"


def rank_by_score(
    rows: DataFrame, key: Sequence[str], score: str = "recommendation_score"
) -> DataFrame:
    """Add a ``rank`` per key, ordered by descending score."""
    return rank_small_groups(rows, key, score_sort_order(score))


def repartition_by_user(lists: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition by user, sizing partitions from ``estimated_rows``, so later per-user steps need no shuffle."""
    return repartition_by_row_count(lists, "user_id", estimated_rows, _ENTRIES_PER_TASK)


def with_user_signals(
    candidates: DataFrame,
    products: DataFrame,
    users: DataFrame,
    estimated_rows: int = 0,
) -> DataFrame:
    """Add the product's conversion rate and relative price, and the user's average relative purchase price (``habit``).

    Candidates not in ``products`` are dropped. Users without purchases default to 0, the median
    price of each category. The result is partitioned by ``repartition_by_user``.
    """
    price_preferences = users.filter("avg_relative_price_purchased IS NOT NULL").select(
        "user_id", "avg_relative_price_purchased"
    )
    signals = products.select("product_id", *SIGNAL_COLUMNS)
    if fits_broadcast(signals):
        # Join after repartitioning, since the signal columns would double the shuffle size.
        with_signals = join_skewed(
            repartition_by_user(candidates, estimated_rows),
            F.broadcast(signals),
            "product_id",
        )
    else:
        with_signals = repartition_by_user(
            join_skewed(candidates, signals.hint("merge"), "product_id"), estimated_rows
        )
    with_preferences = with_signals.join(price_preferences, "user_id", "left")
    preference_expr = "coalesce(avg_relative_price_purchased, 0D) AS habit"
    return with_preferences.selectExpr(
        "user_id", "product_id", "rating", *SIGNAL_COLUMNS, preference_expr
    )


def score_for_users(
    signals: DataFrame, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Compute ``recommendation_score`` from the output of ``with_user_signals``."""
    return signals.withColumn(
        "recommendation_score", F.expr(scores.user_score(weights))
    ).drop("habit")


def exclude_seen(rows: DataFrame, interactions: DataFrame) -> DataFrame:
    """Remove products the user has already interacted with. Removed entries are not replaced."""
    join_keys = ["user_id", "product_id"]
    return rows.join(interactions.select(join_keys), join_keys, "left_anti")


def anti_join_pairs(lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """Variant of ``exclude_seen`` for bounded-length lists that preserves their ``repartition_by_user`` partitioning."""
    # Spark would push an anti join below the repartition and then need a second shuffle.
    joined = lists.join(
        _chunk_products_by_user(pairs),
        F.expr("user_id = owner AND array_contains(run, product_id)"),
        "left",
    )
    return joined.filter("owner IS NULL").select(lists.columns)


def needed_entries(lists: DataFrame, users: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter lists partitioned by user, keeping all entries for ``users`` and only the given ``pairs`` for other users."""
    full_list_users = users.select("user_id").distinct()
    remaining_pairs = (
        pairs.select("user_id", "product_id")
        .distinct()
        .join(full_list_users, "user_id", "left_anti")
    )
    chunks = (
        _chunk_products_by_user(materialize(remaining_pairs))
        .unionByName(full_list_users.toDF("owner"), allowMissingColumns=True)
        .hint("merge")
    )
    join_condition = F.expr(
        "user_id = owner AND (run IS NULL OR array_contains(run, product_id))"
    )
    return lists.join(chunks, join_condition).select(lists.columns)


def _chunk_products_by_user(pairs: DataFrame) -> DataFrame:
    """Collect materialized pairs into product arrays for a join on user alone. No array exceeds one input partition."""
    grouped = pairs.groupBy(F.col("user_id").alias("owner"), F.spark_partition_id())
    return grouped.agg(*named(run="collect_list(product_id)")).select("owner", "run")


def score_similar(
    neighbours: DataFrame,
    products: DataFrame,
    settings: RankingConfig = RankingConfig(),
) -> DataFrame:
    """Score each anchor's neighbours by similarity, conversion rate and price fit.

    The anchor is excluded by id, so other products with an identical vector are kept.
    """
    signals = prepare_lookup(products.select("product_id", *SIGNAL_COLUMNS))
    anchor_prices = signals.selectExpr(
        "product_id AS anchor_id", "relative_price AS anchor_price"
    )
    with_signals = join_skewed(
        neighbours.filter("product_id != anchor_id"), signals, "product_id"
    )
    score_expr = f"{scores.similar_score(settings.similar_weights, settings.follow_anchor_price)} AS recommendation_score"
    return with_signals.join(anchor_prices, "anchor_id").selectExpr(
        "anchor_id", "product_id", "distance", *SIGNAL_COLUMNS, score_expr
    )


def deduplicate_by_group(
    lists: DataFrame, key: Sequence[str], groups: DataFrame
) -> DataFrame:
    """Keep only the top-ranked product per ``group_id`` in each list, and renumber the ranks consecutively."""
    with_groups = join_skewed(
        lists, groups.select("product_id", "group_id"), "product_id", "left"
    )
    best_rank_expr = f"min(rank) OVER (PARTITION BY {', '.join(key)}, coalesce(group_id, product_id))"
    deduplicated = with_groups.withColumn("best", F.expr(best_rank_expr)).filter(
        "rank = best"
    )
    return rank_small_groups(deduplicated, key, "best").select(lists.columns)


def blend(
    pairs: DataFrame,
    similar_lists: DataFrame,
    user_lists: DataFrame,
    settings: RankingConfig = RankingConfig(),
) -> DataFrame:
    """Blend the similarity and user scores of the anchor's similar products for each (user_id, anchor_id).

    A missing user score is imputed as ``missing_user_factor`` times the lowest user score in that
    pair's list. If the two lists do not overlap it defaults to 0, which preserves the anchor's ranking.
    """
    user_scores = user_lists.selectExpr(
        "user_id", "product_id", "recommendation_score AS personal"
    )
    candidates = join_skewed(pairs, similar_lists.drop("rank"), "anchor_id")
    min_score_expr = "min(personal) OVER (PARTITION BY user_id, anchor_id)"
    user_score_expr = f"coalesce(personal, {double(settings.missing_user_factor)} * {min_score_expr}, 0D)"
    scored = join_skewed(
        candidates, user_scores, ["user_id", "product_id"], "left"
    ).selectExpr(*candidates.columns, f"{user_score_expr} AS recommendation_score_user")
    user_weight = double(settings.user_share)
    blended_expr = f"(1 - {user_weight}) * recommendation_score + {user_weight} * recommendation_score_user"
    return scored.withColumn("paired_score", F.expr(blended_expr))


def assign_lists_to_requests(
    requests: DataFrame,
    user_lists: DataFrame,
    similar_lists: DataFrame,
    context_lists: DataFrame,
) -> DataFrame:
    """Join each distinct request to a ranked list, depending on whether it has a user id, an anchor id or both."""
    unique_requests = requests.select("request_id", "user_id", "anchor_id").distinct()
    results_by_kind = [
        (
            "user",
            join_skewed(
                unique_requests.filter("anchor_id IS NULL"), user_lists, "user_id"
            ),
            "recommendation_score",
        ),
        (
            "similar",
            join_skewed(
                unique_requests.filter("user_id IS NULL"), similar_lists, "anchor_id"
            ),
            "recommendation_score",
        ),
        (
            "context",
            join_skewed(unique_requests, context_lists, ["user_id", "anchor_id"]),
            "paired_score",
        ),
    ]
    responses = (
        rows.selectExpr("*", f"'{kind}' AS kind", f"{score} AS score")
        for kind, rows, score in results_by_kind
    )
    all_responses = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), responses
    )
    return all_responses.select(schemas.DETAILED_RESPONSES.names)
