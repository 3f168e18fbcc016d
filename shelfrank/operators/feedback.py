"""Implicit feedback: one time-decayed interaction strength per user and product.

A ``catalogue`` here is any materialized product table with ``product_id`` and ``last_date``. It determines
which events are included, and its latest date is the reference time for the decay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import funnel
from shelfrank.functions.columns import named_exprs, double, named
from shelfrank.functions.times import days_between, decay, utc_day, utc_midnight
from shelfrank.operators.joins import join_skewed, semi_join_high_overlap
from shelfrank.settings import Feedback

PAIR_KEY = ("user_id", "product_id")


def filter_to_catalogue(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the rows whose product is in the catalogue."""
    return join_skewed(
        rows, catalogue.selectExpr("product_id"), "product_id", "left_semi"
    )


def get_latest_event_time(catalogue: DataFrame) -> Column:
    """Return the time of the latest cleaned event across all catalogue products, as a scalar subquery."""
    return catalogue.agg(F.max("last_date")).scalar()


def with_recency(
    events: DataFrame, as_of: Column, feedback: Feedback = Feedback()
) -> DataFrame:
    """Add ``recency``, the event's age in days at ``as_of``, and its decayed weight ``recency_coef``."""
    age = days_between("event_time", "now")
    recency_exprs = named_exprs(
        recency=age, recency_coef=decay(age, feedback.half_life_days)
    )
    return events.withColumn("now", as_of).withColumns(recency_exprs).drop("now")


def compute_decayed_interactions(
    cleaned_events: DataFrame, catalogue: DataFrame, feedback: Feedback = Feedback()
) -> DataFrame:
    """Sum the time-decayed views, carts and purchases for each user and catalogue product."""
    catalogue_events = semi_join_high_overlap(
        cleaned_events.filter("user_id IS NOT NULL"), catalogue, "product_id"
    )
    weighted_events = with_recency(
        catalogue_events, get_latest_event_time(catalogue), feedback
    )
    return weighted_events.groupBy(*PAIR_KEY).agg(
        *named(**funnel_sum_exprs("recency_coef"))
    )


def with_interaction_strength(
    pairs: DataFrame, feedback: Feedback = Feedback()
) -> DataFrame:
    """Add ``interaction``: the weighted sum of views, carts and purchases, log-scaled and capped."""
    return pairs.withColumn(
        "interaction", F.expr(_strength_expr(feedback, *funnel.FUNNEL_STEPS))
    )


def interaction_matrix(
    cleaned_events: DataFrame, catalogue: DataFrame, feedback: Feedback = Feedback()
) -> DataFrame:
    """Build the model's input matrix. Pairs with only non-funnel event types are kept with strength 0."""
    return with_interaction_strength(
        compute_decayed_interactions(cleaned_events, catalogue, feedback), feedback
    )


def compute_strength_variants(
    cleaned_events: DataFrame, catalogue: DataFrame, variants: Sequence[Feedback]
) -> DataFrame:
    """Compute the pairs of ``interaction_matrix`` with an array of ``strengths``, one per variant, in a single pass."""
    strengths = (
        _strength_expr(
            variant, **funnel_sum_exprs(decay("recency", variant.half_life_days))
        )
        for variant in variants
    )
    user_events = with_recency(
        cleaned_events.filter("user_id IS NOT NULL"), get_latest_event_time(catalogue)
    )
    return filter_to_catalogue(
        user_events.groupBy(*PAIR_KEY).agg(
            *named(strengths=f"array({', '.join(strengths)})")
        ),
        catalogue,
    )


def compute_daily_pair_sums(
    signed_events: DataFrame, feedback: Feedback = Feedback()
) -> DataFrame:
    """Sum events weighted by ``sign`` per pair and day, decaying each sum to its latest event time, ``aged_to``.

    Each sum has its own reference time, so no global one is needed. Sums can be stored, merged with
    later ones and decayed on read, so an incremental update touches only the pairs with new events.
    """
    midnight = utc_midnight("day")
    decay_to_midnight = decay(
        days_between("event_time", midnight), feedback.half_life_days
    )
    decay_to_last_event = f"coalesce({decay(days_between(midnight, 'max(event_time)'), feedback.half_life_days)}, 0D)"
    sum_exprs = {
        step: f"{total} * {decay_to_last_event}"
        for step, total in funnel_sum_exprs(f"sign * {decay_to_midnight}").items()
    }
    by_day = signed_events.withColumn("day", F.expr(utc_day("event_time"))).groupBy(
        *PAIR_KEY, "day"
    )
    return by_day.agg(*named(**sum_exprs, aged_to="max(event_time)")).drop("day")


def merge_pair_sums(pair_sums: DataFrame, feedback: Feedback = Feedback()) -> DataFrame:
    """Merge each pair's sums after decaying them to the pair's latest ``aged_to``."""
    aligned_sums = _decay_sums(
        pair_sums,
        F.expr("max(aged_to) OVER (PARTITION BY user_id, product_id)"),
        feedback,
    )
    sum_exprs = {step: f"greatest(sum({step}), 0D)" for step in funnel.FUNNEL_STEPS}
    return aligned_sums.groupBy(*PAIR_KEY).agg(
        *named(**sum_exprs, aged_to="max(aged_to)")
    )


def build_matrix_as_of(
    pair_sums: DataFrame, as_of: Column, feedback: Feedback = Feedback()
) -> DataFrame:
    """Build the interaction matrix at ``as_of`` from one row of sums per pair."""
    return with_interaction_strength(
        _decay_sums(pair_sums, as_of, feedback).drop("aged_to"), feedback
    )


def _strength_expr(feedback: Feedback, views: str, carts: str, purchases: str) -> str:
    weighted_sum = (
        f"{double(feedback.view_weight)} * {views} + {double(feedback.cart_weight)} * {carts}"
        f" + {double(feedback.purchase_weight)} * {purchases}"
    )
    return f"least(log10(1 + {weighted_sum}), {double(feedback.cap)})"


def _decay_sums(pair_sums: DataFrame, as_of: Column, feedback: Feedback) -> DataFrame:
    decay_factor = f"coalesce({decay(days_between('aged_to', 'now'), feedback.half_life_days)}, 0D)"
    decayed_exprs = named_exprs(
        **{step: f"{step} * {decay_factor}" for step in funnel.FUNNEL_STEPS},
        aged_to="now",
    )
    return pair_sums.withColumn("now", as_of).withColumns(decayed_exprs).drop("now")


def funnel_sum_exprs(weight: str) -> dict[str, str]:
    """Return aggregate expressions that sum ``weight`` separately for views, carts and purchases."""
    return {
        step: f"coalesce(sum({weight}) FILTER (WHERE event_type = '{event_type}'), 0D)"
        for step, event_type in funnel.FUNNEL_STEPS.items()
    }
