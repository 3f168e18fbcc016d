"""As-of joins between requests and events: point-in-time features and last-touch attribution.

Both union the two tables into one timeline per key and compute running aggregates over it. No request
is ever joined to all the events for its key, so a hot key such as a best seller costs no more per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import funnel
from shelfrank.functions.columns import named_exprs, double, named
from shelfrank.functions.times import MICROS_PER_HOUR
from shelfrank.operators.feedback import (
    PAIR_KEY,
    funnel_sum_exprs,
    with_interaction_strength,
)
from shelfrank.operators.joins import prepare_lookup, few_listed, join_skewed
from shelfrank.operators.ordering import with_running_aggregates
from shelfrank.settings import Feedback
from shelfrank.workspace import run_concurrently, materialize

# Length of an era (time bucket) in half-lives. Weights are relative to the start of the era, so they
# cannot overflow within it, and they decay to a negligible value by the end of the next one.
_ERA_HALF_LIVES = 128


def compute_features_as_of(
    requests: DataFrame, cleaned_events: DataFrame, feedback: Feedback = Feedback()
) -> DataFrame:
    """Compute user and anchor features for each distinct request, using only events strictly before it.

    The features are funnel counts, the anchor's mean price, and the user-anchor interaction strength
    decayed to the request time. Features that depend on an id missing from the request are null.
    """
    timed_requests = requests.selectExpr(
        "request_id",
        "user_id",
        "anchor_id AS product_id",
        "unix_micros(requested_at) AS at",
    )
    timed_requests, events = materialize(
        timed_requests.distinct()
    ), cleaned_events.withColumn("at", F.unix_micros("event_time"))
    # Clamp events before the first request to a single timestamp so they can be aggregated together.
    clamped_events = events.filter("at IS NOT NULL").withColumn(
        "at", F.greatest("at", timed_requests.agg(F.min("at") - 1).scalar())
    )
    price_aggs = {"price_sum": "sum(price)", "priced": "count(price)"}
    user_features, anchor_features, interactions = run_concurrently(
        timed_requests.sparkSession,
        lambda: _sum_prior_events(
            timed_requests, clamped_events, ["user_id"], funnel.COUNTS
        ),
        lambda: _sum_prior_events(
            timed_requests, clamped_events, ["product_id"], funnel.COUNTS | price_aggs
        ),
        lambda: _compute_prior_interactions(timed_requests, events, feedback),
    )
    user_features = user_features.selectExpr(
        "request_id", *(f"{step} AS user_{step}" for step in funnel.FUNNEL_STEPS)
    )
    count_exprs = (f"{step} AS anchor_{step}" for step in funnel.FUNNEL_STEPS)
    anchor_features = anchor_features.selectExpr(
        "request_id", *count_exprs, "try_divide(price_sum, priced) AS anchor_price"
    )
    request_features = (
        timed_requests.select("request_id")
        .join(user_features, "request_id", "left")
        .join(anchor_features, "request_id", "left")
    )
    return request_features.join(interactions, "request_id", "left")


def attribute_to_requests(
    events: DataFrame,
    requests: DataFrame,
    recommendations: DataFrame,
    window_hours: int = 72,
) -> DataFrame:
    """Add the attributed impression's ``request_id``, ``kind`` and ``rank`` to materialized ``events``.

    Each event is attributed to the user's latest request that listed the product in ``recommendations``,
    strictly before the event and at most ``window_hours`` earlier. Ties go to the smaller request_id.
    Unattributed events get nulls.
    """
    timed_requests = requests.selectExpr(
        "request_id", "user_id", "unix_micros(requested_at) AS at"
    ).distinct()
    timed_events = events.withColumn("at", F.unix_micros("event_time"))
    event_keys = materialize(
        few_listed(timed_events, requests, "user_id")
        .select(*PAIR_KEY, "at")
        .dropna()
        .distinct()
    )
    impressions = recommendations.join(prepare_lookup(timed_requests), "request_id")
    impressions = join_skewed(
        impressions,
        prepare_lookup(event_keys.select(*PAIR_KEY).distinct()),
        PAIR_KEY,
        "left_semi",
    )
    # Shift impressions by one microsecond so they only match events strictly after the request.
    latest_impression_expr = (
        "max(struct(at AS made, ~request_id AS precedence, request_id, kind, rank))"
    )
    impressions = (
        impressions.groupBy(*PAIR_KEY, F.expr("at + 1 AS since"))
        .agg(*named(offer=latest_impression_expr))
        .withColumnRenamed("since", "at")
    )

    timeline = impressions.unionByName(
        event_keys.withColumn("is_event", F.lit(True)), allowMissingColumns=True
    )
    with_latest_impression = with_running_aggregates(
        timeline, PAIR_KEY, ["at"], offer="max"
    )
    attributions = with_latest_impression.filter(
        f"is_event AND at - offer.made <= {window_hours * MICROS_PER_HOUR}"
    )
    attributed_events = join_skewed(
        timed_events,
        prepare_lookup(materialize(attributions)),
        [*PAIR_KEY, "at"],
        "left",
    )
    return attributed_events.select(
        *events.columns, "offer.request_id", "offer.kind", "offer.rank"
    )


def _sum_prior_events(
    requests: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Return (request_id, at, ...) with the additive ``agg_exprs`` totalled over earlier events with the same key.

    Requests with a null id, key or timestamp are dropped.
    """
    requests = requests.select("request_id", *key_cols, "at").dropna()
    matching_events = join_skewed(
        events.filter("at IS NOT NULL"),
        requests.select(*key_cols).distinct(),
        key_cols,
        "left_semi",
    )
    # Shift events by one microsecond so they only count toward strictly later requests.
    increments = (
        matching_events.withColumn("at", F.col("at") + 1)
        .groupBy(*key_cols, "at")
        .agg(*named(**agg_exprs))
    )
    timeline = increments.unionByName(requests, allowMissingColumns=True)
    running_totals = with_running_aggregates(
        timeline, key_cols, ["at", "request_id"], **dict.fromkeys(agg_exprs, "sum")
    )
    return running_totals.filter("request_id IS NOT NULL").fillna(0, list(agg_exprs))


def _compute_prior_interactions(
    requests: DataFrame, events: DataFrame, feedback: Feedback
) -> DataFrame:
    half_life_micros = feedback.half_life_days * 24 * MICROS_PER_HOUR
    era_micros = round(min(_ERA_HALF_LIVES * half_life_micros, 2**60))
    era_start = f"at - pmod(at, {era_micros})"
    growth_factor = f"pow(2D, (at - era) / {double(half_life_micros)})"
    events_by_era = events.withColumn(
        "era", F.expr(f"explode(array({era_start}, {era_start} + {era_micros}))")
    )
    totals = _sum_prior_events(
        requests.withColumn("era", F.expr(era_start)),
        events_by_era,
        [*PAIR_KEY, "era"],
        funnel_sum_exprs(growth_factor),
    )
    decayed_totals = totals.withColumns(
        named_exprs(
            **{step: f"{step} / {growth_factor}" for step in funnel.FUNNEL_STEPS}
        )
    )
    return with_interaction_strength(decayed_totals, feedback).select(
        "request_id", "interaction"
    )
