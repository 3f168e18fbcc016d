"""Conversion funnel reports by session, day, cart and price band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import funnel
from shelfrank.functions.columns import named_exprs, round_for_ordering, named
from shelfrank.functions.sketches import distinct_sketch
from shelfrank.functions.times import TRAILING_WEEK, utc_day
from shelfrank.operators.cleaning import clean_events, dedup_carts
from shelfrank.operators.joins import join_skewed
from shelfrank.workspace import materialize


def session_funnel(events: DataFrame) -> DataFrame:
    """Aggregate time span, event counts, distinct products, revenue and furthest funnel stage per user and session."""
    session_events = events.filter("user_id IS NOT NULL AND user_session IS NOT NULL")
    cleaned = clean_events(session_events.drop("category_id", "category_code", "brand"))
    aggregations = named(
        **funnel.TIME_SPAN,
        **funnel.COUNTS,
        products="count(DISTINCT product_id)",
        revenue="coalesce(sum(if(event_type = 'purchase', price, NULL)), 0D)",
    )
    stage_cases = " ".join(
        f"WHEN {count_col} > 0 THEN '{stage}'"
        for count_col, stage in reversed(funnel.FUNNEL_STEPS.items())
    )
    sessions = cleaned.groupBy("user_id", "user_session").agg(*aggregations)
    return sessions.withColumn("stage", F.expr(f"CASE {stage_cases} ELSE 'other' END"))


def daily_category_funnel(events: DataFrame) -> DataFrame:
    """Aggregate event counts, distinct users, and daily and trailing-week purchases per view by UTC day and category."""
    daily_counts = (
        clean_events(events.drop("category_code", "brand"))
        .filter("event_time IS NOT NULL")
        .groupBy(*named(day=utc_day("event_time")), "category_id")
        .agg(*named(**funnel.COUNTS, users="count(DISTINCT user_id)"))
    )
    week_window = f"OVER (PARTITION BY category_id {TRAILING_WEEK})"
    return daily_counts.withColumns(
        named_exprs(
            purchase_per_view=funnel.PLAIN_RATES["purchase_per_view"],
            purchase_per_view_7d=f"try_divide(sum(purchases) {week_window}, sum(views) {week_window})",
        )
    )


def approx_rolling_audience(events: DataFrame) -> DataFrame:
    """Count events and estimate daily and trailing-week distinct users by UTC day and category.

    The weekly estimate merges seven daily HyperLogLog sketches, so no event is read or shuffled twice.
    """
    daily_sketches = (
        events.filter(
            "event_time IS NOT NULL AND category_id IS NOT NULL AND user_id IS NOT NULL"
        )
        .groupBy(*named(day=utc_day("event_time")), "category_id")
        .agg(*named(events="count(*)", users=distinct_sketch("user_id")))
    )
    weekly_sketch = (
        f"hll_union_agg(users) OVER (PARTITION BY category_id {TRAILING_WEEK})"
    )
    estimates = named(
        users_1d="hll_sketch_estimate(users)",
        users_7d=f"hll_sketch_estimate({weekly_sketch})",
    )
    return daily_sketches.select("day", "category_id", "events", *estimates)


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Return cart events after which the user never bought the product, with the number of later views of it."""
    join_keys = ["user_id", "product_id"]
    valid_events = events.filter(
        "user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL"
    )
    valid_events = valid_events.select(
        *join_keys, "user_session", "event_type", "event_time", "price"
    )
    last_purchases = (
        valid_events.filter("event_type = 'purchase'")
        .groupBy(join_keys)
        .agg(*named(bought_at="max(event_time)"))
    )
    carts = materialize(
        join_skewed(dedup_carts(valid_events), last_purchases, join_keys, "left")
        .filter("bought_at IS NULL OR bought_at < event_time")
        .select(*join_keys, "user_session", "event_time", "price")
    )
    views = join_skewed(
        valid_events.filter("event_type = 'view'"),
        carts.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    return _with_later_views(carts, views).withColumnRenamed("event_time", "carted_at")


def _with_later_views(carts: DataFrame, views: DataFrame) -> DataFrame:
    """Count a user-product pair's views after each cart event, using running sums instead of a range join.

    The sum has two levels, within the cart's hour and over the totals of later hours, so the sort
    for a skewed pair is partitioned by hour across tasks.
    """
    hour_keys = ["user_id", "product_id", "hour"]
    timeline = (
        views.groupBy("user_id", "product_id", "event_time")
        .agg(*named(views="count(*)"))
        .unionByName(carts.withColumn("views", F.lit(0)), allowMissingColumns=True)
        .withColumn("hour", F.expr("floor(unix_seconds(event_time) / 3600)"))
    )
    # In this descending order a cart sorts before views with the same timestamp, so its sum excludes them.
    descending_frame = "ORDER BY event_time DESC, views ROWS UNBOUNDED PRECEDING"
    in_hour_sum = (
        f"sum(views) OVER (PARTITION BY {', '.join(hour_keys)} {descending_frame})"
    )
    timeline = materialize(timeline.withColumn("later_in_hour", F.expr(in_hour_sum)))
    after_hour_sum = (
        "sum(views) OVER (PARTITION BY user_id, product_id ORDER BY hour DESC) - views"
    )
    hourly_totals = (
        timeline.groupBy(hour_keys)
        .agg(*named(views="sum(views)"))
        .select(*hour_keys, *named(after_hour=after_hour_sum))
    )
    carts_with_counts = timeline.filter("views = 0").join(hourly_totals, hour_keys)
    return carts_with_counts.selectExpr(
        *carts.columns, "later_in_hour + after_hour AS later_views"
    )


def conversion_by_price_band(products: DataFrame) -> DataFrame:
    """Aggregate product counts, event counts and unsmoothed conversion rates per integer band of relative price."""
    band_expr = f"int(floor({round_for_ordering('relative_price')} / 1e9D))"
    band_counts = products.groupBy(*named(band=band_expr)).agg(
        *named(products="count(*)", **funnel.SUMMED_COUNTS)
    )
    return band_counts.withColumns(named_exprs(**funnel.PLAIN_RATES))
