"""Detection of crawler and bulk-buyer accounts from abnormal bursts of activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import named
from shelfrank.functions.times import MICROS_PER_HOUR
from shelfrank.operators.feedback import PAIR_KEY
from shelfrank.operators.ordering import with_running_aggregates
from shelfrank.settings import ScreeningConfig
from shelfrank.workspace import run_concurrently


def classify_accounts(
    events: DataFrame, config: ScreeningConfig = ScreeningConfig()
) -> DataFrame:
    """Classify each user in a raw event log, returning (user_id, peak_products, peak_purchases, verdict).

    The peaks are the maximum number of distinct products viewed, and of purchases of a single product,
    in any end-exclusive sliding window. Rows with a null timestamp or product do not count towards them.
    """
    valid_events = events.selectExpr(
        "event_type", *PAIR_KEY, "unix_micros(event_time) AS at"
    ).dropna()
    views, purchases = (
        valid_events.filter(f"event_type = '{event_type}'")
        for event_type in ("view", "purchase")
    )
    purchase_intervals = purchases.selectExpr(
        *PAIR_KEY,
        "at AS start",
        f"at + {config.purchase_hours * MICROS_PER_HOUR} AS end",
    )
    peak_products, peak_purchases = run_concurrently(
        events.sparkSession,
        lambda: _count_peak_overlap(
            _build_view_intervals(views, config.view_hours * MICROS_PER_HOUR),
            ["user_id"],
        ),
        lambda: _count_peak_overlap(purchase_intervals, PAIR_KEY),
    )
    verdict_expr = (
        f"CASE WHEN peak_products >= {config.crawler_products} THEN 'crawler'"
        f" WHEN peak_purchases >= {config.bulk_purchases} THEN 'bulk_buyer' ELSE 'ordinary' END"
    )
    return (
        events.select("user_id")
        .dropna()
        .distinct()
        .join(peak_products.toDF("user_id", "peak_products"), "user_id", "left")
        .join(peak_purchases.toDF("user_id", "peak_purchases"), "user_id", "left")
        .fillna(0)
        .withColumn("verdict", F.expr(verdict_expr))
    )


def _build_view_intervals(views: DataFrame, window_micros: int) -> DataFrame:
    """Build disjoint intervals during which a user's latest view of a product is less than ``window_micros`` old.

    Views in the same tumbling window of that length always form one interval, so repeat views are
    aggregated before the shuffle. Each interval is truncated at the start of the user-product pair's next one.
    """
    windowed_views = views.groupBy(
        *PAIR_KEY, F.expr(f"at - pmod(at, {window_micros})")
    ).agg(*named(start="min(at)", last="max(at)"))
    next_start_expr = (
        "lead(start) OVER (PARTITION BY user_id, product_id ORDER BY start)"
    )
    return windowed_views.selectExpr(
        "user_id", "start", f"least(last + {window_micros}, {next_start_expr}) AS end"
    )


def _count_peak_overlap(intervals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each user's maximum number of concurrent intervals with the same key."""
    endpoints = intervals.selectExpr(
        *key, "stack(2, start, 1, end, -1) AS (at, change)"
    )
    deltas = endpoints.groupBy(*key, "at").agg(*named(open="sum(change)"))
    return (
        with_running_aggregates(deltas, key, ["at"], open="sum")
        .groupBy("user_id")
        .agg(F.max("open"))
    )
