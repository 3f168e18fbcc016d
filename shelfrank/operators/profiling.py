"""Data profiling metrics for a raw event log, with either typed or unparsed string columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import funnel
from shelfrank.functions.columns import named
from shelfrank.functions.parsing import parse_time
from shelfrank.functions.sketches import distinct_sketch
from shelfrank.functions.times import utc_day

# Identifier columns whose cardinality is reported, keyed by entity name.
ID_COLUMNS = {
    "products": "product_id",
    "categories": "category_id",
    "category_codes": "category_code",
    "users": "user_id",
    "sessions": "user_session",
}


def count_nulls(rows: DataFrame) -> DataFrame:
    """Return one row with ``total_rows`` and the null count of each column."""
    null_count_exprs = {
        column: f"count_if(`{column}` IS NULL)" for column in rows.columns
    }
    return rows.agg(*named(total_rows="count(*)", **null_count_exprs))


def compute_event_type_distribution(events: DataFrame) -> DataFrame:
    """Compute the count and percentage of events of each type, including null."""
    counts = events.groupBy("event_type").agg(*named(events="count(*)"))
    return counts.withColumn(
        "percent", F.expr("100D * events") / counts.agg(F.sum("events")).scalar()
    )


def count_distinct_ids(events: DataFrame) -> DataFrame:
    """Return one row with the exact cardinality of each identifier, computed in a single scan."""
    return events.agg(
        *named(
            **{name: f"count(DISTINCT {column})" for name, column in ID_COLUMNS.items()}
        )
    )


def estimate_distinct_ids(events: DataFrame) -> DataFrame:
    """Estimate the cardinality of each identifier and of (user, product) pairs. Only sketches are shuffled."""
    measures = {column: (column,) for column in ID_COLUMNS.values()} | {
        "pairs": ("user_id", "product_id")
    }
    estimate_exprs = {
        measure: f"hll_sketch_estimate({distinct_sketch(*columns)})"
        for measure, columns in measures.items()
    }
    return events.agg(*named(**estimate_exprs)).unpivot(
        [], list(measures), "measure", "estimate"
    )


def profile_category_consistency(events: DataFrame) -> DataFrame:
    """Return one row counting the products logged with one category, multiple categories or none."""
    per_product = (
        events.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*named(n="count(DISTINCT category_id)"))
    )
    return per_product.agg(
        *named(
            products="count(*)",
            single_category="count_if(n = 1)",
            several_categories="count_if(n > 1)",
            no_category="count_if(n = 0)",
        )
    )


def profile_category_code_coverage(events: DataFrame) -> DataFrame:
    """Return one row counting all categories and those with a category code on at least one event."""
    per_category = (
        events.filter("category_id IS NOT NULL")
        .groupBy("category_id")
        .agg(*named(n="count(category_code)"))
    )
    return per_category.agg(*named(categories="count(*)", coded="count_if(n > 0)"))


def count_daily_sessions(events: DataFrame) -> DataFrame:
    """Count distinct sessions per UTC day. A session that spans midnight counts on both days."""
    return events.groupBy(*named(day=utc_day("event_time"))).agg(
        *named(sessions="count(DISTINCT user_session)")
    )


def count_pair_events(events: DataFrame) -> DataFrame:
    """Return raw funnel counts per user and product, sorted by carts descending. A step with no events is null, not 0."""
    count_exprs = {step: f"nullif({expr}, 0)" for step, expr in funnel.COUNTS.items()}
    pair_counts = events.groupBy("user_id", "product_id").agg(*named(**count_exprs))
    # Most pairs have no cart events. Including the ids in the sort key avoids skewed range partitions.
    return pair_counts.orderBy(F.desc_nulls_last("carts"), "user_id", "product_id")


def find_product_category_conflicts(events: DataFrame) -> DataFrame:
    """Return the event count, time span and event share per category for products logged under multiple categories."""
    category_stats = (
        events.filter("product_id IS NOT NULL AND category_id IS NOT NULL")
        .groupBy("product_id", "category_id")
        .agg(*named(events="count(*)", **funnel.TIME_SPAN))
        .withColumn(
            "product_events", F.expr("sum(events) OVER (PARTITION BY product_id)")
        )
    )
    conflicts = category_stats.filter("events < product_events")
    return conflicts.withColumn("share", F.expr("events / product_events")).drop(
        "product_events"
    )


def build_profile_report(raw_events: DataFrame) -> DataFrame:
    """Profile unparsed events and return the metrics as a single (measure, item, value) table."""
    timestamped_events = raw_events.withColumn(
        "event_time", F.expr(parse_time("event_time"))
    )
    sections = [
        _unpivot_counts("nulls", count_nulls(raw_events).drop("total_rows")),
        compute_event_type_distribution(raw_events).selectExpr(
            "'events'", "event_type", "events"
        ),
        _unpivot_counts(
            "distinct", count_distinct_ids(raw_events).withColumnsRenamed(ID_COLUMNS)
        ),
        _unpivot_counts(
            "consistency",
            profile_category_consistency(raw_events).select("single_category"),
        ),
        _unpivot_counts(
            "consistency", profile_category_code_coverage(raw_events).select("coded")
        ),
        count_daily_sessions(timestamped_events).selectExpr(
            "'sessions'", "string(day)", "sessions"
        ),
    ]
    return reduce(DataFrame.union, sections)


def _unpivot_counts(measure: str, counts: DataFrame) -> DataFrame:
    return counts.unpivot([], counts.columns, "item", "value").selectExpr(
        f"'{measure}' AS measure", "item", "value"
    )
