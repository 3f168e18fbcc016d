"""From event text to typed events, and from those to the events that features count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.functions.columns import named_exprs, first_by, named
from shelfrank.functions.parsing import FIELD_PARSERS
from shelfrank.workspace import materialize

CART_KEY = ("product_id", "user_id", "user_session")

# Which of a session's repeated carts is kept: the first in this order. Callers may drop
# columns from its end, since those only break ties between rows that are otherwise equal.
CART_PRECEDENCE = ("event_time", "price", "category_id", "category_code", "brand")


def cast_events(text: DataFrame) -> DataFrame:
    """Read the time, the ids and the price of text rows. An unreadable value becomes null."""
    return text.withColumns(
        named_exprs(**{field: read(field) for field, read in FIELD_PARSERS.items()})
    )


def validate_events(text: DataFrame) -> DataFrame:
    """Type text rows that carry ``wrong_field_count``, and add the ``reason`` to reject each, if any.

    The reason is ``field_count`` or the first field that has text but no readable value. Empty
    fields and unknown event types are no fault.
    """
    values = ", ".join(
        f"{read(field)} AS typed_{field}" for field, read in FIELD_PARSERS.items()
    )
    # The generator keeps a filter on the reason from reading every field a second time.
    typed = text.selectExpr("*", f"inline(array(struct({values})))")
    faults = " ".join(
        f"WHEN {field} IS NOT NULL AND typed_{field} IS NULL THEN '{field}'"
        for field in FIELD_PARSERS
    )
    columns = [
        f"typed_{name} AS {name}" if name in FIELD_PARSERS else name
        for name in text.columns
    ]
    reason = f"CASE WHEN wrong_field_count THEN 'field_count' {faults} END AS reason"
    return typed.selectExpr(*columns, reason).drop("wrong_field_count")


def dedup_carts(events: DataFrame) -> DataFrame:
    """One cart event per product, user and session, with the number of ``copies`` it stands for.

    Null equals null in the key. The choice is an aggregate, so repeats collapse before the shuffle.
    """
    order = [column for column in CART_PRECEDENCE if column in events.columns]
    order += [
        column
        for column in events.columns
        if column not in ("event_type", *CART_KEY, *order)
    ]
    groups = events.filter("event_type = 'cart'").groupBy("event_type", *CART_KEY)
    kept = groups.agg(*named(kept=first_by(order), copies="count(*)"))
    return kept.selectExpr(
        *(f"kept.{name}" if name in order else name for name in events.columns),
        "copies",
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Drop the events without a type and collapse repeated carts; all other repeats stay."""
    return events.filter("event_type != 'cart'").union(
        dedup_carts(events).drop("copies")
    )


def clean_for_features(events: DataFrame) -> DataFrame:
    """``clean_events`` for work that reads the result several times, without the brand.

    Only the kept carts, a small share of the log, are stored. All other events are read from the
    log itself, each time with just the columns and filters that are needed.
    """
    events = events.drop("brand")
    return events.filter("event_type != 'cart'").union(
        materialize(dedup_carts(events).drop("copies"))
    )
