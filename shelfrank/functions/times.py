"""Date and time-decay expressions, all independent of the session time zone."""

from __future__ import annotations

from shelfrank.functions.columns import double

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

# Window frame over a ``day`` column: that day and the six calendar days before it.
TRAILING_WEEK = "ORDER BY unix_date(day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS INT))"


def utc_midnight(day: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)"


def days_between(start: str, end: str) -> str:
    """Compute the fractional days between two timestamps, with microsecond precision."""
    return f"((unix_micros({end}) - unix_micros({start})) / {double(SECONDS_PER_DAY * 1e6)})"


def decay(age_days: str, half_life_days: float) -> str:
    """Compute an exponential decay weight that is 1 at age 0 and halves every ``half_life_days``."""
    return f"pow(0.5D, {age_days} / {double(half_life_days)})"
