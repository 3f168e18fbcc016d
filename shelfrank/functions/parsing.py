"""Strict parsers for raw event fields. Malformed values become null.

Spark's casts alone are too lenient: they accept dates without a time, ``NaN`` and tabs around
numbers. Each parser therefore checks the format with a regex and relies on the cast only to validate the value.
"""

from __future__ import annotations

_LOCAL_TIME = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?: UTC|Z|[+-]\d\d:\d\d)"
_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^ *{pattern} *\z'"


def parse_time(text: str) -> str:
    """Parse an ISO-like timestamp with optional fractional seconds and time zone. Defaults to UTC."""
    text_with_zone = (
        f"CASE WHEN {_matches_pattern(text, _LOCAL_TIME + _ZONE)} THEN {text} "
        f"WHEN {_matches_pattern(text, _LOCAL_TIME)} THEN concat(trim({text}), 'Z') END"
    )
    return f"try_cast({text_with_zone} AS TIMESTAMP)"


def parse_id(text: str) -> str:
    """Parse a signed 64-bit integer."""
    return f"CASE WHEN {_matches_pattern(text, _INTEGER)} THEN try_cast({text} AS BIGINT) END"


def parse_price(text: str) -> str:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {_matches_pattern(text, _NUMBER)} AND abs({value}) < double('inf') THEN {value} END"


# Parsers for the non-string event fields, in validation order.
FIELD_PARSERS = {
    "event_time": parse_time,
    "product_id": parse_id,
    "category_id": parse_id,
    "price": parse_price,
    "user_id": parse_id,
}
