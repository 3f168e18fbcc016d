"""Regex patterns and validators for personally identifiable information (PII)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.llm.expressions import extract_matches, total


@dataclass(frozen=True)
class PiiPattern:
    """A PII entity type, detected as matches of ``pattern`` that pass ``is_valid``.

    Every match contains ``marker``, so texts without it can be skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    marker: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    checksum = total(
        F.transform(extract_matches(F.reverse(value), "[0-9]"), apply_luhn_weight)
    )
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Matches may start only at the beginning of a character run, and quantifiers are possessive. This gives the
# same matches as the naive patterns, without quadratic backtracking or deep recursion on very long runs.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
PII_PATTERNS = (
    PiiPattern(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    PiiPattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address, marker="."
    ),
    PiiPattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiPattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, marker="+"),
)
