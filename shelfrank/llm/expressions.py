"""Spark text and array expressions shared by the corpus operators."""

from __future__ import annotations

import operator
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return extract_matches(text, WORD_PATTERN)


def extract_terms(text: Column) -> Column:
    """Extract lowercased alphanumeric terms, for comparisons that ignore case and punctuation."""
    return extract_matches(F.lower(text), TERM_PATTERN)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def assign_fold(key_col: str, n_folds: int) -> Column:
    """Assign an ID to one of ``n_folds`` folds by the CRC-32 of its decimal string, reproducible outside Spark."""
    return F.crc32(F.col(key_col).cast("string").cast("binary")) % n_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark may inline a column referenced inside a lambda and re-evaluate it for every element,
    which takes quadratic time on long texts.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute prefix sums (or maxima) of a non-empty array of counts with an O(n log n) Hillis-Steele scan."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            values,
            scan_step,
        )

    return let(numbers, scan)
