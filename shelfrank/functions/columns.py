"""Helpers for aliasing, comparing and ordering expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def named_exprs(**expressions: str) -> dict[str, Column]:
    """Convert keyword arguments to a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def double(value: float) -> str:
    """Format a value as a SQL double literal. Spark would parse a bare ``0.1`` as a decimal."""
    return f"{float(value)!r}D"


def round_for_ordering(value: str) -> str:
    """Build a sort key that treats values as tied when they differ only by floating-point noise."""
    return f"rint(({value}) * 1e9D)"


def first_by(sort_columns: Iterable[str]) -> str:
    """Build an aggregate returning a struct of ``sort_columns`` from the row that sorts first, nulls last."""
    fields = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in sort_columns
    )
    return f"min(struct({fields}))"
