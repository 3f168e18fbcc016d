"""Vector arithmetic on array columns, always in double precision.

Dot products and distances are unrolled so that they benefit from whole-stage code
generation, whereas ``aggregate`` and ``zip_with`` are interpreted for every row.
"""

from __future__ import annotations

from collections.abc import Iterable

from shelfrank.functions.columns import double


def dot(left: str, right: str, size: int) -> str:
    """Compute the dot product of two arrays of at most ``size`` elements."""
    terms = (
        f"coalesce(double(get({left}, {i})) * get({right}, {i}), 0D)"
        for i in range(size)
    )
    return f"({' + '.join(terms) or '0D'})"


def projection(vector: str, direction: Iterable[float]) -> str:
    """Compute the dot product of an array with a constant direction vector."""
    terms = (f"{vector}[{i}] * {double(value)}" for i, value in enumerate(direction))
    return f"({' + '.join(terms) or '0D'})"


def distance(left: str, right: str, size: int) -> str:
    """Compute the Euclidean distance between two arrays of ``size`` doubles."""
    terms = (f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(size))
    return f"sqrt({' + '.join(terms) or '0D'})"


def length(vector: str) -> str:
    """Compute the L2 norm of an array of any size."""
    return f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))"


def is_zero(vector: str) -> str:
    """Check whether all elements of an array are 0."""
    return f"(array_min({vector}) = 0 AND array_max({vector}) = 0)"
