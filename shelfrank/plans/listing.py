"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import (
    events,
    features,
    models,
    profile,
    quality,
    recommendations,
    reports,
    similarity,
    streams,
)

QUERY_MODULES = (
    events,
    profile,
    features,
    models,
    similarity,
    recommendations,
    quality,
    reports,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
