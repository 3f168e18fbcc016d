"""Join helpers for null keys, skewed keys and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.workspace import materialize

# Broadcast thresholds: the row count of a narrow table (under 100 MB) and the size of its string and binary data.
BROADCAST_ROWS = 1_000_000
BROADCAST_TEXT_BYTES = 32 << 20


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup`` on a potentially skewed key, preserving the column order of ``rows``.

    If the lookup is too large to broadcast, adaptive query execution splits the skewed partitions. It
    does so only when both sides come directly from a shuffle and no downstream operator relies on the
    join's partitioning. Spark partitions a ``<=>`` join by expressions that no other operator shares,
    so using null-safe equality guarantees both conditions.
    """
    key_aliases = {
        column: f"lookup_{column}"
        for column in ([key] if isinstance(key, str) else key)
    }
    conditions = [f"{column} <=> {alias}" for column, alias in key_aliases.items()]
    if not nulls_match:
        # For inner and semi joins, Spark pushes these predicates down to the scans on both sides.
        conditions += [
            f"{column} IS NOT NULL" for column in (*key_aliases, *key_aliases.values())
        ]
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*key_aliases.values())
    )


def join_skipping_null_keys(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join on materialized ``rows`` with many null keys, which bypass the shuffle."""
    joined = join_skewed(rows.filter(f"{key} IS NOT NULL"), lookup, key, how)
    return joined.unionByName(rows.filter(f"{key} IS NULL"), allowMissingColumns=True)


def semi_join(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` value occurs at least once in ``ids``. Nulls never match."""
    return join_skewed(rows, ids.selectExpr(column).distinct(), column, "left_semi")


def few_listed(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Variant of ``semi_join`` for ``ids`` that are cheap to scan. Avoids shuffling ``rows`` if the ids can be broadcast."""
    return join_skewed(
        rows, prepare_lookup(ids.select(column).distinct()), column, "left_semi"
    )


def semi_join_high_overlap(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Variant of ``semi_join`` for ``rows`` that are cheap to scan and materialized ``ids`` covering nearly all their keys.

    If the ids are too large to broadcast, anti-join against the few unmatched keys instead.
    """
    lookup_keys = ids.select(column)
    if fits_broadcast(lookup_keys):
        return join_skewed(rows, F.broadcast(lookup_keys), column, "left_semi")
    unmatched_keys = materialize(
        join_skewed(rows.select(column).distinct(), lookup_keys, column, "left_anti")
    )
    return join_skewed(
        rows.filter(f"{column} IS NOT NULL"),
        prepare_lookup(unmatched_keys),
        column,
        "left_anti",
    )


def prepare_lookup(table: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized table, for joins where Spark cannot estimate the other side's size.

    Without a hint, Spark may broadcast the other side, since it assumes that a Python UDF or an
    ``explode`` produces no more data than its input. The hint is based on the table's measured size:
    a broadcast join if it is small, and a sort-merge join otherwise.
    """
    return F.broadcast(table) if fits_broadcast(table) else table.hint("merge")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a narrow, materialized table is small enough to broadcast."""
    size_exprs = (
        F.sum(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    )
    row_count, *text_bytes = table.agg(F.count("*"), *size_exprs).first()
    return (
        row_count <= BROADCAST_ROWS
        and sum(filter(None, text_bytes)) <= BROADCAST_TEXT_BYTES
    )
