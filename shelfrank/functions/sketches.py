"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

# 2**14 registers: a standard error of about 0.8%, in at most 16 KB per sketch.
SKETCH_PRECISION = 14


def distinct_sketch(*columns: str) -> str:
    """Build a HyperLogLog sketch aggregate over ``columns``, skipping rows where any of them is null.

    Values are hashed first, because the sketch takes one column and would skip empty strings.
    """
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"hll_sketch_agg(CASE WHEN {all_not_null} THEN xxhash64({', '.join(columns)}) END, {SKETCH_PRECISION})"
