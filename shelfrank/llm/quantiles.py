"""Mergeable quantile sketches stored as DataFrames, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts non-negative values in buckets whose bounds grow geometrically. Sketches merge by
summing counts, so results are independent of partitioning and task retries. Quantile estimates are
accurate to within ``RELATIVE_ERROR``; values up to ``SMALLEST`` are treated as zero.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
SMALLEST = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(
    rows: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Build one sketch per key as (key, bucket, n) rows. Values up to a billion need under 2,000 buckets."""
    log_index = F.log(F.greatest(F.col(value_col) / SMALLEST, F.lit(1.0))) / math.log(
        _BUCKET_GROWTH_FACTOR
    )
    non_null_rows = rows.filter(F.col(value_col).isNotNull())
    return non_null_rows.groupBy(*key, F.ceil(log_index).alias("bucket")).agg(
        F.count("*").alias("n")
    )


def merge(sketches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``key``, for example across days or across the sources of a language."""
    return sketches.groupBy(*key, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, key: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return, per key, the value count ``n`` and a quantile column for each named probability between 0 and 1."""
    window = Window.partitionBy(*key)
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_value = F.when(
        F.col("bucket") > 0,
        SMALLEST
        * F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
        * 2
        / (1 + _BUCKET_GROWTH_FACTOR),
    ).otherwise(0.0)
    ranked = sketches.select(
        *key, "n", cdf.alias("reached"), bucket_value.alias("middle")
    )
    estimates = [
        F.min(F.when(F.col("reached") >= p, F.col("middle"))).alias(name)
        for name, p in probabilities.items()
    ]
    return ranked.groupBy(*key).agg(F.sum("n").alias("n"), *estimates)
