"""Normalise product factors to unit vectors for similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import length

# Grouping key for identical vectors. Sorts compare the fingerprint first, which is much cheaper.
VECTOR_KEY = ("fingerprint", "vector")


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``fingerprint``, the hash of ``vector`` used as the first column of ``VECTOR_KEY``."""
    return df.withColumn("fingerprint", F.xxhash64("vector"))


def get_vector_size(rows: DataFrame, column: str) -> int:
    """Return the size of a fixed-length array column, read from the first row, or 0 if there are no rows."""
    first_row = rows.selectExpr(f"array_size({column})").first()
    return first_row[0] if first_row else 0


def normalise_vectors(product_factors: DataFrame) -> DataFrame:
    """Add ``norm_vector``: the features scaled to unit length. Zero vectors stay zero."""
    with_length = product_factors.withColumn("length", F.expr(length("features")))
    unit_vector_expr = (
        "transform(features, x -> if(length > 0, x / length, 0D)) AS norm_vector"
    )
    return with_length.selectExpr("product_id", "features", unit_vector_expr)
