"""A random-projection locality-sensitive hashing (LSH) index of product vectors (Datar et al., 2004)."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.columns import double, named
from shelfrank.functions.vectors import projection
from shelfrank.settings import HashingConfig

MAX_TABLES = 256


@dataclass(frozen=True)
class HashIndex:
    """An LSH index with one unit direction per hash table. A vector's bucket is ``floor(projection / bucket_length)``."""

    directions: dict[int, tuple[float, ...]]
    bucket_length: float = HashingConfig.bucket_length

    def __post_init__(self) -> None:
        if len(self.directions) > MAX_TABLES:
            raise ValueError(f"A hash index has at most {MAX_TABLES} tables")

    @classmethod
    def draw(
        cls, vector_size: int, config: HashingConfig = HashingConfig()
    ) -> HashIndex:
        """Create an index with uniformly random directions for vectors of ``vector_size`` dimensions."""
        samples = np.random.default_rng(config.seed).standard_normal(
            (config.tables, vector_size)
        )
        directions = samples / np.linalg.norm(samples, axis=1, keepdims=True)
        return cls(
            dict(enumerate(map(tuple, directions.tolist()), start=1)),
            config.bucket_length,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> HashIndex:
        """Load an index from (table_id, direction) rows. An optional ``bucket_length`` column overrides the default."""
        rows = sorted(
            table.limit(MAX_TABLES + 1).collect(), key=lambda row: row.table_id
        )
        bucket_length = (
            rows[0].bucket_length
            if rows and "bucket_length" in rows[0]
            else HashingConfig.bucket_length
        )
        return cls({row.table_id: tuple(row.direction) for row in rows}, bucket_length)

    @property
    def name(self) -> str:
        """A fingerprint that distinguishes this index's buckets from those of other indexes."""
        return hashlib.sha256(
            repr((self.directions, self.bucket_length)).encode()
        ).hexdigest()[:16]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the index as rows of (table_id, direction, bucket_length)."""
        return spark.range(1, numPartitions=1).selectExpr(
            f"explode({self._direction_by_table()}) AS (table_id, direction)",
            f"{double(self.bucket_length)} AS bucket_length",
        )

    def with_buckets(self, vectors: DataFrame) -> DataFrame:
        """Add ``buckets``: the bucket of ``norm_vector`` in each hash table."""
        bucket_exprs = (
            f"floor({projection('norm_vector', direction)} / {double(self.bucket_length)})"
            for direction in self.directions.values()
        )
        return vectors.withColumn(
            "buckets",
            F.expr(f"CAST(array({', '.join(bucket_exprs)}) AS ARRAY<BIGINT>)"),
        )

    def placements(self, vectors: DataFrame) -> DataFrame:
        """Return one (product_id, table_id, bucket) row per product and hash table."""
        table_ids = f"CAST(array({', '.join(f'{table_id}L' for table_id in self.directions)}) AS ARRAY<BIGINT>)"
        explode_expr = f"inline(arrays_zip({table_ids}, buckets)) AS (table_id, bucket)"
        return self.with_buckets(vectors).selectExpr("product_id", explode_expr)

    def occupancy(self, vectors: DataFrame) -> DataFrame:
        """Return the product count of each non-empty bucket, along with its hash table's direction."""
        counts = (
            self.placements(vectors)
            .groupBy("table_id", "bucket")
            .agg(*named(products="count(*)"))
        )
        direction_expr = f"{self._direction_by_table()}[table_id] AS direction"
        return counts.selectExpr("table_id", "bucket", direction_expr, "products")

    def _direction_by_table(self) -> str:
        entries = (
            f"{table_id}L, array({', '.join(map(double, direction))})"
            for table_id, direction in self.directions.items()
        )
        return f"CAST(map({', '.join(entries)}) AS MAP<BIGINT, ARRAY<DOUBLE>>)"
