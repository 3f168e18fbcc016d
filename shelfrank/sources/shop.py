"""Readers for the shop's input tables, each a Parquet file or folder under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import schemas

TABLES = {
    "shop_events": schemas.EVENTS,
    "event_lines": schemas.EVENT_LINES,
    "rec_requests": schemas.REQUESTS,
    "user_factors": schemas.USER_FACTORS,
    "product_factors": schemas.PRODUCT_FACTORS,
    "hash_directions": schemas.HASH_DIRECTIONS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` as a batch DataFrame."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read one of ``TABLES`` as a stream of its existing and newly added files."""
    # A file stream source must be a directory or a glob; the braces turn a single file path into a glob.
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
