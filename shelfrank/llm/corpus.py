"""Corpus table schemas and reader. Each table is a Parquet file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its schema from ``TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
