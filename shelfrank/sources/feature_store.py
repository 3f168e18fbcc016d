"""Feature tables used for serving: users and products as CSV, interactions as Parquet."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources import schemas

# Preserve microseconds, leading and trailing whitespace, quotes and line breaks on a CSV round trip.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Nulls are written as empty fields and empty strings as "". The reader can only distinguish them
# if nullValue is set to a non-empty string.
_NULL_MARKER = "\x00null\x00"


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that adds a header to each file and round-trips losslessly with ``read_csv``."""
    return rows.write.format("csv").options(**_LOSSLESS_CSV_OPTIONS)


def write_csv(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``rows`` as CSV with a header and optional ``compression``, such as gzip. Fails if ``path`` exists."""
    csv_writer(rows).save(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_csv``. Mismatched headers and malformed values raise instead of giving nulls."""
    strict_options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": _NULL_MARKER,
    }
    return (
        spark.read.schema(schema)
        .options(**_LOSSLESS_CSV_OPTIONS, **strict_options)
        .csv(path)
    )


@dataclass(frozen=True)
class FeatureStore:
    """A set of feature tables stored in one folder. Each table is written once and never overwritten."""

    spark: SparkSession
    folder: str

    TABLES = {
        "products": ("csv", schemas.PRODUCTS),
        "users": ("csv", schemas.USERS),
        "interactions": ("parquet", schemas.INTERACTIONS),
    }

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.{self.TABLES[table][0]}"

    def write(self, table: str, rows: DataFrame) -> None:
        """Write a table listed in ``TABLES``. Fails if it already exists."""
        file_format, schema = self.TABLES[table]
        rows = rows.selectExpr(*schema.names)
        if file_format == "csv":
            write_csv(rows, self.path(table))
        else:
            rows.write.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a table listed in ``TABLES`` with its declared schema."""
        file_format, schema = self.TABLES[table]
        if file_format == "csv":
            return read_csv(self.spark, self.path(table), schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def users(self) -> DataFrame:
        return self.read("users")

    @cached_property
    def interactions(self) -> DataFrame:
        return self.read("interactions")
