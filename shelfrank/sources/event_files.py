"""Read and write CSV event files, stored in a folder or archived as a (file_name, line_no, line) table.

Spark's CSV reader fails on lines with too many fields and treats tab-only lines as blank. Malformed
lines must never fail a job or be dropped, so files are read as text and parsed with SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.columns import named
from shelfrank.sources import schemas

HEADER = ",".join(schemas.EVENT_COLUMNS)

# Match a field and its trailing comma, capturing the value without its enclosing quotes.
# Quotes inside a quoted field are escaped by doubling.
_QUOTED_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"(?={_QUOTED_PATTERN}",))?((?<="){_QUOTED_PATTERN}|[^,]*+)"?,'


def read_event_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines under ``path`` into nine string columns, skipping headers and blank lines.

    Malformed lines are never dropped: missing fields are null and extra fields are ignored.
    """
    return split_lines(_read_lines(spark, path)).select(*schemas.EVENT_COLUMNS)


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the unparsed lines under ``path`` as (file_name, line), skipping headers and blank lines."""
    return _read_lines(
        spark,
        path,
        *named(file_name="url_decode(replace(_metadata.file_name, '+', '%2B'))"),
    )


def filter_data_lines(archive: DataFrame) -> DataFrame:
    """Filter out file headers and blank lines from the archive."""
    return archive.filter("line_no != 1 AND trim(line) != ''")


def split_lines(lines: DataFrame) -> DataFrame:
    """Add nine string columns parsed from ``line`` and a ``wrong_field_count`` flag. Supports streaming input."""
    num_fields = len(schemas.EVENT_COLUMNS)
    quote_aware_split = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    fields = F.when(F.col("line").contains('"'), quote_aware_split).otherwise(
        F.split("line", ",", num_fields + 1)
    )
    # Use a generator so each line is split only once, however many filters and projections use its fields.
    parsed = lines.select("*", F.explode(F.array(fields)).alias("fields"))
    field_exprs = {
        name: f"""nullif(replace(get(fields, {index}), '""', '"'), '')"""
        for index, name in enumerate(schemas.EVENT_COLUMNS)
    }
    return parsed.select(
        "*", *named(**field_exprs, wrong_field_count=f"size(fields) != {num_fields}")
    ).drop("fields")


def export_archive(archive: DataFrame, folder: str) -> None:
    """Write archived lines unchanged to a new folder as CSV files, each with a header.

    Each task writes its own input partition, so there is no shuffle and a large delivery is split
    across many files.
    """
    # The lower 33 bits of this ID are the row number within the partition. The generator prevents
    # Spark from assigning IDs to a local relation before it has been partitioned.
    header_expr = f"if(monotonically_increasing_id() % {2**33} = 0, '{HEADER}\\n', '')"
    lines = (
        filter_data_lines(archive)
        .selectExpr("explode(array(line)) AS line")
        .selectExpr(f"concat({header_expr}, line) AS value")
    )
    lines.write.option("maxRecordsPerFile", 0).text(folder)


def _read_lines(spark: SparkSession, path: str, *extra_cols: Column) -> DataFrame:
    """Read non-blank lines, skipping the first line of each file. Large files may be split across tasks."""

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_marker = 0
        for batch in batches:
            markers = np.append(previous_marker, batch["opening"].to_numpy())
            yield batch.drop_columns("opening").filter(
                (markers[1:] == 0) | (markers[1:] == markers[:-1])
            )
            previous_marker = markers[-1]

    # Mark lines in a file's first split with a non-zero hash of its path, and all other lines with 0.
    # A header is any line where the marker changes to a non-zero value.
    marker_expr = (
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0)"
    )
    raw_lines = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = raw_lines.select(
        *extra_cols, *named(line="make_valid_utf8(value)", opening=marker_expr)
    )
    return lines.mapInArrow(drop_headers, lines.drop("opening").schema).filter(
        "trim(line) != ''"
    )
