"""Profile raw input files before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.profiling import build_profile_report
from shelfrank.sources.event_files import read_event_text
from shelfrank.workspace import materialize


def profile_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Report nulls, event type distribution, cardinalities, category consistency and daily sessions.

    The CSV event files are parsed once into Parquet, so each metric reads only the columns it needs.
    """
    return build_profile_report(materialize(read_event_text(spark, input_path)))
