"""Export recommendations for users who are viewing a product as human-readable CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfrank.jobs.serving import CONTEXT_KEY, Recommender
from shelfrank.sources import schemas
from shelfrank.sources.commits import Commit, CommitTable
from shelfrank.sources.feature_store import csv_writer, read_csv


class SheetTable(CommitTable):
    """One sheet per (user, anchor). The latest commit is a full snapshot, with each sheet in one file, sorted by rank."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, schemas.CONTEXT_SHEETS)

    def write(self, requests: DataFrame, sheets: DataFrame) -> None:
        """Overwrite only the sheets of the requested pairs, deleting any that have no new rows."""
        unchanged_sheets = self.read().join(
            requests.select(CONTEXT_KEY).distinct(), CONTEXT_KEY, "left_anti"
        )
        self.replace(unchanged_sheets.unionByName(sheets))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        sorted_rows = rows.repartition(*CONTEXT_KEY).sortWithinPartitions(
            *CONTEXT_KEY, "rank"
        )
        return csv_writer(sorted_rows).option("maxRecordsPerFile", 0)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        return (
            read_csv(self.spark, f"{self.path}/{commits[-1].folder}", self.schema)
            if commits
            else super()._scan([])
        )


def export_sheets(
    recommender: Recommender, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Export a sheet for each requested (user_id, anchor_id) to ``output_dir``, and return the full table."""
    table = SheetTable(requests.sparkSession, output_dir)
    table.write(requests, recommender.context_sheets(requests))
    return table.read()
