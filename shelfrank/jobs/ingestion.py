"""Validate input lines, load the valid ones as events and quarantine the rest."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.columns import named_exprs, named
from shelfrank.functions.times import utc_day
from shelfrank.operators.cleaning import validate_events
from shelfrank.sources import schemas
from shelfrank.sources.commits import CommitTable
from shelfrank.sources.event_files import split_lines

# Valid and rejected rows are written in one pass, to partitions ``table=events`` (by day) and ``table=quarantine``.
PARTITION_COLUMNS = ("table", "day")


def accepted_events(lines: DataFrame) -> DataFrame:
    """Return typed events for the lines that pass validation."""
    return (
        validate_events(split_lines(lines))
        .filter("reason IS NULL")
        .selectExpr(*schemas.EVENT_COLUMNS)
    )


def route_lines(lines: DataFrame) -> DataFrame:
    """Validate (file_name, line) rows and add ``PARTITION_COLUMNS``. Only rejected lines keep their raw text."""
    validated = validate_events(split_lines(lines)).withColumns(
        named_exprs(
            table="if(reason IS NULL, 'events', 'quarantine')",
            day=f"if(reason IS NULL, {utc_day('event_time')}, NULL)",
            line="if(reason IS NULL, NULL, line)",
            line_no="line_no" if "line_no" in lines.columns else "bigint(NULL)",
        )
    )
    return validated.selectExpr(*schemas.VALIDATED_LINES.names)


def select_events(validated: DataFrame) -> DataFrame:
    """Select the accepted events from persisted ``route_lines`` output."""
    return validated.filter("table = 'events'").selectExpr(
        "file_name", "line_no", *schemas.EVENT_COLUMNS, "day"
    )


def select_quarantined(validated: DataFrame) -> DataFrame:
    """Select the quarantined lines from persisted ``route_lines`` output."""
    return validated.filter("table = 'quarantine'").selectExpr(
        "file_name", "line_no", "line", "reason"
    )


class FileIngestor:
    """Ingests each input file into ``folder`` exactly once. Files are identified by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self._lines = CommitTable(
            spark, f"{folder}/lines", schemas.VALIDATED_LINES, PARTITION_COLUMNS
        )
        self._report = CommitTable(spark, f"{folder}/report", schemas.LOAD_REPORT)

    def load(self, lines: DataFrame) -> None:
        """Load (file_name, line) rows, skipping files already in the load report."""
        self._complete_report()
        new_lines = lines.join(
            self._report.read().select("file_name"), "file_name", "left_anti"
        )
        self._lines.append(
            route_lines(new_lines).hint("rebalance", *PARTITION_COLUMNS), uuid4().hex
        )
        self._complete_report()

    def events(self) -> DataFrame:
        """Return the accepted, typed events with their source file and UTC day."""
        return select_events(self._lines.read())

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file, raw text and rejection reason."""
        return select_quarantined(self._lines.read())

    def report(self) -> DataFrame:
        """Return line counts by loaded file and validation outcome."""
        return self._report.read()

    def _complete_report(self) -> None:
        """Add line counts for all commits missing from the report, including those from interrupted loads."""
        for commit_name in set(self._lines.names()) - set(self._report.names()):
            committed_lines = self._lines.read_change(commit_name)
            by_outcome = committed_lines.groupBy(
                "file_name", *named(outcome="coalesce(reason, 'accepted')")
            )
            self._report.append(
                by_outcome.agg(*named(line_count="count(*)")), commit_name
            )
