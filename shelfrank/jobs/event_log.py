"""Persistent event log that merges batches containing late-arriving and redelivered events."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.columns import named
from shelfrank.functions.times import utc_day
from shelfrank.operators.joins import prepare_lookup, join_skewed
from shelfrank.sources import schemas
from shelfrank.sources.commits import CommitTable
from shelfrank.workspace import materialize

# Batches spanning more days than this skip partition pruning and are compared with the whole log.
_MAX_LISTED_DAYS = 1000


def find_new_events(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Anti-join a materialized batch with ``existing`` on all nine columns, keeping duplicates within the batch.

    Only the few rows that are not newer than the log's high-water mark can be redeliveries. Their
    hashes prefilter the existing rows, so neither the log nor the newer rows are shuffled.
    """
    row_hash = f"xxhash64({', '.join(schemas.EVENT_COLUMNS)})"
    is_newer = F.coalesce(
        F.col("event_time") > existing.agg(F.max("event_time")).scalar(), F.lit(False)
    )
    late_hashes = (
        batch.filter(~is_newer).selectExpr(f"{row_hash} AS suspect").distinct()
    )
    hash_matches = existing.join(
        prepare_lookup(materialize(late_hashes)),
        F.expr(f"{row_hash} = suspect"),
        "left_semi",
    )
    candidates = materialize(hash_matches.selectExpr(*schemas.EVENT_COLUMNS).distinct())
    late_events = join_skewed(
        batch.filter(~is_newer),
        candidates,
        schemas.EVENT_COLUMNS,
        "left_anti",
        nulls_match=True,
    )
    return batch.filter(is_newer).union(late_events)


class EventLog:
    """Append-only event table partitioned by UTC day. Merges add files and never rewrite existing ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = CommitTable(spark, folder, schemas.EVENTS_BY_DAY, ["day"])

    def read(self) -> DataFrame:
        """Return all events, including the ``day`` partition column."""
        return self._table.read()

    def append(self, events: DataFrame, commit_name: str | None = None) -> None:
        """Append events without deduplicating. Large day partitions are split across tasks and files."""
        self._table.append(
            _with_day(events).hint("rebalance", "day"), commit_name or uuid4().hex
        )

    def changes(self) -> list[str]:
        """Return the commit names of all appends and merges, oldest first."""
        return self._table.names()

    def inserted_by(self, commit_name: str) -> DataFrame:
        """Return the events inserted by the given commit."""
        return self._table.read_change(commit_name).drop("day")

    def merge(self, batch: DataFrame, commit_name: str | None = None) -> DataFrame:
        """Insert the batch's events that are not already in the log and return per-day row counts.

        The insert is a single commit and is idempotent, so both interrupted and completed merges
        are safe to rerun. Only the day partitions present in the batch are compared.
        """
        existing = self.read()
        batch = materialize(_with_day(batch))
        self.append(
            find_new_events(batch, _filter_to_batch_days(existing, batch)), commit_name
        )

        sources = {"stored": existing, "delivered": batch, "total": self.read()}
        tagged_dfs = [
            df.selectExpr("day", f"'{source}' AS source")
            for source, df in sources.items()
        ]
        counts = {
            f"{source}_rows": f"count_if(source = '{source}')" for source in sources
        }
        return (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy("day")
            .agg(*named(**counts))
            .selectExpr(
                "day",
                "stored_rows",
                "delivered_rows - (total_rows - stored_rows) AS skipped_rows",
                "total_rows - stored_rows AS inserted_rows",
                "total_rows",
            )
        )


def _with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", F.expr(utc_day("event_time")))


def _filter_to_batch_days(existing: DataFrame, batch: DataFrame) -> DataFrame:
    days = [
        row.day
        for row in batch.selectExpr("string(day)")
        .distinct()
        .limit(_MAX_LISTED_DAYS + 1)
        .collect()
    ]
    if len(days) > _MAX_LISTED_DAYS:
        return existing
    date_literals = ", ".join(f"DATE'{day}'" for day in days if day) or "NULL"
    return existing.filter(
        f"day IN ({date_literals}) OR (day IS NULL AND {None in days})"
    )
