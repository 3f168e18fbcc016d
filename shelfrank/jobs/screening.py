"""Quarantine events from anomalous accounts so that they do not distort training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfrank.operators.joins import prepare_lookup, join_skewed
from shelfrank.operators.screening import classify_accounts
from shelfrank.settings import ScreeningConfig
from shelfrank.sources import folders
from shelfrank.workspace import scratch_scope, write_table


@dataclass(frozen=True)
class ScreenedLog:
    """Persisted account verdicts, events from ordinary accounts and guests, and quarantined events with verdicts."""

    accounts: DataFrame
    events: DataFrame
    quarantine: DataFrame


@scratch_scope()
def screen_log(
    events: DataFrame, output_dir: str, screening: ScreeningConfig = ScreeningConfig()
) -> ScreenedLog:
    """Classify all accounts and write the event log partitioned by ``verdict``.

    A single write ensures that every row lands in exactly one partition. The partition
    ``events/verdict=ordinary`` is the screened log, with the same columns as ``events``.
    """
    spark = events.sparkSession
    accounts_path = f"{output_dir}/accounts.parquet"
    events_path = f"{output_dir}/events"
    folders.require_absent(spark, accounts_path, events_path)
    accounts = write_table(classify_accounts(events, screening), accounts_path)
    flagged_accounts = prepare_lookup(
        accounts.filter("verdict != 'ordinary'").select("user_id", "verdict")
    )
    labelled_events = join_skewed(events, flagged_accounts, "user_id", "left").fillna(
        {"verdict": "ordinary"}
    )
    labelled_events.write.partitionBy("verdict").parquet(events_path)

    stored_events = spark.read.schema(
        StructType(list(events.schema)).add("verdict", "string")
    ).parquet(events_path)
    screened_events = stored_events.filter("verdict = 'ordinary'").drop("verdict")
    return ScreenedLog(
        accounts, screened_events, stored_events.filter("verdict != 'ordinary'")
    )
