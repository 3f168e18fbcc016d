"""Append-only streaming jobs that validate event lines and deduplicate cart events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfrank.jobs import ingestion
from shelfrank.operators.cleaning import CART_KEY
from shelfrank.sources import schemas
from shelfrank.sources.event_files import filter_data_lines
from shelfrank.streaming.base import StreamJob, deduplicate_stream


class IngestEventsJob(StreamJob):
    """Ingests a stream of (file_name, line_no, line) into an event table and quarantines invalid lines."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Repartition so that late-arriving lines do not make every task write a file for every day.
        routed = ingestion.route_lines(filter_data_lines(stream)).repartitionByRange(
            *ingestion.PARTITION_COLUMNS, "file_name", "line_no"
        )
        sink = routed.writeStream.format("parquet").option(
            "path", f"{self.folder}/lines"
        )
        return sink.partitionBy(*ingestion.PARTITION_COLUMNS)

    def read(self) -> DataFrame:
        return ingestion.select_events(self._lines()).drop("day")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return ingestion.select_quarantined(self._lines())

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(schemas.VALIDATED_LINES).parquet(
            f"{self.folder}/lines"
        )


class DeduplicateCartsJob(StreamJob):
    """Appends one cart event per product, user and session, as soon as the first one arrives."""

    SCHEMA = StructType(
        [schemas.EVENTS[name] for name in (*CART_KEY, "event_time", "price")]
    )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        carts = deduplicate_stream(
            stream.filter("event_type = 'cart'").select(self.SCHEMA.names), CART_KEY
        )
        return carts.writeStream.format("parquet").option(
            "path", f"{self.folder}/carts"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/carts")
