"""Shared streaming job infrastructure: output folder, checkpointing, disk-backed state and exactly-once writes.

No job sets a watermark, because events can arrive days late and must still be counted. State is
therefore retained indefinitely, in RocksDB rather than on the heap.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfrank.sources.commits import KeyedTable
from shelfrank.workspace import materialize, scratch_scope, task_slots

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Lower bound on shuffle partitions, since a cluster may have almost no executors when a stream first starts.
_MIN_CLUSTER_PARTITIONS = 256


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and output in ``folder`` and resume on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the job's transformation and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed micro-batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # The number of state partitions is fixed at the first start, and adaptive query execution cannot change it.
        min_partitions = (
            1
            if self.spark.sparkContext.master.startswith("local")
            else _MIN_CLUSTER_PARTITIONS
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                max(task_slots(self.spark), min_partitions)
            )
        }
        with _use_default_conf(self.spark, _STATE_STORE_CONF | shuffle_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the output table."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> DataStreamWriter:
        """Materialize each micro-batch and pass it to ``handler`` with a batch ID that is stable across replays.

        The materialized table is read in the job's own session, where adaptive query execution applies.
        It is deleted after the batch, along with any other scratch tables created for that batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(materialize(batch_df, self.spark), str(batch_id))

        return stream.writeStream.foreachBatch(process_batch)


def upsert_into(table: KeyedTable, aggregate: DataFrame) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregate into ``table``, with one commit per micro-batch."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if str(batch_id) in table.names():
            # An already committed batch must still run on replay, or the state store would miss its updates.
            updates.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                table.upsert(updates, str(batch_id))

    return aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch)


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Nulls compare as equal.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled
    to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_cols)).append_column(
                "position", pa.array(np.arange(batch.num_rows))
            )
            first_positions = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("position", "min")]
            )
            yield batch.take(first_positions["position_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )


@contextmanager
def _use_default_conf(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query started in the block inherits them."""
    missing = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)
