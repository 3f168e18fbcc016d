"""Exact top-k search where each task buffers the smaller side (top-k lists or items) and streams the other.

In high dimensions, an exact search probes a large fraction of the cells. Sending every query to each cell
and returning a list per cell shuffles far more data than sending the items once to thousands of queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.kernels.arrays import split_batches
from shelfrank.kernels.scans import VectorBlock
from shelfrank.kernels.sweeps import TopKAccumulator
from shelfrank.operators.tiles import (
    MATCH_SCHEMA,
    PACKED_LIST_SCHEMA,
    merge_packed_lists,
    unpack_lists,
)
from shelfrank.settings import SearchLimits
from shelfrank.workspace import task_slots

_ENTRIES_AT_ONCE = 1 << 18
_PIECES_PER_PASS = 4
_BLOCK_ROWS = 10_000
_BLOCK_KEY = ["task", "cell"]

# Approximate sizes of a query vector and of a compressed item, measured in top-k list entries.
_VECTOR_ENTRIES = 8
_ITEM_ENTRIES = 4

# Called once per task. Returns a factory that builds an accumulator from a batch of queries and a flag
# indicating whether this is the first task assigned to those queries.
ListOpener = Callable[[], Callable[[pa.RecordBatch, bool], TopKAccumulator]]


def scan_top_k(
    queries: DataFrame,
    items: DataFrame,
    make_factory: ListOpener,
    limits: SearchLimits,
    packed: bool,
) -> DataFrame:
    """Return each query's top ``wanted`` items, as packed lists if ``packed`` or else as ``MATCH_SCHEMA`` rows.

    Each task scans up to roughly ``sweep_rows`` items, block by block in ``cell`` order. Items are sharded
    and the partial lists merged only if the items exceed that limit, or if the lists are ``packed`` and
    smaller than the item replicas that sharding avoids.

    With few queries, a task holds their lists in memory, up to roughly ``task_entries`` entries. With many,
    it buffers the compressed items instead and processes successive groups of queries until their lists
    exceed the items in size, so replicating the items never costs more than the output. Both inputs are
    read twice, so they should be cheap to read.
    """
    query_count, total_entries = queries.agg(
        F.count("*"), F.coalesce(F.sum(F.col("wanted") + _VECTOR_ENTRIES), F.lit(1))
    ).first()
    min_partitions = min(
        task_slots(queries.sparkSession),
        math.ceil(total_entries / _ENTRIES_AT_ONCE * 8),
    )
    item_count = items.count()
    query_batch_size = _ENTRIES_AT_ONCE * query_count // total_entries
    item_shards = max(1, math.ceil(item_count / limits.sweep_rows))
    if packed:
        # Items are replicated per query partition and lists per item shard. The total is smallest when both sizes are equal.
        item_shards = max(
            item_shards,
            min(
                min_partitions,
                round(
                    math.sqrt(
                        min_partitions * _ITEM_ENTRIES * item_count / total_entries
                    )
                ),
            ),
        )
        min_partitions = math.ceil(min_partitions / item_shards)
    shard_entries = _ITEM_ENTRIES * item_count / item_shards
    buffer_items = total_entries > min_partitions * shard_entries
    task_entries = (
        max(limits.task_entries, 2 * shard_entries)
        if buffer_items
        else limits.task_entries
    )
    query_partitions = max(min_partitions, math.ceil(total_entries / task_entries))
    # Unpacking in a separate step would require a second Python worker per task.
    emit_rows = not packed and item_shards == 1

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        create_accumulator = make_factory()
        accumulators = []
        buffered_blocks = []

        def scan_blocks(blocks: Iterable[tuple[int, pa.Buffer]]) -> None:
            for cell, payload in blocks if accumulators else ():
                block = VectorBlock.of(pa.ipc.open_stream(payload).read_all())
                for accumulator in accumulators:
                    accumulator.offer(cell, block)

        def flush_results() -> Iterator[pa.RecordBatch]:
            scan_blocks(buffered_blocks)
            while accumulators:
                accumulator = accumulators.pop()
                matches = accumulator.settle()
                query_ids = accumulator.queries.ids
                yield (
                    matches.rows(query_ids)
                    if emit_rows
                    else matches.pack(query_ids, accumulator.wanted)
                )

        for batch in batches:
            cell_payloads = zip(batch["cell"].to_pylist(), batch["block"])
            blocks = [
                (cell, payload.as_buffer())
                for cell, payload in cell_payloads
                if payload.is_valid
            ]
            if buffer_items:
                buffered_blocks.extend(blocks)
            for query_batch in split_batches(
                [batch.drop_columns("block").filter(batch["block"].is_null())],
                query_batch_size,
            ):
                accumulators.append(
                    create_accumulator(
                        query_batch, query_batch["task"][0].as_py() < query_partitions
                    )
                )
                if buffer_items and len(accumulators) == _PIECES_PER_PASS:
                    yield from flush_results()
            if not buffer_items:
                scan_blocks(blocks)
        yield from flush_results()

    query_tasks = f"sequence(int(pmod(xxhash64(id), {query_partitions})), {query_partitions * item_shards - 1}, {query_partitions})"
    blocks = _pack_item_blocks(
        items.withColumn(
            "task",
            F.expr(f"int(pmod(xxhash64(id), {item_shards})) * {query_partitions}"),
        )
    )
    blocks = blocks.withColumn(
        "task", F.expr(f"explode(sequence(task, task + {query_partitions - 1}))")
    )
    task_inputs = queries.withColumn(
        "task", F.expr(f"explode({query_tasks})")
    ).unionByName(blocks, allowMissingColumns=True)
    buffered_side_first = (
        F.asc_nulls_last("cell") if buffer_items else F.asc_nulls_first("cell")
    )
    partitioned = task_inputs.repartitionById(
        query_partitions * item_shards, "task"
    ).sortWithinPartitions(buffered_side_first)
    matches = partitioned.mapInArrow(
        search_partition, MATCH_SCHEMA if emit_rows else PACKED_LIST_SCHEMA
    )
    if item_shards == 1:
        return matches
    return (
        merge_packed_lists(matches)
        if packed
        else unpack_lists(merge_packed_lists(matches))
    )


def _pack_item_blocks(items: DataFrame) -> DataFrame:
    """Serialize items by task and cell into (task, cell, block) rows. Blocks are compressed once, before replication."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in split_batches(batches, _BLOCK_ROWS):
            boundaries = (
                np.flatnonzero(
                    np.diff(batch["task"].to_numpy())
                    | np.diff(batch["cell"].to_numpy())
                )
                + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                group = batch[start:stop].drop_columns(_BLOCK_KEY)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, group.schema, options=options) as writer:
                    writer.write(group)
                block = pa.array([sink.getvalue().to_pybytes()])
                yield batch.select(_BLOCK_KEY).slice(start, 1).append_column(
                    "block", block
                )

    sorted_items = items.repartitionByRange(*_BLOCK_KEY, "id").sortWithinPartitions(
        _BLOCK_KEY
    )
    return sorted_items.mapInArrow(pack_partition, "task int, cell int, block binary")
