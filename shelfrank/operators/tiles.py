"""Cogroup query and item vectors into tiles of bounded size, and merge the per-tile matches.

A query's matches stay packed in one row until the search completes, so shuffles and materialized
tables hold one row per list instead of one row per match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfrank.functions.columns import named
from shelfrank.kernels.arrays import split_batches
from shelfrank.kernels.matches import Matches, merge_match_lists
from shelfrank.kernels.scans import VectorBlock, scan_top_k
from shelfrank.settings import SearchLimits
from shelfrank.workspace import materialize

PACKED_LIST_SCHEMA = "id bigint, wanted bigint, floor double, matches binary"
MATCH_SCHEMA = "id bigint, product_id bigint, score double, rank int"

_TILE_KEY = ("cell", "item_part", "query_part")


def apply_to_tiles(
    queries: DataFrame,
    items: DataFrame,
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    limits: SearchLimits,
) -> DataFrame:
    """Apply ``tile_func`` to the items in each ``cell`` and the queries whose ``cells`` contain it.

    If a cell has too many items or queries, that side is hash-partitioned by id and the other side is
    replicated to each partition. Both inputs are read twice, so they should be materialized.
    """
    probes = queries.withColumn("cell", F.explode("cells")).drop("cells")
    partition_count_expr = f"int(ceil(count(*) / {limits.tile_rows}))"
    partition_counts = items.groupBy("cell").agg(
        *named(item_parts=partition_count_expr)
    )
    partition_counts = partition_counts.join(
        probes.groupBy("cell").agg(*named(query_parts=partition_count_expr)), "cell"
    )
    # Safe to broadcast: there is one row per cell, and every caller bounds the number of cells.
    partition_counts = F.broadcast(materialize(partition_counts))

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        partition_expr = f"int(pmod(xxhash64(id), {side}_parts)) AS {side}_part"
        replication_expr = (
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part"
        )
        # Alias the columns to avoid ambiguous references when both sides come from the same table.
        aliased_columns = [f"{column} AS {column}" for column in df.columns]
        return (
            df.join(partition_counts, "cell")
            .selectExpr(*aliased_columns, partition_expr, replication_expr)
            .groupBy(*_TILE_KEY)
        )

    return (
        group_by_tile(probes, "query", "item")
        .cogroup(group_by_tile(items, "item", "query"))
        .applyInArrow(tile_func, schema)
    )


def scan_tiles(
    queries: DataFrame, items: DataFrame, limits: SearchLimits, by_distance: bool
) -> DataFrame:
    """Return a packed list per query and tile of the top ``wanted`` items that meet the query's ``floor`` threshold."""

    def scan_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        query_block = VectorBlock.of(query_table)
        k_per_query = query_table["wanted"].to_numpy()
        matches = scan_top_k(
            query_block,
            VectorBlock.of(item_table),
            k_per_query,
            query_table["floor"].to_numpy(),
            by_distance,
        )
        return pa.table(matches.pack(query_block.ids, k_per_query))

    return apply_to_tiles(queries, items, scan_tile, PACKED_LIST_SCHEMA, limits)


def merge_packed_lists(packed_lists: DataFrame) -> DataFrame:
    """Combine each query's packed lists into one, using a streaming merge."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_batches(batches):
            merged = merge_match_lists(pa.concat_batches([*pending, batch])).cast(
                batch.schema
            )
            yield merged[:-1]
            pending = [merged[-1:]]
        yield from pending

    return (
        packed_lists.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(merge_partition, PACKED_LIST_SCHEMA)
    )


def unpack_lists(packed_lists: DataFrame, others: int | None = None) -> DataFrame:
    """Unpack lists into ``MATCH_SCHEMA`` rows. If ``others`` is set, drop self-matches and keep at most that many per query."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            query_ids = batch["id"].to_numpy()
            matches = Matches.unpack(batch)
            yield (
                matches if others is None else matches.others(query_ids, others)
            ).rows(query_ids)

    return packed_lists.select("id", "matches").mapInArrow(
        unpack_partition, MATCH_SCHEMA
    )
