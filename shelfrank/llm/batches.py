"""Process rows with long texts in Python using size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfrank.llm.kernels.texts import split_batches_by_bytes


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    column: str = "text",
    size: int = 8 << 20,
) -> DataFrame:
    """Apply ``func`` to batches holding about ``size`` bytes of ``column``.

    Python workers are reused across tasks, so unused Arrow memory is released after each partition.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(func, split_batches_by_bytes(batches, size, column))
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)
