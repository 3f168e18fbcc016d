"""Conversions between Arrow columns, NumPy matrices and compact binary encodings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int = 0, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix. ``width`` is needed only if there are no rows."""
    values = (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    )
    return values.reshape(
        len(lists), len(values) // len(lists) if len(lists) else width
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def single_row_batch(
    values: Iterable[int | bytes], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a single-row record batch without copying its binary values."""

    def to_array(value: int | bytes, data_type: pa.DataType) -> pa.Array:
        if data_type != pa.binary():
            return pa.array([value], data_type)
        offsets = np.array([0, len(value)], np.int32)
        return pa.Array.from_buffers(
            data_type, 1, [None, pa.py_buffer(offsets), pa.py_buffer(value)]
        )

    return pa.record_batch(list(map(to_array, values, schema.types)), schema=schema)


def delta_encode(values: np.ndarray) -> bytes:
    """Delta-encode and byte-shuffle mostly increasing integers, producing long runs of zeros that compress well."""
    return (
        np.diff(values.astype(np.int64), prepend=0)
        .view(np.uint8)
        .reshape(-1, 8)
        .T.tobytes()
    )


def delta_decode(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(packed, np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view(np.int64)
        .cumsum()
    )


def pack_sparse(matrix: np.ndarray) -> bytes:
    """Serialize a matrix as its nonzero values, byte-shuffled so that exponents compress, then a bitmap of their positions."""
    nonzero_mask = matrix != 0
    values = (
        matrix.take(np.flatnonzero(nonzero_mask))
        .view(np.uint8)
        .reshape(-1, matrix.itemsize)
    )
    return b"".join([np.ascontiguousarray(values.T).ravel(), np.packbits(nonzero_mask)])


def unpack_sparse(packed: bytes, rows: int, width: int, dtype: type) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8)
    matrix = np.zeros((rows, width), dtype)
    values, bitmap = np.split(raw, [len(raw) - (matrix.size + 7) // 8])
    values = np.stack(list(values.reshape(matrix.itemsize, -1)), axis=1)
    matrix.put(np.flatnonzero(np.unpackbits(bitmap).view(bool)), values.view(dtype))
    return matrix


def chunk_slices(count: int, chunk_size: int) -> Iterator[slice]:
    """Split ``range(count)`` into slices of at most ``chunk_size`` elements."""
    chunk_size = max(chunk_size, 1)
    return (slice(start, start + chunk_size) for start in range(0, count, chunk_size))


def split_batches(
    batches: Iterable[pa.RecordBatch], rows: int = 512
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones, for operations that expand each row into a long list."""
    return (
        batch[chunk] for batch in batches for chunk in chunk_slices(len(batch), rows)
    )
