"""Pack count and hash arrays into binary rows, cutting shuffle size from tens of bytes per entry to a few."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

SHARD = None
MESSAGE_SCHEMA = "row int, col int, part string, data binary, total long"
_ARROW_TYPES = (pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.int64())


class GridMessage(NamedTuple):
    """Packed arrays addressed to a grid cell, a whole row (``col`` is None) or a whole column (``row`` is None).

    An address receives each named ``part`` once, plus any number of ``SHARD`` messages carrying its input.
    """

    row: int | None
    col: int | None
    part: str | None
    data: bytes
    total: int = 0


class Inbox:
    """The messages for one grid address. Named parts must come first and are buffered; shards are streamed."""

    def __init__(
        self, row: int | None, col: int | None, messages: Iterator[GridMessage]
    ) -> None:
        self.row = row
        self.col = col
        self._parts = {}
        self._shares = iter(())
        for message in messages:
            if message.part is SHARD:
                self._shares = chain([message], messages)
                break
            self._parts[message.part] = message.data

    @classmethod
    def of_each_place(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Inbox]:
        """Yield one inbox per grid address. The batches must be sorted by address and part."""
        rows = (
            row
            for batch in batches
            for row in zip(*batch.select(GridMessage._fields).columns)
        )
        messages = (GridMessage(*(value.as_py() for value in row)) for row in rows)
        return (
            cls(*address, group)
            for address, group in groupby(
                messages, lambda message: (message.row, message.col)
            )
        )

    def shares(self) -> Iterator[list[np.ndarray]]:
        """Yield the unpacked arrays of each shard. Shards can be consumed only once."""
        return (unpack(message.data) for message in self._shares)

    def one(self, part: str) -> np.ndarray:
        """Return the array for a named part, or an empty array if the part is missing."""
        return (
            unpack(self._parts[part])[0]
            if part in self._parts
            else np.empty(0, np.int64)
        )


def to_batch(messages: Iterable[GridMessage]) -> pa.RecordBatch:
    messages = list(messages)
    columns = [
        pa.array([message[i] for message in messages], arrow_type)
        for i, arrow_type in enumerate(_ARROW_TYPES)
    ]
    return pa.record_batch(columns, list(GridMessage._fields))


def pack(*arrays: np.ndarray) -> bytes:
    """Compress 64-bit integer arrays one byte plane at a time, omitting all-zero high-order planes."""
    arrays = [
        np.ascontiguousarray(values, np.int64).view(np.uint64) for values in arrays
    ]
    shapes = [
        (len(values), (int(values.max(initial=0)).bit_length() + 7) // 8)
        for values in arrays
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        compressor.compress(
            bytes([len(arrays)]) + np.array(shapes, np.uint32).tobytes()
        )
    ]
    for values, (_, width) in zip(arrays, shapes):
        for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
            chunks += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, compressor.flush()])


def unpack(data: bytes | pa.Buffer) -> list[np.ndarray]:
    raw = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(data), np.uint8
    )
    arrays, offset = [], 1 + 8 * int(raw[0])
    for length, width in raw[1:offset].view(np.uint32).reshape(-1, 2).tolist():
        planes = np.zeros((length, 8), np.uint8)
        for byte_index in range(width):
            planes[:, byte_index], offset = (
                raw[offset : offset + length],
                offset + length,
            )
        arrays.append(planes.view(np.int64).ravel())
    return arrays


def unpack_all(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Unpack a batch of shards with the same layout and concatenate their corresponding arrays."""
    return list(
        map(np.concatenate, zip(*(unpack(data.as_buffer()) for data in batch["data"])))
    )
