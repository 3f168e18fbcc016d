"""Vectorised batching, tokenization and hashing of Arrow text arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfrank.kernels.arrays import chunk_slices

_CACHED_WORDS = 1 << 14
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch after every row where the cumulative size of ``column`` reaches a new multiple of ``target_bytes``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.unique(
            (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
        )[1].tolist()
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased, whitespace-delimited words and the word count of each text."""
    lowercased = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())).fill_null(""), "", " "
    )
    text_offsets = np.frombuffer(lowercased.buffers()[1], np.int32, len(texts) + 1)
    data = np.append(
        np.frombuffer(lowercased.buffers()[2], np.uint8, text_offsets[-1]),
        np.full(8, ord(" "), np.uint8),
    )
    is_whitespace = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    word_boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    byte_windows = np.ndarray(len(data) - 7, np.uint64, data, strides=1)
    hashes = np.empty(len(starts), np.uint64)
    for chunk in chunk_slices(len(starts), _CACHED_WORDS):
        hashes[chunk] = _hash_bytes(
            byte_windows, starts[chunk], ends[chunk] - starts[chunk]
        )
    return hashes, np.diff(word_boundaries.searchsorted(text_offsets)) // 2


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _hash_bytes(
    byte_windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges, given the 8-byte window at every offset. Each block is mixed with the remaining length."""

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = byte_windows[offsets] & _BYTE_MASKS.take(remaining, mode="clip")
        return mix64(mix64(blocks) + remaining.view(np.uint64))

    hashes = hash_blocks(starts, lengths)
    multi_block_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[multi_block_idx] - 1) // 8
    range_idx = np.repeat(multi_block_idx, n_extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    np.add.at(
        hashes,
        range_idx,
        hash_blocks(
            starts[range_idx] + block_offsets, lengths[range_idx] - block_offsets
        ),
    )
    return hashes
