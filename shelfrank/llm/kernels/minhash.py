"""Shingling, MinHash signatures and an inverted-index similarity join within one tile of documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import chunk_slices, to_matrix
from shelfrank.llm.kernels.texts import hash_words, concat_ranges, mix64

# Shingles per chunk, sized to stay in the CPU cache while all hash functions are applied.
_CACHED_SHINGLES = 1 << 15


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    word_hashes, n_words = hash_words(texts)
    lengths = np.where(n_words > 0, np.maximum(n_words, shingle_size), 0)
    starts = np.cumsum(lengths) - lengths
    padded_hashes = np.zeros(lengths.sum() + shingle_size, np.uint64)
    padded_hashes[concat_ranges(starts, n_words)] = word_hashes
    shingles = padded_hashes
    for offset in range(1, shingle_size):
        shingles = mix64(shingles[:-1]) + padded_hashes[offset:]
    ends = starts + np.maximum(lengths - shingle_size + 1, 0)
    return [
        _distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def minhash_signatures(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Compute each set's MinHash signature, using one odd multiplier per hash function."""
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1
    shingles = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    signatures = np.full((len(sets), n_hashes), np.iinfo(np.uint64).max)
    for chunk in chunk_slices(len(shingles), _CACHED_SHINGLES):
        set_starts = np.flatnonzero(np.diff(set_ids[chunk], prepend=-1))
        chunk_minima = np.stack(
            [
                np.minimum.reduceat(shingles[chunk] * multiplier, set_starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        rows = set_ids[chunk][set_starts]
        signatures[rows] = np.minimum(signatures[rows], chunk_minima)
    return signatures.view(np.int64)


def cluster_tile(
    tile: pa.Table, shingle_size: int, threshold_pct: int, min_collisions: int
) -> np.ndarray:
    """Label a tile's rows by connected component, using verified near-duplicate pairs as edges.

    Rows flagged ``attached`` start in one cluster. Each row flagged ``probes`` finds candidates by
    merging the posting lists of its ``prefix``. The long posting lists of its other MinHash values
    are skipped; those collisions are counted from the signatures, for candidates only. Candidates
    already in the row's cluster are also skipped, so a group of near-duplicates costs about one set
    comparison per row.
    """
    shingle_index = _ShingleIndex(
        shingle_sets(tile["text"].combine_chunks(), shingle_size)
    )
    signatures = to_matrix(tile["signature"], dtype=np.int64)
    prefixes = pc.list_flatten(tile["prefix"]).to_numpy()
    prefix_offsets = np.cumulative_sum(
        pc.list_value_length(tile["prefix"]).to_numpy(), include_initial=True
    )
    order = np.argsort(prefixes)
    postings = np.repeat(np.arange(len(tile)), np.diff(prefix_offsets))[order]
    list_starts, list_ends = (
        np.searchsorted(prefixes[order], prefixes, side) for side in ("left", "right")
    )

    labels = np.where(tile["attached"].to_numpy(), -1, np.arange(len(tile)))
    unprobed = np.ones(len(tile), bool)
    for row in np.flatnonzero(tile["probes"].to_numpy()):
        row_slice, unprobed[row] = (
            slice(prefix_offsets[row], prefix_offsets[row + 1]),
            False,
        )
        prefix_hits = np.bincount(
            postings[
                concat_ranges(
                    list_starts[row_slice],
                    list_ends[row_slice] - list_starts[row_slice],
                )
            ],
            minlength=len(tile),
        )
        candidates = np.flatnonzero(
            (prefix_hits > 0) & unprobed & (labels != labels[row])
        )
        collisions = (signatures[candidates] == signatures[row]).sum(axis=1)
        signature_matches = candidates[collisions >= min_collisions]
        if len(signature_matches) and len(
            verified := shingle_index.similar(row, signature_matches, threshold_pct)
        ):
            labels[np.isin(labels, labels[verified])] = labels[row]
    return labels


class _ShingleIndex:
    """A tile's shingle sets, dictionary-encoded for vectorized one-to-many intersection."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        unique_shingles, self._numbers = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._sizes = np.array(list(map(len, sets)))
        self._marked_by = np.full(len(unique_shingles), -1, np.int32)
        self._starts = self._sizes.cumsum() - self._sizes

    def similar(
        self, row: int, candidates: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to ``row`` is at least ``threshold_pct`` percent."""
        row_size = self._sizes[row]
        candidate_sizes = self._sizes[candidates]
        self._marked_by[self._numbers[self._starts[row] :][:row_size]] = row
        is_shared = (
            self._marked_by[
                self._numbers[concat_ranges(self._starts[candidates], candidate_sizes)]
            ]
            == row
        )
        n_shared = np.add.reduceat(
            is_shared, candidate_sizes.cumsum() - candidate_sizes
        )
        return candidates[
            100 * n_shared >= threshold_pct * (row_size + candidate_sizes - n_shared)
        ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
