"""Incrementally maintain the top-k matches for a block of queries over a stream of item blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from shelfrank.kernels.matches import Matches
from shelfrank.kernels.scans import VectorBlock, scan_top_k


class TopKAccumulator:
    """Tracks each query's ``top_k`` matches, starting from ``initial_matches`` and the score thresholds in ``floors``.

    ``query_filter`` takes a cell, a block of its items and the current thresholds, and selects the queries to scan.
    """

    def __init__(
        self,
        queries: VectorBlock,
        top_k: np.ndarray,
        floors: np.ndarray,
        initial_matches: Matches,
        query_filter: Callable[[int, VectorBlock, np.ndarray], np.ndarray],
        by_distance: bool,
    ):
        self.queries = queries
        self.wanted = top_k
        self._floors = floors
        self._may_gain = query_filter
        self._by_distance = by_distance
        self._found, self._unsorted = [initial_matches], 0

    def offer(self, cell: int, items: VectorBlock) -> None:
        active_idx = np.flatnonzero(self._may_gain(cell, items, self._floors))
        top_k = self.wanted[active_idx]
        floors = self._floors[active_idx]
        new_matches = scan_top_k(
            self.queries.take(active_idx), items, top_k, floors, self._by_distance
        )
        if len(new_matches.ids):
            self._found.append(
                new_matches._replace(queries=active_idx[new_matches.queries])
            )
            self._unsorted += len(new_matches.ids)
        # Sorting cost grows with the total list length, so defer it until enough new matches are buffered.
        if 3 * self._unsorted > self.wanted.sum():
            self.settle()

    def settle(self) -> Matches:
        """Merge buffered matches into each query's top k, update the thresholds and return the sorted matches."""
        matches = (
            Matches.joined(self._found).best(self.wanted)
            if self._unsorted
            else self._found[0]
        )
        self._found, self._unsorted = [matches], 0
        self._floors = np.maximum(self._floors, matches.floors(self.wanted))
        return matches
