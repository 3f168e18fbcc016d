"""Truncate and merge ranked match lists, and serialize each list to a single value for shuffling."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_ENTRY = np.dtype([("id", np.int64), ("score", np.float64)])


class Matches(NamedTuple):
    """Parallel arrays holding each match's query index within its block, item id and score (higher is better)."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Matches]) -> Matches:
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> Matches:
        """Deserialize a batch produced by ``pack``, which has one row per query."""
        packed = batch["matches"].to_pylist()
        entries = np.frombuffer(b"".join(packed), _ENTRY)
        sizes = [len(value) // _ENTRY.itemsize for value in packed]
        return cls(
            np.repeat(np.arange(len(packed)), sizes), entries["id"], entries["score"]
        )

    def pack(self, query_ids: np.ndarray, top_k: np.ndarray) -> pa.RecordBatch:
        """Serialize to one (id, wanted, floor, matches) row per query that has matches. The matches must be sorted."""
        entries = np.empty(len(self.ids), _ENTRY)
        entries["id"], entries["score"] = self.ids, self.scores
        query_idx, starts = np.unique(self.queries, return_index=True)
        packed = pa.array(
            [part.tobytes() for part in np.split(entries, starts)[1:]], pa.binary()
        )
        columns = [
            query_ids[query_idx],
            top_k[query_idx],
            self.floors(top_k)[query_idx],
            packed,
        ]
        return pa.record_batch(columns, ["id", "wanted", "floor", "matches"])

    def rows(self, query_ids: np.ndarray) -> pa.RecordBatch:
        """Return one (id, product_id, score, rank) row per match. The matches must be sorted."""
        columns = [query_ids[self.queries], self.ids, self.scores, self.ranks()]
        return pa.record_batch(columns, ["id", "product_id", "score", "rank"])

    def take(self, index: np.ndarray) -> Matches:
        return Matches(*(values[index] for values in self))

    def ranks(self) -> np.ndarray:
        """Return each match's 1-based rank within its query. The matches must be sorted."""
        return positions_within_groups(self.queries) + 1

    def floors(self, top_k: np.ndarray) -> np.ndarray:
        """Return each query's score threshold: its k-th best score, or -inf if it has fewer than ``top_k`` matches."""
        floors = np.full(len(top_k), -np.inf)
        is_kth = self.ranks() == top_k[self.queries]
        floors[self.queries[is_kth]] = self.scores[is_kth]
        return floors

    def best(self, top_k: np.ndarray) -> Matches:
        """Return each query's ``top_k`` matches, sorted by descending score to nine decimal places, then ascending id."""
        # Two single-key sorts plus a third over only the ties are faster than one three-key sort.
        unique_scores, score_ranks = np.unique(
            -np.rint(self.scores * 1e9), return_inverse=True
        )
        sort_keys = self.queries * len(unique_scores) + score_ranks
        order = np.argsort(sort_keys)
        tied_with_next = np.flatnonzero(np.diff(sort_keys[order]) == 0)
        tied = np.union1d(tied_with_next, tied_with_next + 1)
        order[tied] = order[tied][
            np.lexsort((self.ids[order[tied]], sort_keys[order[tied]]))
        ]
        queries = self.queries[order]
        return self.take(order[positions_within_groups(queries) < top_k[queries]])

    def others(self, query_ids: np.ndarray, k: int) -> Matches:
        """Return each query's first ``k`` matches, excluding self-matches."""
        non_self = self.take(self.ids != query_ids[self.queries])
        return non_self.take(non_self.ranks() <= k)


def merge_match_lists(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge packed match lists by query id. The result is sorted by id."""
    ids, first_idx, query_idx = np.unique(
        batch["id"].to_numpy(), return_index=True, return_inverse=True
    )
    matches = Matches.unpack(batch)
    top_k = batch["wanted"].to_numpy()[first_idx]
    return (
        matches._replace(queries=query_idx[matches.queries])
        .best(top_k)
        .pack(ids, top_k)
    )


def positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group. ``group_ids`` must be sorted."""
    sizes = np.bincount(group_ids)
    return (np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]).astype(
        np.int32
    )
