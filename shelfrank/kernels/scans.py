"""Top-k search for a block of query vectors over a block of item vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import chunk_slices, to_matrix
from shelfrank.kernels.matches import Matches, positions_within_groups

# Scores within this margin may tie at nine decimal places; ties go to the smaller id.
TIE_MARGIN = 2e-9

# Scores below this round to 0 at nine decimal places.
NEGLIGIBLE = 4e-10

_SCORE_BATCH_SIZE = 1 << 22
_RESCORE_BATCH_SIZE = 1 << 13

# Subtracted from the score to mask out items that share no bucket with the query.
_MASK_PENALTY = np.float32(1e30)


class VectorBlock(NamedTuple):
    """Vectors with their ids and, when searching a hash index, their buckets."""

    ids: np.ndarray
    vectors: np.ndarray
    buckets: np.ndarray | None

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> VectorBlock:
        buckets = None
        if "buckets" in rows.schema.names:
            buckets = to_matrix(rows["buckets"], dtype=np.int64)
            buckets = np.asfortranarray(
                buckets, np.min_scalar_type(-1 - np.abs(buckets).max(initial=0))
            )
        return cls(rows["id"].to_numpy(), to_matrix(rows["vector"]), buckets)

    def take(self, index: np.ndarray | slice) -> VectorBlock:
        return VectorBlock(
            *(None if values is None else values[index] for values in self)
        )


def scan_top_k(
    queries: VectorBlock,
    items: VectorBlock,
    top_k: np.ndarray,
    floors: np.ndarray,
    by_distance: bool,
) -> Matches:
    """Return each query's ``top_k`` items that meet its threshold in ``floors``, by dot product or negative distance.

    A single-precision matrix product prefilters the items. Only those that meet the threshold,
    allowing for rounding error, are rescored exactly.
    """
    if not len(queries.ids) or not len(items.ids):
        return Matches.joined([])
    left, right, thresholds, margins = (
        _prepare_distance_scan if by_distance else _prepare_dot_product_scan
    )(queries.vectors, items.vectors, floors)
    left = left.astype(np.float32)
    right = np.ascontiguousarray(right.T, dtype=np.float32)

    results = []
    for chunk in chunk_slices(len(left), _SCORE_BATCH_SIZE // len(items.ids)):
        approx_scores = left[chunk] @ right
        if items.buckets is not None:
            approx_scores -= (
                _shares_no_bucket(queries.buckets[chunk], items.buckets) * _MASK_PENALTY
            )
        is_candidate = _meets_threshold(
            approx_scores, thresholds[chunk], margins[chunk]
        )
        if np.count_nonzero(is_candidate) > top_k[chunk].sum():
            is_candidate = _meets_threshold(
                approx_scores,
                np.maximum(
                    thresholds[chunk], _top_k_lower_bound(approx_scores, top_k[chunk])
                ),
                margins[chunk],
            )
        rows, columns = np.divmod(np.flatnonzero(is_candidate), approx_scores.shape[1])
        rows, scores = rows + chunk.start, np.empty(len(rows))
        for rescore_chunk in chunk_slices(len(rows), _RESCORE_BATCH_SIZE):
            query_vectors = queries.vectors[rows[rescore_chunk]]
            item_vectors = items.vectors[columns[rescore_chunk]]
            scores[rescore_chunk] = (
                -np.linalg.norm(query_vectors - item_vectors, axis=1)
                if by_distance
                else _row_dots(query_vectors, item_vectors)
            )
        results.append(Matches(rows, items.ids[columns], scores).best(top_k))
    return Matches.joined(results)


class NormSortedItems(NamedTuple):
    """Items sorted by descending norm for dot product search, plus the lowest-id items for tie-breaking."""

    items: VectorBlock
    copy_numbers: np.ndarray
    lowest_ids: VectorBlock

    @classmethod
    def of(cls, items: VectorBlock, lowest_ids: VectorBlock) -> NormSortedItems:
        items = items.take(
            np.lexsort((items.ids, -np.linalg.norm(items.vectors, axis=1)))
        )
        is_new_vector = (items.vectors != np.roll(items.vectors, 1, axis=0)).any(axis=1)
        return cls(
            items,
            positions_within_groups(np.cumsum(is_new_vector)),
            lowest_ids.take(np.argsort(lowest_ids.ids)),
        )

    def best_for(self, queries: VectorBlock, top_k: np.ndarray) -> Matches:
        """Return each query's ``top_k`` matches by dot product.

        A dot product is at most the product of the norms, so a query stops early once the
        remaining norms are too small to reach its top k. Large groups of ties are resolved without
        scanning them: duplicates of a vector beyond the largest k are skipped, and a query whose
        scores all round to 0 at nine decimal places gets the lowest ids.
        """
        is_eligible = self.copy_numbers < top_k.max()
        items = self.items if is_eligible.all() else self.items.take(is_eligible)
        if not len(items.ids):
            return Matches.joined([])
        query_norms = np.linalg.norm(queries.vectors, axis=1)
        floors = np.full(len(top_k), -np.inf)
        all_tied = (query_norms * np.linalg.norm(items.vectors[0]) < NEGLIGIBLE) & (
            top_k <= len(self.lowest_ids.ids)
        )
        tied_queries = np.repeat(np.arange(len(top_k)), top_k * all_tied)
        tiebreak_items = self.lowest_ids.take(positions_within_groups(tied_queries))
        matches = Matches(
            tied_queries,
            tiebreak_items.ids,
            _row_dots(queries.vectors[tied_queries], tiebreak_items.vectors),
        )

        start, stop = 0, max(1024, 16 * int(top_k.mean()))
        while start < len(items.ids):
            upper_bounds = query_norms * np.linalg.norm(items.vectors[start])
            active_idx = np.flatnonzero(
                ~all_tied & (upper_bounds >= floors - TIE_MARGIN)
            )
            new_matches = scan_top_k(
                queries.take(active_idx),
                items.take(slice(start, stop)),
                top_k[active_idx],
                floors[active_idx],
                False,
            )
            if len(new_matches.ids):
                matches = Matches.joined(
                    [
                        matches,
                        new_matches._replace(queries=active_idx[new_matches.queries]),
                    ]
                ).best(top_k)
                floors = matches.floors(top_k)
            start, stop = stop, 4 * stop
        return matches


def scan_neighbours(anchors: VectorBlock, items: VectorBlock, k: int) -> Matches:
    """Return each anchor's ``k`` nearest neighbours, excluding itself. Anchor vectors are deduplicated before scanning."""
    _, unique_idx, inverse_idx = np.unique(
        anchors.vectors, axis=0, return_index=True, return_inverse=True
    )
    matches = scan_top_k(
        anchors.take(unique_idx),
        items,
        np.full(len(unique_idx), k + 1),
        np.full(len(unique_idx), -np.inf),
        True,
    )
    positions = np.full((len(unique_idx), k + 1), -1)
    positions[matches.queries, matches.ranks() - 1] = np.arange(len(matches.ids))
    rows, columns = np.nonzero(positions[inverse_idx] >= 0)
    return (
        matches.take(positions[inverse_idx[rows], columns])
        ._replace(queries=rows)
        .others(anchors.ids, k)
    )


def count_bucket_collisions(
    query_buckets: np.ndarray, item_buckets: np.ndarray
) -> np.ndarray:
    """Count the items that share a bucket with each query."""
    chunks = chunk_slices(len(query_buckets), _SCORE_BATCH_SIZE // len(item_buckets))
    return np.concatenate(
        [
            (~_shares_no_bucket(query_buckets[chunk], item_buckets)).sum(axis=1)
            for chunk in chunks
        ]
    )


def _prepare_dot_product_scan(
    queries: np.ndarray, items: np.ndarray, floors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the two matrices to multiply, plus each query's score threshold and margin for ties and rounding error."""
    upper_bounds = np.linalg.norm(queries, axis=1) * np.linalg.norm(items, axis=1).max()
    return (
        queries,
        items,
        floors,
        TIE_MARGIN + _rounding_error_bound(upper_bounds, queries.shape[1]),
    )


def _prepare_distance_scan(
    queries: np.ndarray, items: np.ndarray, floors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return scan inputs for distances, which decrease as the augmented dot product q.p - |p|^2 / 2 increases.

    Vectors are centred on the item mean so that single precision can resolve even a tight cluster.
    """
    centroid = items.mean(axis=0)
    queries = queries - centroid
    items = items - centroid
    query_norms = np.linalg.norm(queries, axis=1)
    half_sq_norms = _row_dots(items, items) / 2
    max_distances = query_norms + np.sqrt(2 * half_sq_norms.max()) + TIE_MARGIN
    margins = TIE_MARGIN * max_distances + _rounding_error_bound(
        max_distances**2 / 2, queries.shape[1] + 1
    )
    left = np.column_stack([queries, np.ones(len(queries))])
    right = np.column_stack([items, -half_sq_norms])
    return left, right, (query_norms**2 - floors**2) / 2, margins


def _rounding_error_bound(magnitude: np.ndarray, num_terms: int) -> np.ndarray:
    """Bound the rounding difference between two single-precision sums of the given magnitude and number of terms."""
    return magnitude * (num_terms + 3) * np.finfo(np.float32).eps


def _row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _meets_threshold(
    scores: np.ndarray, thresholds: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    return scores >= (thresholds.clip(min=-_MASK_PENALTY / 2) - margins)[
        :, None
    ].astype(np.float32)


def _top_k_lower_bound(scores: np.ndarray, top_k: np.ndarray) -> np.ndarray:
    """Return a lower bound on each row's k-th highest score, using the maxima of strided column groups."""
    num_rows, num_cols = scores.shape
    num_groups = num_cols // max(1, num_cols // max(256, 4 * int(top_k.max())))
    maxima = np.sort(
        scores[:, : num_cols - num_cols % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1),
        axis=1,
    )
    return np.where(
        top_k <= num_groups,
        maxima[np.arange(num_rows), np.maximum(num_groups - top_k, 0)],
        -np.inf,
    )


def _shares_no_bucket(
    query_buckets: np.ndarray, item_buckets: np.ndarray
) -> np.ndarray:
    no_collision = np.ones((len(query_buckets), len(item_buckets)), dtype=bool)
    for query_hashes, item_hashes in zip(query_buckets.T, item_buckets.T):
        no_collision &= query_hashes[:, None] != item_hashes
    return no_collision
