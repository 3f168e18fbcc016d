"""Count visit co-occurrences between the cohorts of one tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def count_shared_visits(tile: pa.Table, k: int) -> pa.Table:
    """Return (anchor, partner, shared) for each anchor's top ``k`` partners and for any explicitly requested pairs.

    Each row sets two of ``anchor``, ``partner`` and ``visit``: it either assigns a cohort to a visit
    or requests a pair. Ties go to the smaller partner id, and pairs with no shared visits are omitted.
    """
    partners = np.unique(tile["partner"].drop_null().to_numpy())
    partners_by_visit, requested_by_anchor = (
        {
            key: partners.searchsorted(values)
            for key, values in _collect_by_key(tile, key_col, "partner").items()
        }
        for key_col in ("visit", "anchor")
    )
    empty = np.empty(0, np.int64)
    results = [(empty,) * 3]
    for anchor, visits in _collect_by_key(tile, "anchor", "visit").items():
        cooccurrences = np.concatenate(
            [partners_by_visit.get(visit, empty) for visit in visits.tolist()]
        )
        partner_idx, counts = _value_counts(cooccurrences, len(partners))
        sort_keys = partner_idx - counts * len(partners)
        selected = np.isin(partner_idx, requested_by_anchor.get(anchor, empty))
        selected[
            np.argpartition(sort_keys, k)[:k] if len(partner_idx) > k else slice(None)
        ] = True
        results.append(
            (
                np.full(selected.sum(), anchor),
                partners[partner_idx[selected]],
                counts[selected],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["anchor", "partner", "shared"]
    )


def _collect_by_key(
    tile: pa.Table, key_col: str, value_col: str
) -> dict[int, np.ndarray]:
    grouped = (
        tile.select([key_col, value_col])
        .drop_null()
        .group_by(key_col, use_threads=False)
        .aggregate([(value_col, "list")])
    )
    return dict(
        zip(
            grouped[key_col].to_pylist(),
            (values.values.to_numpy() for values in grouped[f"{value_col}_list"]),
        )
    )


def _value_counts(indices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indices (all below ``size``) and their counts, by sorting if sparse, otherwise by ``bincount``."""
    if 8 * len(indices) < size:
        return np.unique(indices, return_counts=True)
    counts = np.bincount(indices)
    return np.flatnonzero(counts), counts[counts > 0]
