"""Voronoi cell partitioning and connected components of nearby points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import chunk_slices
from shelfrank.kernels.scans import VectorBlock

_DISTANCE_BATCH_SIZE = 1 << 19


def fit_centres(
    sample: np.ndarray, num_centroids: int, num_iterations: int = 6
) -> np.ndarray:
    """Fit centroids to a shuffled sample with a few k-means iterations."""
    centroids = sample[:num_centroids].copy()
    for _ in range(num_iterations):
        cells = assign_cells(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cells, sample)
        sizes = np.bincount(cells, minlength=len(centroids))[:, None]
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def pick_leaders(
    sample: np.ndarray, centroids: np.ndarray, min_distance: float
) -> np.ndarray:
    """Greedily select indices of the sample rows nearest the centroids, densest first, over ``min_distance`` apart."""
    rows = np.unique(assign_cells(centroids, sample))
    is_close = _squared_distances(sample[rows], sample[rows]) <= min_distance**2
    selected = np.zeros(len(rows), dtype=bool)
    for candidate in np.argsort(-is_close.sum(axis=1), kind="stable"):
        selected[candidate] = not (is_close[candidate] & selected).any()
    return rows[selected]


def assign_cells(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    cells = np.empty(len(points), dtype=np.int32)
    for chunk in chunk_slices(
        len(points), _DISTANCE_BATCH_SIZE // max(len(centroids), 1)
    ):
        cells[chunk] = _squared_distances(points[chunk], centroids).argmin(axis=1)
    return cells


def find_cells_within_radius(
    points: np.ndarray,
    assigned_cells: np.ndarray,
    radii: np.ndarray,
    centroids: np.ndarray,
    max_cells: int | None = None,
) -> pa.Array:
    """For each point, find the other cells that may contain a point within its radius, among its ``max_cells`` nearest.

    Each other cell lies beyond the hyperplane halfway between its centroid and the point's assigned
    centroid, so it can be pruned whenever that hyperplane is outside the radius.
    """
    cells = [np.empty(0, np.int32)]
    sizes = [np.zeros(1, np.int32)]
    for chunk in chunk_slices(
        len(points), _DISTANCE_BATCH_SIZE // max(len(centroids), 1)
    ):
        assigned_idx = (np.arange(len(assigned_cells[chunk])), assigned_cells[chunk])
        sq_distances = _squared_distances(points[chunk], centroids)
        centroid_distances = (
            np.sqrt(
                np.maximum(
                    _squared_distances(centroids[assigned_cells[chunk]], centroids), 0
                )
            )
            + 1e-6
        )
        within_radius = sq_distances - sq_distances[assigned_idx][
            :, None
        ] <= 2 * centroid_distances * (radii[chunk, None] + 1e-6)
        within_radius[assigned_idx] = False
        if max_cells is not None and max_cells + 1 < len(centroids):
            np.put_along_axis(
                within_radius,
                np.argpartition(sq_distances, max_cells + 1, axis=1)[
                    :, max_cells + 1 :
                ],
                False,
                axis=1,
            )
        cells.append(np.nonzero(within_radius)[1].astype(np.int32))
        sizes.append(within_radius.sum(axis=1))
    return pa.ListArray.from_arrays(
        np.cumsum(np.concatenate(sizes), dtype=np.int32), np.concatenate(cells)
    )


def is_cell_within_radius(
    points: np.ndarray,
    assigned_centroids: np.ndarray,
    radii: np.ndarray,
    centroid: np.ndarray,
) -> np.ndarray:
    """Apply the ``find_cells_within_radius`` check to one cell. Points assigned to that cell always pass."""
    deltas = centroid - assigned_centroids
    sq_distances = np.einsum("ij,ij->i", deltas, deltas)
    return sq_distances - 2 * np.einsum(
        "ij,ij->i", points - assigned_centroids, deltas
    ) <= 2 * (np.sqrt(sq_distances) + 1e-6) * (radii + 1e-6)


def top_cells_by_dot_product(
    points: np.ndarray, centroids: np.ndarray, max_cells: int
) -> np.ndarray:
    """For each point, return the ``max_cells`` cells whose centroids have the highest dot product with it."""
    cells = np.empty((len(points), min(max_cells, len(centroids))), dtype=np.int32)
    for chunk in chunk_slices(len(points), _DISTANCE_BATCH_SIZE // len(centroids)):
        cells[chunk] = np.argpartition(
            -points[chunk] @ centroids.T, cells.shape[1] - 1, axis=1
        )[:, : cells.shape[1]]
    return cells


def spanning_edges(
    left: VectorBlock, right: VectorBlock, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connected components as all pairs within ``radius``, compared to nine decimal places."""
    nodes = parents = np.empty(0, np.int64)
    for chunk in (
        chunk_slices(len(left.ids), _DISTANCE_BATCH_SIZE // len(right.ids))
        if len(right.ids)
        else ()
    ):
        rows, columns = np.nonzero(
            _squared_distances(left.vectors[chunk], right.vectors)
            < (radius + 5e-10) ** 2
        )
        if len(rows):
            endpoints = np.concatenate([nodes, left.ids[chunk][rows]]), np.concatenate(
                [parents, right.ids[columns]]
            )
            nodes, parents = label_components(*endpoints)
    return nodes, parents


def label_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, roots = (
        endpoints[: len(src)],
        endpoints[len(src) :],
        np.arange(len(nodes)),
    )
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = np.column_stack(
        [-2 * centroids, np.ones(len(centroids)), (centroids**2).sum(axis=1)]
    )
    return left @ right.T
