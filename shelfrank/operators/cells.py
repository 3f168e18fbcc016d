"""Partition vectors into Voronoi cells, so that a search scans only nearby cells."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from shelfrank.kernels.arrays import to_lists, to_matrix
from shelfrank.kernels.geometry import (
    top_cells_by_dot_product,
    find_cells_within_radius,
    fit_centres,
    assign_cells,
    pick_leaders,
)
from shelfrank.kernels.scans import VectorBlock
from shelfrank.settings import SearchLimits
from shelfrank.workspace import repartition_by_row_count

_SAMPLE_PER_CELL = 32
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class VoronoiCells:
    """Up to ``SearchLimits.max_cells`` cell centres. Every vector is assigned to the nearest one."""

    centres: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, limits: SearchLimits) -> VoronoiCells:
        """Fit about one centre per ``cell_rows`` rows of (id, vector), using a sample of them.

        Up to ``coarse_cells`` centres are fitted at once. If more are needed, each coarse cell's part
        of the sample is subdivided in a task, so cell size stays constant as the catalogue grows.
        """
        num_points = points.count()
        num_cells = min(math.ceil(num_points / limits.cell_rows), limits.max_cells)
        coarse = cls(
            _sample_and_centres(
                points, num_points, min(num_cells, limits.coarse_cells)
            )[1]
        )
        if num_cells <= limits.coarse_cells:
            return coarse
        samples_per_cell = _SAMPLE_PER_CELL * min(
            1, num_points / (num_cells * _SAMPLE_PER_CELL)
        )

        def subdivide_cell(sample: pa.Table) -> pa.Table:
            vectors = to_matrix(
                sample.sort_by([("lot", "ascending"), ("id", "ascending")])["vector"]
            )
            return pa.table(
                {
                    "centre": to_lists(
                        fit_centres(
                            vectors, max(1, round(len(sample) / samples_per_cell))
                        )
                    )
                }
            )

        sample = coarse.place(
            _sample_points(points, num_points, num_cells * _SAMPLE_PER_CELL)
        )
        return cls.from_table(
            sample.groupBy("cell").applyInArrow(subdivide_cell, "centre array<double>")
        )

    @classmethod
    def from_table(cls, centres: DataFrame) -> VoronoiCells:
        """Build cells from the distinct vectors in the ``centre`` column, numbered in sorted order."""
        return cls(np.unique(to_matrix(centres.toArrow()["centre"], 1), axis=0))

    @classmethod
    def around_leaders(
        cls, points: DataFrame, spacing: float, limits: SearchLimits
    ) -> tuple[VoronoiCells, DataFrame]:
        """Return cells centred on input points (leaders) ``spacing`` apart, and a (cell, leader, centre) DataFrame."""
        num_points = points.count()
        num_cells = min(math.ceil(num_points / limits.cell_rows), limits.coarse_cells)
        sample, centres = _sample_and_centres(points, num_points, num_cells)
        leaders = sample.take(pick_leaders(sample.vectors, centres, spacing))
        columns = [
            np.arange(len(leaders.ids), dtype=np.int32),
            leaders.ids,
            to_lists(leaders.vectors),
        ]
        leaders_df = points.sparkSession.createDataFrame(
            pa.table(columns, ["cell", "leader", "centre"])
        )
        return cls(leaders.vectors), leaders_df

    def to_table(self) -> pa.Table:
        return pa.table({"centre": to_lists(self.centres)})

    def place(self, points: DataFrame) -> DataFrame:
        """Add a ``cell`` column that assigns each ``vector`` to its nearest centre."""
        centres = self.centres
        return _with_column(
            points,
            "cell",
            IntegerType(),
            lambda batch: assign_cells(to_matrix(batch["vector"]), centres),
        )

    def around(
        self, assigned_points: DataFrame, max_cells: int | None = None
    ) -> DataFrame:
        """Add ``cells``: those within ``radius`` of each vector, or the ``max_cells`` nearest, excluding its own ``cell``."""
        centres = self.centres

        def find_nearby_cells(batch: pa.RecordBatch) -> pa.Array:
            assigned_cells = batch["cell"].to_numpy()
            radii = batch["radius"].to_numpy()
            return find_cells_within_radius(
                to_matrix(batch["vector"]), assigned_cells, radii, centres, max_cells
            )

        return _with_column(
            assigned_points, "cells", ArrayType(IntegerType()), find_nearby_cells
        )

    def best_rated(self, points: DataFrame, max_cells: int) -> DataFrame:
        """Add ``cells``: the top ``max_cells`` cells by the dot product of their centre with each ``vector``."""
        centres = self.centres

        def find_top_cells(batch: pa.RecordBatch) -> pa.Array:
            return to_lists(
                top_cells_by_dot_product(to_matrix(batch["vector"]), centres, max_cells)
            )

        return _with_column(points, "cells", ArrayType(IntegerType()), find_top_cells)


def _with_column(
    points: DataFrame,
    name: str,
    data_type: DataType,
    compute_values: Callable[[pa.RecordBatch], object],
) -> DataFrame:
    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(name, pa.array(compute_values(batch)))
            for batch in batches
        )

    partitioned = repartition_by_row_count(points, "id", points.count(), _ROWS_PER_TASK)
    return partitioned.mapInArrow(
        add_column, StructType(list(points.schema)).add(name, data_type)
    )


def _sample_points(points: DataFrame, num_points: int, sample_size: int) -> DataFrame:
    """Deterministically sample about ``sample_size`` points by id hash, keeping the hash bucket as ``lot``."""
    hashed = points.selectExpr(
        "id", "vector", f"pmod(xxhash64(id, 'centres'), {max(num_points, 1)}) AS lot"
    )
    return hashed.filter(f"lot < {sample_size}")


def _sample_and_centres(
    points: DataFrame, num_points: int, num_cells: int
) -> tuple[VectorBlock, np.ndarray]:
    sample_size = num_cells * _SAMPLE_PER_CELL
    sample = VectorBlock.of(
        _sample_points(points, num_points, 2 * sample_size)
        .orderBy("lot", "id")
        .limit(sample_size)
        .toArrow()
    )
    return sample, fit_centres(sample.vectors, num_cells)
