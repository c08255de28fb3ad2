"""Quadtree partitioning of hot grid cells, so that dense areas do not skew a spatial join.

A hot cell is recursively split into quadrants until each leaf holds a small fraction of one task's
workload. A point is assigned to its own leaf, and a box only to the leaves it overlaps. Coincident
points cannot be separated this way, so their leaf is salted instead.

The trees are built from a sample whose size depends only on the number of partitions. They affect
load balancing, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.operators.sizes import get_shuffle_partitions

# Cells at grid level ``g`` have a side length of ``CELL_GROWTH ** g``.
CELL_GROWTH = 4.0
CELL_KEY = ["_grid", "_column", "_row"]

# Bit width of the integer coordinates within a cell. A leaf spans the lowest ``_shift`` bits.
_BITS = 30
_LEAF_KEY = ["_shift", "_east", "_north"]
_LEAVES_PER_PARTITION = 8
_SAMPLED_PER_LEAF = 20


def cell_index(coordinate_col: str) -> Column:
    """Return the column or row index of the cell containing a coordinate at its ``_grid`` level."""
    return F.floor(_to_cell_units(coordinate_col))


@dataclass(frozen=True)
class Quadtrees:
    """Quadtrees for all hot cells.

    Attributes:
        leaves: One row per leaf, with its cell, its 1-based ``_first_part`` and its number of salt
            buckets in ``_parts``. There are at most a few hundred per partition and grid level, so
            they are broadcast.
    """

    leaves: DataFrame

    @classmethod
    def grow(
        cls, points: DataFrame, grid_levels: list[int], min_capacity: int
    ) -> Self | None:
        """Build quadtrees for materialized points at the given levels, or None if no cell is hot.

        A cell or leaf with at most ``min_capacity`` points is never split.
        """
        num_points = points.count()
        capacity = max(
            min_capacity,
            num_points / (_LEAVES_PER_PARTITION * get_shuffle_partitions(points)),
        )
        if num_points <= capacity:
            return None
        fraction = min(1.0, _SAMPLED_PER_LEAF / capacity)
        sample = np.column_stack(
            points.select("x", "y").sample(fraction, 0).toArrow().columns
        )
        leaves = [
            leaf
            for level in grid_levels
            for leaf in _build_grid_leaves(sample, level, capacity * fraction)
        ]
        if not leaves:
            return None
        *key_arrays, bucket_counts = np.array(leaves, np.int64).T
        columns = [
            *key_arrays,
            bucket_counts.cumsum() - bucket_counts + 1,
            bucket_counts,
        ]
        arrow_table = pa.table(
            columns, [*CELL_KEY, *_LEAF_KEY, "_first_part", "_parts"]
        )
        return cls(points.sparkSession.createDataFrame(arrow_table))

    def place_points(self, points: DataFrame) -> DataFrame:
        """Assign each point to exactly one ``_part``. Requires the ``CELL_KEY`` columns."""
        shifts_by_cell = self.leaves.groupBy(CELL_KEY).agg(
            F.collect_set("_shift").alias("_shift")
        )
        candidates = (
            points.join(F.broadcast(shifts_by_cell), CELL_KEY, "left")
            .withColumn("_shift", F.explode_outer("_shift"))
            .withColumns(
                {
                    "_east": _leaf_index("x", "_column"),
                    "_north": _leaf_index("y", "_row"),
                }
            )
            .join(F.broadcast(self.leaves), [*CELL_KEY, *_LEAF_KEY], "left")
        )
        part_id = F.col("_first_part") + F.pmod(F.xxhash64(*points.columns), "_parts")
        assigned = candidates.filter(F.isnull("_shift") | F.isnotnull("_parts"))
        return assigned.select(*points.columns, F.zeroifnull(part_id).alias("_part"))

    def place_boxes(self, boxes: DataFrame) -> DataFrame:
        """Replicate each box for every ``_part`` it overlaps in the cell given by ``CELL_KEY``."""
        leaves = self.leaves.withColumnsRenamed(
            {name: f"_leaf{name}" for name in CELL_KEY}
        )
        overlap_conditions = [
            *[F.col(name) == F.col(f"_leaf{name}") for name in CELL_KEY],
            F.col("_east").between(
                _leaf_index("min_x", "_column"), _leaf_index("max_x", "_column")
            ),
            F.col("_north").between(
                _leaf_index("min_y", "_row"), _leaf_index("max_y", "_row")
            ),
        ]
        part_ids = F.sequence("_first_part", F.col("_first_part") + F.col("_parts") - 1)
        joined = boxes.join(F.broadcast(leaves), overlap_conditions, "left")
        replicated = joined.select(
            *boxes.columns, F.explode_outer(part_ids).alias("_part")
        )
        return replicated.withColumn("_part", F.zeroifnull("_part"))


def _to_cell_units(coordinate_col: str) -> Column:
    return F.col(coordinate_col) / F.pow(F.lit(CELL_GROWTH), "_grid")


def _leaf_index(coordinate_col: str, cell_index_col: str) -> Column:
    """Return the index along one axis of the leaf of size ``_shift`` nearest to a coordinate."""
    cell_offset = (_to_cell_units(coordinate_col) - F.col(cell_index_col)) * 2**_BITS
    clamped_offset = F.floor(
        F.least(F.greatest(cell_offset, F.lit(0)), F.lit(2**_BITS - 1))
    )
    return F.call_function("shiftright", clamped_offset, F.col("_shift").cast("int"))


def _build_grid_leaves(
    sample: np.ndarray, grid_level: int, capacity: float
) -> Iterator[tuple[int, ...]]:
    """Yield the ``CELL_KEY``, ``_LEAF_KEY`` and salt bucket count of each leaf at one grid level."""
    scaled = sample / CELL_GROWTH**grid_level
    scaled = scaled[(np.abs(scaled) < 2**62).all(axis=1)]
    cells, cell_ids, cell_counts = np.unique(
        scaled // 1, axis=0, return_inverse=True, return_counts=True
    )
    local_coords = np.minimum(scaled % 1 * 2**_BITS, 2**_BITS - 1).astype(np.int64)[
        cell_ids.argsort()
    ]
    # Require twice the capacity, since a small excess may just be sampling noise.
    for hot_cell_id in np.flatnonzero(cell_counts > 2 * capacity):
        cell_coords = local_coords[cell_counts[:hot_cell_id].sum() :][
            : cell_counts[hot_cell_id]
        ]
        for leaf in _split_quadrants(cell_coords, _BITS, 0, 0, capacity):
            yield grid_level, *map(int, cells[hot_cell_id]), *leaf


def _split_quadrants(
    coords: np.ndarray, shift: int, x_index: int, y_index: int, capacity: float
) -> Iterator[tuple[int, ...]]:
    if len(coords) <= capacity or (coords == coords[0]).all():
        yield shift, x_index, y_index, int(len(coords) // capacity) + 1
        return
    for quadrant in product(
        (2 * x_index, 2 * x_index + 1), (2 * y_index, 2 * y_index + 1)
    ):
        quadrant_coords = coords[(coords >> (shift - 1) == quadrant).all(axis=1)]
        yield from _split_quadrants(quadrant_coords, shift - 1, *quadrant, capacity)
