"""Partition dense vectors into blocks by proximity, so that distant blocks can be pruned.

Pivots are chosen from a bounded sample, and each vector is assigned to its nearest pivot's cell.
Outliers go to a final, unbounded cell so that they don't inflate the other cells' radii. Cells are
ordered so that nearby ones are adjacent, then split into equal-sized blocks regardless of cell
size. Sampling affects only pruning efficiency, because radii are computed over all vectors.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from filmkin.sources.scratch import materialize

_MAX_PIVOTS, _MAX_PIVOT_VALUES = 2048, 1 << 18
_ROWS_PER_PIVOT = 16
_SAMPLES_PER_PIVOT = 8
_MAX_CELL_ANGLE = np.radians(40)
# Well above the floating-point error in the arccosine of a dot product.
_ANGLE_TOLERANCE = 1e-5


class CellSummary(NamedTuple):
    """The pivot, radius, size, and first and last block of each non-empty cell in a family."""

    pivots: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    @classmethod
    def of(cls, row: Mapping) -> CellSummary:
        """Build a summary from a row of `CellLayout.covers`."""
        cells = {
            name: np.array([cell[name] for cell in row["cells"]])
            for name in row["cells"][0]
        }
        pivots = np.array(row["pivots"])[cells.pop("cell")]
        return cls(pivots, cells.pop("radius") + _ANGLE_TOLERANCE, *cells.values())

    def angles(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the angle between each unit vector and each pivot."""
        return np.arccos(np.clip(unit_vectors @ self.pivots.T, -1, 1))

    def gaps(self, angles: np.ndarray) -> np.ndarray:
        """Return a lower bound on the angle from each vector to each block, given its pivot `angles`."""
        blocks_per_cell = self.lasts - self.firsts + 1
        cell_ids = np.repeat(np.arange(len(blocks_per_cell)), blocks_per_cell)
        block_ids = (
            np.arange(len(cell_ids))
            + (self.lasts + 1 - np.cumsum(blocks_per_cell))[cell_ids]
        )
        block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        return np.maximum(
            np.minimum.reduceat(
                (angles - self.radii)[:, cell_ids], block_starts, axis=1
            ),
            0,
        )


class CellLayout(NamedTuple):
    """Block assignments and cell metadata.

    `members` is (row_id, block). `covers` is (family, pivots, cells), the input to `CellSummary.of`.
    """

    members: DataFrame
    covers: DataFrame


def partition_into_cells(rows: DataFrame) -> CellLayout:
    """Assign rows (family, n_rows, block_rows, row_id, values) to cells and blocks.

    A family is a group of `n_rows` vectors of the same dimension, identified by the `row_id` of one
    of them and split into blocks of about `block_rows` rows. The input is read twice.
    """
    pivot_limits_sql = (
        f"{_MAX_PIVOTS}, {_MAX_PIVOT_VALUES} / size(values), n_rows / {_ROWS_PER_PIVOT}"
    )
    sample_key_sql = f"pmod(xxhash64(family, row_id), n_rows) / {_SAMPLES_PER_PIVOT}"
    partitioned = rows.selectExpr(
        "*", "ceil(n_rows / block_rows) AS n_parts"
    ).withColumn("part", expr("pmod(xxhash64(row_id), n_parts)"))
    pivots = materialize(
        partitioned.where(
            f"row_id = family OR {sample_key_sql} < least({pivot_limits_sql})"
        )
        .groupBy("family")
        .applyInArrow(
            _choose_pivots, "family long, n_parts long, pivots array<array<double>>"
        )
    )
    replicated_pivots = pivots.withColumn(
        "part", expr("explode(sequence(0L, n_parts - 1))")
    )
    assigned = materialize(
        partitioned.groupBy("family", "part")
        .cogroup(replicated_pivots.groupBy("family", "part"))
        .applyInArrow(
            _assign_to_cells,
            "family long, block_rows long, row_id long, cell long, angle double",
        )
    )

    cumulative_window = Window.partitionBy("family").orderBy("cell")
    cells = materialize(
        assigned.groupBy("family", "block_rows", "cell")
        .agg(F.max("angle").alias("radius"), count("*").alias("size"))
        .withColumn("start", F.sum("size").over(cumulative_window) - col("size"))
    )
    members = assigned.join(cells.drop("block_rows"), ["family", "cell"]).selectExpr(
        "row_id", "(start + pmod(xxhash64(cell, row_id), size)) div block_rows AS block"
    )
    block_range_sql = (
        "start div block_rows AS first, (start + size - 1) div block_rows AS last"
    )
    cell_summaries = expr(
        f"sort_array(collect_list(struct(cell, radius, size, {block_range_sql}))) AS cells"
    )
    return CellLayout(
        members, cells.groupBy("family").agg(cell_summaries).join(pivots, "family")
    )


def to_unit_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix of L2-normalized rows, leaving zero vectors as is."""
    matrix = (
        pc.list_flatten(values).to_numpy().astype(np.float64).reshape(len(values), -1)
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    return _l2_normalize(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _choose_pivots(sample: pa.Table) -> pa.Table:
    """Pick seeds by farthest-first traversal and return their clusters' centroids as pivots."""
    unit_vectors = to_unit_matrix(sample.sort_by("row_id")["values"])
    vectors_f32 = unit_vectors.astype(np.float32)
    max_cosines = np.full(len(unit_vectors), -np.inf)
    cluster_ids = np.zeros(len(unit_vectors), np.int64)
    cluster_sums = np.zeros(
        (-(-len(unit_vectors) // _SAMPLES_PER_PIVOT), unit_vectors.shape[1])
    )
    for cluster_id in range(len(cluster_sums)):
        cosines = vectors_f32 @ vectors_f32[max_cosines.argmin()]
        cosines[max_cosines.argmin()] = np.inf
        cluster_ids[cosines > max_cosines] = cluster_id
        max_cosines = np.maximum(max_cosines, cosines)
    np.add.at(cluster_sums, cluster_ids, unit_vectors)

    pivots, order = _l2_normalize(cluster_sums), [0]
    similarities = pivots @ pivots.T
    while len(order) < len(pivots):
        similarities[:, order[-1]] = -np.inf
        order.append(similarities[order[-1]].argmax())
    # The outlier cell gets a zero pivot, which is orthogonal to every vector.
    ordered_pivots = np.pad(pivots[order], [(0, 1), (0, 0)]).tolist()
    return sample.select(["family", "n_parts"])[:1].append_column(
        "pivots", pa.array([ordered_pivots])
    )


def _assign_to_cells(members: pa.Table, offered: pa.Table) -> pa.Table:
    keys = members.select(["family", "block_rows", "row_id"])
    cell_ids = np.zeros(0, np.int64)
    angles = np.zeros(0)
    if len(members):
        unit_vectors = to_unit_matrix(members["values"])
        pivots = to_unit_matrix(offered["pivots"][0].values)
        batches = np.array_split(unit_vectors, len(unit_vectors) // 512 + 1)
        cell_ids = np.concatenate(
            [(batch @ pivots.T).argmax(axis=1) for batch in batches]
        )
        angles = np.arccos(
            np.clip(np.einsum("ij,ij->i", unit_vectors, pivots[cell_ids]), -1, 1)
        )
        cell_ids[angles > _MAX_CELL_ANGLE], angles[angles > _MAX_CELL_ANGLE] = (
            len(pivots) - 1,
            np.pi,
        )
    return keys.append_column("cell", pa.array(cell_ids)).append_column(
        "angle", pa.array(angles)
    )
