"""Exact top-k search over dense vectors, using blocked matrix multiplication with pruning.

Blocks are built from `cells`, whose pivots and radii give an upper bound on a query's score in each
block. Queries search blocks in waves and skip those that can't beat their threshold. On clustered
data, the number of blocks searched per query stays roughly constant as the table grows; on
uniformly distributed data, every block is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmkin.operators.search import MATCH_SCHEMA
from filmkin.operators.search.blocks import in_tiles, search_in_waves
from filmkin.operators.search.cells import (
    CellSummary,
    partition_into_cells,
    to_unit_matrix,
)
from filmkin.operators.search.routing import split_items_and_queries
from filmkin.operators.search.sparse_rows import (
    CELLS_PER_STRIPE,
    TIE_MARGIN,
    top_k_indices_per_row,
    promising_cells,
)
from filmkin.sources.scratch import materialize

VALUES_PER_BLOCK = 1 << 21
_MIN_QUERIES_PER_TASK = 256
# Single-precision products are computed in panels that fit in the CPU cache. Each panel's items are
# split into groups, and only the maximum score per group is kept.
_GROUP_SIZE = 16
_GROUPS_PER_PANEL = 64
_QUERIES_PER_PANEL = 128
_PANEL_SIZE = _GROUP_SIZE * _GROUPS_PER_PANEL

_Batches = Iterator[pa.RecordBatch]
_ScoredCells = tuple[np.ndarray, np.ndarray, np.ndarray]


def search_dense(
    rows: DataFrame, count: int, block_values: int = VALUES_PER_BLOCK
) -> DataFrame:
    """Return the top `count` matches by cosine similarity for each row (row_id, values).

    A zero vector has similarity 0 with every vector. Routing is skipped for a single block.
    """
    num_rows, num_values, min_row_id = rows.selectExpr(
        "count(*)", "ifnull(sum(size(values)), 0)", "min(row_id)"
    ).first()
    num_blocks = max(1, ceil(num_values / block_values))
    block_rows = max(1, ceil(num_rows / num_blocks))
    num_cores = rows.sparkSession.sparkContext.defaultParallelism

    def search_blocks(routed_queries: DataFrame, loads: dict[int, int]) -> DataFrame:
        task_load = max(
            min(sum(loads.values()) / num_cores, block_rows), _MIN_QUERIES_PER_TASK
        )
        return in_tiles(items, routed_queries, loads, task_load).applyInArrow(
            search_tile, MATCH_SCHEMA
        )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_items, queries = split_items_and_queries(batches)
        if len(tile_items) and queries:
            yield from _search_block(queries, tile_items.sort_by("row_id"), count)

    if num_blocks == 1:
        items = rows.selectExpr("*", "0 AS block")
        return search_blocks(
            items.selectExpr("*", "double('-inf') AS bar"), {0: num_rows}
        )

    family_columns = (
        f"{min_row_id}L AS family",
        f"{num_rows}L AS n_rows",
        f"{block_rows}L AS block_rows",
    )
    block_assignments, cell_summaries = partition_into_cells(
        rows.selectExpr("*", *family_columns)
    )
    items = materialize(rows.join(block_assignments, "row_id"))
    summary = CellSummary.of(cell_summaries.first().asDict(recursive=True))
    routes = items.mapInArrow(
        lambda batches: _route_queries(batches, summary, count),
        "row_id long, block long, bound double, turn long",
    )
    return search_in_waves(
        items.drop("block"),
        routes.selectExpr("*", "1 AS load"),
        search_blocks,
        count,
        -inf,
    )


def _route_queries(batches: _Batches, summary: CellSummary, count: int) -> _Batches:
    """Yield each query's candidate blocks in descending order of score upper bound.

    The far edge of any cell with at least `count` items gives an initial threshold for pruning.
    """
    for batch in _slice_batches(batches, len(summary.pivots) + summary.lasts[-1]):
        angles = summary.angles(to_unit_matrix(batch["values"]))
        max_angles = (angles + summary.radii)[:, summary.sizes >= count].min(
            axis=1, initial=np.pi
        )
        bounds = np.cos(summary.gaps(angles))
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, block_order, axis=1)
        rows, ranks = np.nonzero(bounds + TIE_MARGIN > np.cos(max_angles)[:, None])
        columns = [
            batch["row_id"].take(rows),
            block_order[rows, ranks],
            bounds[rows, ranks],
            ranks,
        ]
        yield pa.record_batch(columns, ["row_id", "block", "bound", "turn"])


def _search_block(queries: _Batches, items: pa.Table, count: int) -> _Batches:
    item_ids = items["row_id"].to_numpy()
    item_matrix = to_unit_matrix(items["values"])
    items_f32 = item_matrix.astype(np.float32)
    width = max(CELLS_PER_STRIPE // _QUERIES_PER_PANEL, len(items) // _GROUP_SIZE)
    for batch in _slice_batches(queries, width):
        query_matrix = to_unit_matrix(batch["values"])
        thresholds = batch["bar"].to_numpy()
        candidates = _select_candidates(query_matrix, items_f32, thresholds, count)
        parts = (
            _score_candidates(query_matrix, item_matrix, *candidates)
            if candidates
            else _score_full_rows(query_matrix, item_matrix, thresholds, count)
        )
        rows, columns, scores = map(np.concatenate, zip(*parts))
        top_k = top_k_indices_per_row(rows, item_ids[columns], scores, count)
        matches = [
            batch["row_id"].take(rows[top_k]),
            item_ids[columns[top_k]],
            scores[top_k],
        ]
        yield pa.record_batch(matches, ["query", "item", "similarity"])


def _select_candidates(
    query_matrix: np.ndarray, items_f32: np.ndarray, thresholds: np.ndarray, count: int
) -> _ScoredCells | None:
    """Prefilter in single precision and return candidate rows, columns and tightened thresholds.

    The candidates include each query's top `count` items above its threshold. Returns None when
    scoring full rows is cheaper, such as when ties leave too many candidates.
    """
    if len(items_f32) < _PANEL_SIZE:
        return None
    max_error = (items_f32.shape[1] + 8) * 2.0**-23
    queries_t = np.ascontiguousarray(query_matrix.T, np.float32)
    panel_starts = range(0, len(items_f32), _PANEL_SIZE)
    scores = np.empty((_PANEL_SIZE, len(query_matrix)), np.float32)
    group_maxima = np.empty((len(panel_starts), scores.size // _GROUP_SIZE), np.float32)
    for start, panel_maxima in zip(panel_starts, group_maxima):
        np.matmul(
            items_f32[start : start + _PANEL_SIZE],
            queries_t,
            out=scores[: len(items_f32) - start],
        )
        scores[len(items_f32) - start :] = -np.inf
        scores.reshape(_GROUP_SIZE, -1).max(axis=0, out=panel_maxima)
    group_maxima = group_maxima.reshape(-1, len(query_matrix))
    if count <= _GROUPS_PER_PANEL:
        # Each group position's maximum across panels is a distinct item's score, so the k-th
        # largest is a lower bound on the k-th best score.
        position_maxima = (
            group_maxima.reshape(len(panel_starts), _GROUPS_PER_PANEL, -1)
            .max(axis=0)
            .astype(float)
        )
        thresholds = np.maximum(
            thresholds,
            np.sort(position_maxima, axis=0)[-count] - max_error - TIE_MARGIN,
        )
    is_candidate = group_maxima > (thresholds - max_error).astype(np.float32)
    if np.count_nonzero(is_candidate) * _GROUP_SIZE > is_candidate.size:
        return None
    groups, rows = np.divmod(np.flatnonzero(is_candidate), len(query_matrix))
    group_starts = (
        groups // _GROUPS_PER_PANEL * _PANEL_SIZE + groups % _GROUPS_PER_PANEL
    )
    columns = (
        group_starts[:, None] + np.arange(0, _PANEL_SIZE, _GROUPS_PER_PANEL)
    ).ravel()
    in_bounds = columns < len(items_f32)
    return np.repeat(rows, _GROUP_SIZE)[in_bounds], columns[in_bounds], thresholds


def _score_candidates(
    query_matrix: np.ndarray,
    item_matrix: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[_ScoredCells]:
    num_batches = len(rows) // _PANEL_SIZE + 1
    for query_idx, item_idx in zip(
        np.array_split(rows, num_batches), np.array_split(columns, num_batches)
    ):
        scores = np.einsum(
            "ij,ij->i",
            query_matrix.take(query_idx, axis=0),
            item_matrix.take(item_idx, axis=0),
        )
        is_match = scores > thresholds[query_idx]
        yield query_idx[is_match], item_idx[is_match], scores[is_match]


def _score_full_rows(
    query_matrix: np.ndarray,
    item_matrix: np.ndarray,
    thresholds: np.ndarray,
    count: int,
) -> Iterator[_ScoredCells]:
    batch_size = max(1, CELLS_PER_STRIPE // len(item_matrix))
    for start in range(0, len(query_matrix), batch_size):
        scores = query_matrix[start : start + batch_size] @ item_matrix.T
        rows, columns = promising_cells(
            scores, count, thresholds[start : start + batch_size]
        )
        yield start + rows, columns, scores[rows, columns]


def _slice_batches(batches: _Batches, width: int) -> _Batches:
    batch_size = max(1, CELLS_PER_STRIPE // width)
    return (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )
