"""Candidate generation by scoring a query against a whole block in single precision.

The query's posting lists are accumulated into one score row that stays in the CPU cache, which
leaves few cells to score exactly. The longest lists belong to the block's most frequent terms, its
head. They are skipped when the threshold is high enough: their contribution to a pair's score is at
most the product of the two vectors' norms over the head terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from filmkin.operators.search.inverted import POSTINGS_PER_STRIPE, InvertedIndex, spans
from filmkin.operators.search.sparse_rows import TIE_MARGIN, SparseRows

_HEAD_SIZES = np.array([0, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048])
# Skip a head if its contribution is below this share of the threshold at this quantile of items.
_HEAD_SHARE, _ALL_BUT_A_FEW = 0.6, 0.99
# Approximate cost of scoring a cell exactly, per term of its item, in accumulated postings.
EXACT_SCORE_COST = 5
# Lists this long are accumulated individually; those covering this share of items as dense rows.
_LONG_LIST, _FULL_ROW_SHARE = 1024, 1 / 10
_MAX_FULL_ROW_CELLS = 1 << 23
_NUM_GROUPS = 2048


class CandidateSweep:
    """Finds the items in an index that need exact scoring against a query."""

    def __init__(self, index: InvertedIndex):
        self._index = index
        self._longest_item = index.lengths.max(initial=0)
        self._weights = np.empty(len(index.holders), np.float32)
        for span in spans(len(self._weights)):
            self._weights[span] = index.listed_weights(span)
        self._views = memoryview(index.holders), memoryview(self._weights)
        # Columns are grouped round-robin, so only groups with a high maximum need to be scanned.
        n_groups = min(_NUM_GROUPS, index.width)
        self._groups = np.zeros((-(-index.width // n_groups), n_groups), np.float32)
        self._row, self._scaled = self._groups.ravel(), np.zeros(
            self._groups.size, np.float32
        )
        self._heads = np.zeros((len(_HEAD_SIZES), len(self._row)), np.float32)
        for columns, _, rows in index.in_stripes():
            self._heads[:, columns] = np.sqrt(
                _sum_by_head_size(rows, rows.weights**2)
            ).T
        self._long_heads = np.array(
            [np.quantile(norms, _ALL_BUT_A_FEW) for norms in self._heads]
        )

        long_sizes = index.sizes[index.sizes >= _LONG_LIST]
        n_dense = np.count_nonzero(long_sizes >= _FULL_ROW_SHARE * index.width)
        n_dense = min(n_dense, _MAX_FULL_ROW_CELLS // index.width)
        self._long_lists = []
        for term, (start, size) in enumerate(zip(index.list_starts, long_sizes)):
            row = np.zeros_like(self._row)
            row[index.holders[start : start + size]] = self._weights[
                start : start + size
            ]
            item_columns = np.sort(index.holders[start : start + size]).astype(np.intp)
            self._long_lists.append(
                (None, row) if term < n_dense else (item_columns, row[item_columns])
            )

    def _errors(self, vectors: SparseRows) -> np.ndarray:
        """Return each query's upper bound on the float32 rounding error of a positive score."""
        norms = np.sqrt(vectors.totals(np.maximum(vectors.weights, 0) ** 2))
        n_steps = np.minimum(vectors.lengths, self._longest_item) + 8
        return 2.0**-22 * n_steps * norms * self._index.longest_reach

    def candidates(
        self,
        vectors: SparseRows,
        rows: np.ndarray,
        thresholds: np.ndarray,
        count: int | None = None,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (row, candidate columns, score lower bounds) for each of `rows` with candidates.

        The candidates include every column above the row's threshold, or the top `count` of those.
        The lower bounds hold only if no weight is negative.
        """
        index = self._index
        scores = self._row
        errors = self._errors(vectors)
        sizes = index.sizes[vectors.terms]
        weights = vectors.weights.astype(np.float32)
        starts = index.list_starts[vectors.terms]
        postings = vectors.terms, starts, starts + sizes, sizes, weights
        head_norms = np.sqrt(_sum_by_head_size(vectors, vectors.weights**2))
        is_skippable = head_norms * self._long_heads < _HEAD_SHARE * thresholds[:, None]
        levels = np.maximum(is_skippable.sum(axis=1) - 1, 0)
        selected = np.arange(len(thresholds)), levels
        tail_starts = vectors.starts + vectors.totals(
            vectors.terms < _HEAD_SIZES[levels][vectors.slots]
        )
        short_starts = vectors.starts + vectors.totals(
            vectors.terms < len(self._long_lists)
        )
        budgets = _sum_by_head_size(vectors, sizes)[selected] / (
            EXACT_SCORE_COST * index.lengths.mean() + 1
        )
        offsets = np.array(
            [
                vectors.starts,
                tail_starts,
                short_starts,
                vectors.starts + vectors.lengths,
            ],
            int,
        ).T
        plans = (
            offsets,
            levels,
            head_norms[selected],
            budgets,
            np.maximum(thresholds - errors, 0),
            errors,
        )

        for row, *plan in zip(
            rows.tolist(), *(field[rows].tolist() for field in plans)
        ):
            (
                (start, tail_start, short_start, stop),
                level,
                head_norm,
                budget,
                threshold,
                error,
            ) = plan
            if head_norm:
                np.multiply(self._heads[level], head_norm, out=scores)
                self._add(postings, tail_start, max(short_start, tail_start), stop)
                columns = self._leading(threshold, most=budget)
                if columns is not None:
                    if len(columns):
                        tail_scores = (
                            scores[columns] - head_norm * self._heads[level][columns]
                        )
                        yield row, columns, tail_scores - error
                    continue
                scores -= self._heads[level] * head_norm
                self._add(postings, start, min(short_start, tail_start), tail_start)
            else:
                scores.fill(0)
                self._add(postings, start, short_start, stop)
            columns = self._leading(threshold, count, 2 * error + TIE_MARGIN)
            if len(columns):
                yield row, columns, scores[columns] - error

    def _add(
        self, postings: tuple[np.ndarray, ...], start: int, short_start: int, stop: int
    ) -> None:
        """Accumulate a query's posting lists, concatenating those from `short_start` on first."""
        terms, starts, ends, sizes, weights = postings
        for term, weight in zip(
            terms[start:short_start].tolist(), weights[start:short_start]
        ):
            columns, item_weights = self._long_lists[term]
            if columns is None:
                self._row += np.multiply(item_weights, weight, out=self._scaled)
            else:
                np.add.at(self._row, columns, item_weights * weight)
        if short_start < stop:
            slices = list(
                map(
                    slice,
                    starts[short_start:stop].tolist(),
                    ends[short_start:stop].tolist(),
                )
            )
            columns, item_weights = (
                np.frombuffer(b"".join(map(view.__getitem__, slices)), view.format)
                for view in self._views
            )
            np.add.at(
                self._row,
                columns,
                weights[short_start:stop].repeat(sizes[short_start:stop])
                * item_weights,
            )

    def _leading(
        self,
        threshold: float,
        count: int | None = None,
        margin: float = 0.0,
        most: float = np.inf,
    ) -> np.ndarray | None:
        """Return the columns above `threshold` and within `margin` of the top `count`.

        Return None if there are more than `most` of them.
        """
        maxima = self._groups.max(axis=0)
        groups = (maxima > threshold).nonzero()[0]
        if len(groups) > most:
            return None
        if not len(groups):
            return groups
        if count and len(groups) > count:
            # Safe to raise the threshold: `count` groups each contain a score at least this high.
            threshold = max(
                threshold, np.partition(maxima[groups], -count)[-count] - margin
            )
            groups = groups[maxima[groups] > threshold]
        offsets, group_indices = (
            self._groups.take(groups, axis=1) > threshold
        ).nonzero()
        columns = offsets * len(maxima) + groups[group_indices]
        if count and len(columns) > 2 * count:
            scores = self._row[columns]
            columns = columns[scores >= np.partition(scores, -count)[-count] - margin]
        return columns if len(columns) <= most else None


def batch_cell_indices(
    candidates: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Flatten (row, columns) pairs into bounded batches of (rows, columns) cell indices."""
    pending, n_cells = {}, 0
    for row, columns in candidates:
        pending[row], n_cells = columns, n_cells + len(columns)
        if n_cells >= POSTINGS_PER_STRIPE:
            yield _cells(pending)
            pending, n_cells = {}, 0
    if n_cells:
        yield _cells(pending)


def _cells(columns_by_row: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    column_arrays = list(columns_by_row.values())
    return np.repeat(
        list(columns_by_row), list(map(len, column_arrays))
    ), np.concatenate(column_arrays)


def _sum_by_head_size(rows: SparseRows, values: np.ndarray) -> np.ndarray:
    """For each row and head size, sum `values` over the row's postings within that head."""
    n_bins = len(_HEAD_SIZES) + 1
    bin_by_term = np.searchsorted(_HEAD_SIZES, np.arange(_HEAD_SIZES[-1] + 1), "right")
    cells = rows.slots * n_bins + bin_by_term.take(rows.terms, mode="clip")
    totals = np.bincount(cells, values, len(rows.lengths) * n_bins)
    return totals.reshape(-1, n_bins)[:, :-1].cumsum(axis=1)
