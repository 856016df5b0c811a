"""Compute 16-bit integer upper bounds on a query's scores against an entire block.

Nearly all postings a query matches belong to the block's few hundred most frequent terms. Each of
these is stored as a dense row with one quantized weight per item, so adding it takes a fraction of
a CPU cycle per item. Terms with similar query weights form a band, whose rows are summed as bytes
and then multiplied once. The remaining terms are accumulated from their posting lists.

All values are rounded up, so an item whose bound misses the threshold can be safely pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from filmkin.operators.search.inverted import POSTINGS_PER_STRIPE, InvertedIndex, spans
from filmkin.operators.search.sparse_rows import (
    CELLS_PER_STRIPE,
    SparseRows,
    positions_within_rows,
    split_into_stripes,
)

_MAX_FULL_ROWS = 256
_MAX_FULL_ROW_CELLS = 1 << 25
_FULL_ROW_SHARE = 1 / 80
# _ROWS_PER_BAND rows with values up to _TOP can be summed without overflowing a byte.
_TOP, _ROWS_PER_BAND = 15, 17
# Fraction of postings that fit in dense rows. Weight in excess of _TOP goes to overflow lists.
_FITTING_SHARE = 0.98
_BAND_RATIO = 1.45
# Per-item overhead of a band, excluding its rows, relative to the cost of adding one posting.
_BAND_COST = 1 / 25
# Regardless of its terms, each query costs two bands plus this many posting additions.
_FIXED_COST = 10_000
# Scores use half the 16-bit range. The rest absorbs the rounding error of up to _MAX_TERMS terms.
_RANGE, _MAX_TERMS = 1 << 15, 12_000
# The k-th best score is rarely less than this fraction of the k-th highest bound.
_GUESS = 0.75
# Columns are assigned to groups round-robin, and only groups with a high maximum are scanned.
_LEAST_GROUPS, _COLUMNS_PER_GROUP = 4096, 32


class ScreenResult(NamedTuple):
    """Candidate cells and their upper bounds. No other cell in a `done` row exceeds its floor."""

    rows: np.ndarray
    columns: np.ndarray
    bounds: np.ndarray
    done: np.ndarray
    floors: np.ndarray


class CandidateScreen:
    """Prunes most indexed items for a query, far more cheaply than `CandidateSweep` scores them."""

    def __init__(self, index: InvertedIndex):
        self._index = index
        n_groups = max(
            min(_LEAST_GROUPS, index.width),
            index.width // _COLUMNS_PER_GROUP // 64 * 64,
        )
        self._groups = np.zeros((-(-index.width // n_groups), n_groups), np.uint16)
        self._row, self._scaled = self._groups.ravel(), np.zeros(
            self._groups.size, np.uint16
        )
        self._band = np.zeros(len(self._row), np.uint8)
        # Each posting is packed into one word: item index in the high bits, weight in the rest.
        self._bits = min(12, 32 - index.width.bit_length())
        self._list_step = index.longest_reach / ((1 << self._bits) - 1)

        n_dense = np.count_nonzero(
            index.sizes[:_MAX_FULL_ROWS] > _FULL_ROW_SHARE * index.width
        )
        self._steps = _quantization_steps(
            index, min(n_dense, _MAX_FULL_ROW_CELLS // index.width)
        )
        self._full_rows = list(np.zeros((len(self._steps), len(self._row)), np.uint8))
        overflows = []
        for term, step in enumerate(self._steps):
            span = slice(
                index.list_starts[term], index.list_starts[term] + index.sizes[term]
            )
            items = index.holders[span]
            weights = index.listed_weights(span)
            self._full_rows[term][items] = np.minimum(np.ceil(weights / step), _TOP)
            is_clipped = weights > _TOP * step
            overflows.append(
                self._packed(items[is_clipped], weights[is_clipped] - _TOP * step)
            )

        # A term's overflow list is stored at its term ID plus the vocabulary size.
        self._sizes = np.append(index.sizes, np.array(list(map(len, overflows)), int))
        words = np.concatenate([index.holders.view(np.uint32), *overflows])
        base_words = words[: len(index.holders)]
        for span in spans(len(base_words)):
            base_words[span] = self._packed(
                index.holders[span], index.listed_weights(span)
            )
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._words = memoryview(words)

    def candidates(
        self,
        vectors: SparseRows,
        rows: np.ndarray,
        thresholds: np.ndarray,
        most: float,
        count: int,
    ) -> Iterator[ScreenResult]:
        """Yield the cells of `rows` that may exceed their threshold, in batches of rows.

        A row's floor is the greater of its threshold and an estimate of its score at rank `count`.
        Rows with more than `most` candidates, or with too many terms, are omitted from `done`.
        """
        is_requested = (
            np.bincount(rows, minlength=len(thresholds)).repeat(vectors.lengths) > 0
        )
        index = self._index
        positive = vectors.where(is_requested & (vectors.weights > 0))
        max_gains = np.sqrt(positive.totals(positive.weights**2)) * index.longest_reach
        steps = (
            np.append(self._steps, 0).take(positive.terms, mode="clip")
            + self._list_step
        )
        scales = (
            _RANGE
            / _BAND_RATIO
            / (max_gains + positive.totals(positive.weights * steps) + 1e-30)
        )
        weights = positive.weights * (scales * (1 + 1e-9))[positive.slots]
        bands, in_bands = self._bands(positive, weights)
        list_ids = positive.terms + len(index.sizes) * in_bands
        factors = np.ceil(weights * (self._list_step * (1 << 16))).astype(np.uint32)
        excluded = self._barred(vectors, max_gains)
        cutoffs = np.clip(thresholds * scales, 0, 2 * _RANGE - 1).astype(int).tolist()

        rows = rows[positive.lengths[rows] <= _MAX_TERMS]
        n_postings = positive.totals(self._sizes[list_ids]).astype(int)[rows]
        pending, n_cells = [], 0
        for stripe in split_into_stripes(2 * (n_postings + 1) / POSTINGS_PER_STRIPE):
            _, positions = positive.postings_of(rows[stripe])
            items, gains = self._gains(list_ids[positions], factors[positions])
            start = 0
            for row, stop in zip(
                rows[stripe].tolist(), np.cumsum(n_postings[stripe]).tolist()
            ):
                self._start_from(bands[row])
                np.add.at(self._row, items[start:stop], gains[start:stop])
                for span in excluded.get(row, ()):
                    self._row[index.holders[span]] = 0
                cutoff, groups = self._leading(cutoffs[row], count)
                if len(groups) <= most:
                    pending.append(
                        (row, cutoff, groups, self._groups.take(groups, axis=1))
                    )
                    n_cells += pending[-1][-1].size
                if n_cells >= CELLS_PER_STRIPE:
                    yield self._screened(pending, thresholds, scales, most)
                    pending, n_cells = [], 0
                start = stop
        if pending:
            yield self._screened(pending, thresholds, scales, most)

    def _packed(self, items: np.ndarray, weights: np.ndarray) -> np.ndarray:
        quantized = np.minimum(
            np.ceil(weights / self._list_step), (1 << self._bits) - 1
        )
        return items.astype(np.uint32) << self._bits | quantized.astype(np.uint32)

    def _bands(
        self, vectors: SparseRows, weights: np.ndarray
    ) -> tuple[list[list], np.ndarray]:
        """Return each query's (factor, terms) bands and a mask of the postings they cover.

        A band is kept only if it is cheaper than scanning the posting lists of its terms.
        """
        dense = np.flatnonzero(vectors.terms < len(self._steps))
        factors = weights[dense] * self._steps[vectors.terms[dense]]
        order = np.argsort(vectors.slots[dense] * _RANGE + factors)
        dense, factors = dense[order], factors[order]
        rows = vectors.slots[dense]
        terms = vectors.terms[dense]
        min_factors = np.maximum(
            factors[np.arange(len(dense)) - positions_within_rows(rows)], 1
        )
        buckets = (
            np.log(np.maximum(factors / min_factors, 1)) / np.log(_BAND_RATIO)
        ).astype(int)
        starts = np.flatnonzero(
            positions_within_rows(rows * _RANGE + buckets) % _ROWS_PER_BAND == 0
        )
        sizes = np.diff(starts, append=len(dense))
        savings = self._sizes[terms] / self._index.width - _FULL_ROW_SHARE
        is_cheaper = np.add.reduceat(savings, starts) > _BAND_COST
        max_factors = np.ceil(np.maximum.reduceat(factors, starts)).astype(int)

        bands = [[] for _ in vectors.lengths]
        terms = terms.tolist()
        band_fields = (
            arr[is_cheaper].tolist()
            for arr in (rows[starts], max_factors, starts, sizes)
        )
        for row, factor, start, size in zip(*band_fields):
            bands[row].append((factor, terms[start : start + size]))
        in_bands = np.zeros(len(weights), bool)
        in_bands[dense] = is_cheaper.repeat(sizes)
        return bands, in_bands

    def _barred(
        self, vectors: SparseRows, max_gains: np.ndarray
    ) -> dict[int, list[slice]]:
        """Map rows to the posting lists in which every item's penalty exceeds `max_gains`."""
        index = self._index
        negative = np.flatnonzero(vectors.weights < 0)
        excluded = {}
        terms, inverse = np.unique(vectors.terms[negative], return_inverse=True)
        starts = index.list_starts[terms]
        list_spans = list(
            map(slice, starts.tolist(), (starts + index.sizes[terms]).tolist())
        )
        min_weights = index.listed_weights(starts)
        for i in np.flatnonzero(index.sizes[terms] > 1):
            min_weights[i] = index.listed_weights(list_spans[i]).min()
        excludes = (
            vectors.weights[negative] * min_weights[inverse]
            < -max_gains[vectors.slots[negative]]
        )
        for row, i in zip(
            vectors.slots[negative[excludes]].tolist(), inverse[excludes].tolist()
        ):
            excluded.setdefault(row, []).append(list_spans[i])
        return excluded

    def _gains(
        self, list_ids: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lists' concatenated items and their weights scaled by `factors` / 2 ** 16."""
        starts = self._starts[list_ids]
        sizes = self._sizes[list_ids]
        parts = map(
            self._words.__getitem__,
            map(slice, starts.tolist(), (starts + sizes).tolist()),
        )
        words = np.frombuffer(b"".join(parts), np.uint32)
        gains = words & (1 << self._bits) - 1
        gains *= factors.repeat(sizes)
        gains += (1 << 16) - 1
        gains >>= 16
        return words >> self._bits, gains.astype(np.uint16)

    def _start_from(self, bands: list[tuple[int, list[int]]]) -> None:
        """Initialize the accumulator row to the sum of a query's bands."""
        if not bands:
            self._row.view(np.uint8).fill(0)
        for i, (factor, terms) in enumerate(bands):
            total = self._full_rows[terms[0]]
            scaled = self._scaled if i else self._row
            for term in terms[1:]:
                total = np.add(total, self._full_rows[term], self._band)
            scaled[:] = total
            scaled *= factor
            if i:
                self._row += scaled

    def _leading(self, cutoff: int, count: int) -> tuple[int, np.ndarray]:
        """Return the cutoff, possibly raised to a rank-`count` estimate, and the groups above it."""
        maxima = np.maximum.reduce(self._groups)
        groups = (maxima > cutoff).nonzero()[0]
        if len(groups) > 3 * count:
            width = min(16 * count, len(maxima))
            pooled_maxima = (
                maxima[: len(maxima) // width * width].reshape(-1, width).max(axis=0)
            )
            cutoff = max(
                cutoff, int(_GUESS * np.partition(pooled_maxima, -count)[-count])
            )
            groups = (maxima > cutoff).nonzero()[0]
        return cutoff, groups

    def _screened(
        self,
        pending: list[tuple],
        thresholds: np.ndarray,
        scales: np.ndarray,
        most: float,
    ) -> ScreenResult:
        """Build a `ScreenResult` from (row, cutoff, candidate groups, bounds) tuples."""
        done, cutoffs, groups, bounds = zip(*pending)
        row_idx = np.arange(len(done)).repeat(list(map(len, groups)))
        done = np.array(done)
        cutoffs = np.array(cutoffs, np.uint16)
        bounds = np.hstack(bounds)
        offsets, group_idx = np.divmod(
            np.flatnonzero(bounds > cutoffs[row_idx]), max(1, len(row_idx))
        )
        is_done = np.bincount(row_idx[group_idx], minlength=len(done)) <= most
        offsets, group_idx = (
            arr[is_done[row_idx[group_idx]]] for arr in (offsets, group_idx)
        )
        rows = done[row_idx[group_idx]]
        columns = offsets * self._groups.shape[1] + np.concatenate(groups)[group_idx]
        floors = np.maximum(thresholds[done], cutoffs / scales[done])
        cells = rows, columns, bounds[offsets, group_idx] / scales[rows]
        return ScreenResult(*cells, done[is_done], floors[is_done])


def estimate_screen_costs(index: InvertedIndex, vectors: SparseRows) -> np.ndarray:
    """Estimate the cost of screening each query, measured in posting additions."""
    term_costs = vectors.totals(
        np.minimum(index.sizes[vectors.terms], _FULL_ROW_SHARE * index.width)
    )
    return _FIXED_COST + 2 * _BAND_COST * index.width + term_costs


def _quantization_steps(index: InvertedIndex, n_dense: int) -> np.ndarray:
    """Return the quantization step of each dense row.

    The step is inversely proportional to the term's median weight, so when a query resembles the
    items, most of its terms get similar factors and share a band.
    """
    if not n_dense:
        return np.zeros(0)
    fractions = (np.arange(256) + 0.5) / 256
    sample = index.list_starts[:n_dense, None] + (
        index.sizes[:n_dense, None] * fractions
    ).astype(int)
    weights = index.listed_weights(sample)
    medians = np.median(weights, axis=1)
    return np.quantile(weights * medians[:, None], _FITTING_SHARE) / _TOP / medians
