"""Compute 8-bit upper bounds on the scores of several hundred queries against a block at once.

With count and TF-IDF weighting, nearly every posting weight is a term factor times an item factor.
An item is therefore encoded as a "stack" (its frequent terms, repeated in proportion to weight) and
a "quota" (the integer sum that corresponds to any query's threshold). Each batch of queries, or
"panel", has a lookup table with one row of quantized weights per frequent term, and each item sums
the table rows in its stack within the CPU cache. When most scores are far below the threshold,
several queries share a column that stores their maximum, and are evaluated individually only for
items that reach their quota. Rare terms are accumulated from their posting lists.

All values are rounded up, so other weighting schemes loosen the bounds but never drop a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from filmkin.operators.search.inverted import POSTINGS_PER_STRIPE, InvertedIndex, spans
from filmkin.operators.search.screen import ScreenResult
from filmkin.operators.search.sparse_rows import (
    SparseRows,
    positions_within_rows,
    concat_ranges,
    split_into_stripes,
)

_COLUMNS = 256
_MAX_SUMS = 48 << 20
_SUMS_PER_STEP = 1 << 17
# A term gets a lookup table row if more than this fraction of queries is expected to contain it.
_LINE_SHARE, _MAX_LINES = 1 / 500, 1 << 14
# Items whose stack would exceed this size are matched through posting lists only.
_MAX_STACK_HEIGHT = 96
# An item's sum starts at `_FULL` minus its quota, so it reaches the threshold at `_FULL`.
_FULL, _USUAL_QUOTA = 128, 48
# A byte clamped to `_FULL` can take `_LINES_PER_CUT` more values up to `_TOP` without overflowing.
_TOP, _LINES_PER_CUT = 21, 6
# Per-query weights have this many times the resolution of their shared column's weights.
_FINE = 12
# Queries share a column while their mean scores sum to less than this fraction of the threshold.
_COLUMN_LOAD, _MAX_SHARING = 0.4, 8
# Skip a query if its list postings, or the quotas it reaches, exceed these fractions of the items.
_MOST_LISTED, _MOST_FILLED = 1 / 2, 1 / 16
# A bank is a group of columns whose sums for one item fill a 64-bit word.
_BANK = 8
_FULL_BYTES = 0x8080_8080_8080_8080
_EVEN_BYTES = 0x00FF_00FF_00FF_00FF
# Item position, query slot ("seat") within the bank and gain are packed into one word for sorting.
_SEAT_BITS, _GAIN_BITS = 6, 8
_SEATS = 1 << _SEAT_BITS
_TOP_GAIN = (1 << _GAIN_BITS) - 1
_PLACE_SHIFT = _SEAT_BITS + _GAIN_BITS
# Factors are estimates; without slack, a weight just above their product would be stacked twice.
_SLACK_FACTOR = 1.02
# Compensates for float32 rounding error.
_ROUNDING_FACTOR = 1 + 1e-6


class _QueryPostings(NamedTuple):
    """Query postings sorted by query slot (`seats`).

    Each has a lookup table row and value (`lines`, `numbers`), a posting list range (`starts`,
    `sizes`) and a weight divided by the query's threshold (`weights`).
    """

    seats: np.ndarray
    lines: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray


class ThresholdSieve:
    """Prunes most indexed items for queries with a threshold and about `query_length` terms."""

    def __init__(self, index: InvertedIndex, query_length: float):
        self._index = index
        query_freqs = index.sizes[:_MAX_LINES] * (query_length / len(index.holders))
        self._n_lines = max(1, np.count_nonzero(query_freqs > _LINE_SHARE))
        self._term_factors, item_factors = _factors(index, self._n_lines)
        self._scale = _USUAL_QUOTA * np.median(item_factors)
        quotas = np.clip(self._scale / item_factors, 1, _FULL).astype(int)
        sizes, terms, is_unstacked = _build_item_stacks(
            index, self._term_factors, self._scale / quotas
        )

        # Sort items by stack size so the stacks in each chunk need little padding.
        self._columns = np.argsort(sizes, kind="stable")
        self._quotas, self._heights = quotas[self._columns], sizes[self._columns]
        self._lines = terms[
            concat_ranges((np.cumsum(sizes) - sizes)[self._columns], self._heights)
        ]
        self._bottoms = np.cumsum(self._heights) - self._heights
        self._width = 1 << int(
            np.log2(np.clip(_MAX_SUMS / index.width, _BANK, _COLUMNS))
        )
        self._steps = []
        for start in range(0, index.width, _SUMS_PER_STEP // self._width):
            span = slice(start, start + _SUMS_PER_STEP // self._width)
            depths = np.arange(self._heights[span][-1])[:, None]
            stacks = self._lines.take(self._bottoms[span] + depths, mode="clip")
            stacks[depths >= self._heights[span]] = self._n_lines
            self._steps.append((span, stacks))
        self._make_lists(quotas, is_unstacked)
        self._sums = np.empty((self._width // _BANK, index.width), np.uint64)

    def candidates(
        self,
        vectors: SparseRows,
        rows: np.ndarray,
        thresholds: np.ndarray,
        max_candidates: float,
    ) -> Iterator[ScreenResult]:
        """Yield the cells of `rows` that may exceed their threshold, one panel of rows at a time.

        Rows with no threshold, very long posting lists or more than `max_candidates` candidates
        are omitted from `done`.
        """
        has_threshold = (thresholds > 1e-30) & (vectors.lengths > 0)
        factors = (
            has_threshold * _ROUNDING_FACTOR / np.where(has_threshold, thresholds, 1)
        )
        weights = np.maximum(vectors.weights, 0) * factors.repeat(vectors.lengths)
        table_rows = np.minimum(vectors.terms, self._n_lines)
        values = weights * np.append(self._scale * self._term_factors, 0).take(
            table_rows
        )
        values *= values <= _TOP
        list_ids = vectors.terms + len(self._index.sizes) * (values > 0)
        starts = self._edges.take(list_ids)
        sizes = (self._edges.take(list_ids + 1) - starts) * (weights > 0)
        rows = rows[
            (
                has_threshold
                & (vectors.totals(sizes) <= _MOST_LISTED * self._index.width)
            )[rows]
        ]
        if not len(rows):
            return

        doc_freqs = self._index.sizes.take(table_rows, mode="clip")
        mean_scores = (
            vectors.totals(values * doc_freqs) / _USUAL_QUOTA / self._index.width
        )
        for panel in self._panels(vectors, rows, mean_scores):
            # A slot encodes the query's column and its offset among the queries sharing it.
            columns, offsets = np.divmod(
                np.arange(len(panel)), -(-len(panel) // self._width)
            )
            row_by_slot = np.full(self._width * _MAX_SHARING, -1)
            row_by_slot[columns * _MAX_SHARING + offsets] = panel
            query_idx, positions = vectors.postings_of(panel)
            slots = np.flatnonzero(row_by_slot >= 0)[query_idx]
            fields = table_rows, values, starts, sizes, weights
            postings = _QueryPostings(slots, *(arr.take(positions) for arr in fields))
            self._add_stacks(postings)

            results = []
            bank_edges = np.searchsorted(
                slots, range(0, slots[-1] + _SEATS + 1, _SEATS)
            )
            for bank, (start, stop) in enumerate(pairwise(bank_edges)):
                bank_postings = _QueryPostings(*(arr[start:stop] for arr in postings))
                passed_slots, *cells, is_done = self._passed(
                    bank, bank_postings, max_candidates
                )
                queries = row_by_slot[bank * _SEATS :][:_SEATS]
                results.append(
                    (queries[passed_slots], *cells, queries[is_done & (queries >= 0)])
                )
            query_idx, items, ratios, done = map(np.concatenate, zip(*results))
            yield ScreenResult(
                query_idx,
                self._columns[items],
                ratios * thresholds[query_idx],
                done,
                thresholds[done],
            )

    def _make_lists(self, quotas: np.ndarray, is_unstacked: np.ndarray) -> None:
        """Pack each posting into a word: item position and quantized product of weight and quota.

        For terms in the lookup table, postings of items without a stack are copied to a second
        list, stored at the term ID plus the vocabulary size.
        """
        index = self._index
        max_value = (1 << _PLACE_SHIFT) - 1
        dtype = (
            np.uint32 if index.width.bit_length() + _PLACE_SHIFT <= 32 else np.uint64
        )
        item_bits = np.argsort(self._columns).astype(dtype) << _PLACE_SHIFT
        ends = np.cumsum(index.sizes[: self._n_lines])
        unstacked_postings = np.flatnonzero(is_unstacked[index.holders[: ends[-1]]])
        edges = len(index.holders) + np.searchsorted(
            unstacked_postings, np.append(0, ends)
        )
        self._edges = np.append(index.list_starts, edges)
        self._list_step = _FULL * index.longest_reach / max_value
        self._words = np.empty(self._edges[-1], dtype)
        for span in spans(len(index.holders)):
            items = index.holders[span]
            quantized = np.ceil(
                index.listed_weights(span) * quotas[items] / self._list_step
            )
            self._words[span][: len(quantized)] = item_bits[items] | np.minimum(
                quantized, max_value
            ).astype(dtype)
        self._words[len(index.holders) :] = self._words[unstacked_postings]

    def _panels(
        self, vectors: SparseRows, rows: np.ndarray, mean_scores: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each panel's rows in slot order. Lower `mean_scores` allow larger panels."""
        rows = rows[np.argsort(-mean_scores[rows], kind="stable")]
        terms = np.append(vectors.terms, [0, 0, 0])
        while len(rows):
            median_score = np.median(mean_scores[rows[: 4 * self._width]])
            per_column = int(
                np.clip(_COLUMN_LOAD / max(median_score, 1e-9), 1, _MAX_SHARING)
            )
            if len(rows) <= min(per_column + 1, _MAX_SHARING) * self._width:
                per_column += 1
            panel, rows = np.split(rows, [per_column * self._width])
            # Queries with the same most frequent terms loosen a shared column's bound the least.
            yield panel[
                np.lexsort(terms[vectors.starts[panel] + np.arange(3)[::-1, None]])
            ]

    def _add_stacks(self, postings: _QueryPostings) -> None:
        """Compute every item's column sums for a panel and store them contiguously by bank."""
        table = _aligned_zeros(self._n_lines + 1, self._width)
        cells = postings.lines * self._width + postings.seats // _MAX_SHARING
        np.maximum.at(table.ravel(), cells, np.ceil(postings.numbers).astype(np.uint8))
        offsets = (
            np.arange(_FULL, -1, -1, np.uint8)
            .repeat(self._width)
            .reshape(-1, self._width)
        )
        buffers = _aligned_zeros(3, _SUMS_PER_STEP // self._width, self._width)
        buffers[2] = _FULL
        for span, stacks in self._steps:
            sums, gathered, caps = buffers[:, : stacks.shape[1]]
            offsets.take(self._quotas[span], 0, sums, "clip")
            for depth, table_rows in enumerate(stacks.astype(np.intp)):
                if depth and not depth % _LINES_PER_CUT:
                    np.minimum(sums, caps, out=sums)
                sums += table.take(table_rows, 0, gathered, "clip")
            self._sums[:, span] = sums.view(np.uint64).T

    def _listed(self, postings: _QueryPostings) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed (item position, slot) cells in a bank's posting lists and their gains.

        For duplicate cells, the first occurrence holds the total gain and the rest are zero.
        """
        slots, _, _, starts, sizes, weights = postings
        words = self._words.take(concat_ranges(starts, sizes), mode="clip")
        gains = (
            np.minimum(weights * self._list_step, _TOP_GAIN)
            .astype(np.float32)
            .repeat(sizes)
        )
        quantized = words & (1 << _PLACE_SHIFT) - 1
        gains *= quantized.astype(np.int16)
        words -= quantized
        words |= np.minimum(np.ceil(gains, out=gains), _TOP_GAIN, out=gains).astype(
            np.uint8
        )
        words |= ((slots & _SEATS - 1) << _GAIN_BITS).astype(words.dtype).repeat(sizes)
        words.sort()
        cells = words >> _GAIN_BITS
        gains = words & _TOP_GAIN
        duplicates = np.flatnonzero(cells[1:] == cells[:-1]) + 1
        runs = np.flatnonzero(np.diff(duplicates, prepend=-1) > 1)
        gains[duplicates[runs] - 1] += np.add.reduceat(
            gains[duplicates], runs, dtype=gains.dtype
        )
        gains[duplicates] = 0
        return cells, gains

    def _passed(
        self, bank: int, postings: _QueryPostings, max_candidates: float
    ) -> tuple[np.ndarray, ...]:
        """Find a bank's cells that reach their quota, filtering by shared column, then by query.

        Returns their slots, item positions and bounds as multiples of the threshold, followed by a
        mask of the slots that are done.
        """
        sums, (cells, gains) = self._sums[bank], self._listed(postings)
        flagged_items = np.flatnonzero(sums & _FULL_BYTES != 0)
        stack_hits = np.flatnonzero(sums[flagged_items].view(np.uint8) >= _FULL)
        stack_hits = flagged_items[stack_hits // _BANK] * _BANK + (
            stack_hits & _BANK - 1
        )
        sum_idx = (cells // _MAX_SHARING).astype(np.intp)
        list_hits = np.flatnonzero(
            sums.view(np.uint8).take(sum_idx, mode="clip") + gains >= _FULL
        )
        list_hits = list_hits[gains[list_hits] > 0]
        sum_idx = np.append(stack_hits, sum_idx[list_hits])
        is_saturated = np.bincount(
            sum_idx & _BANK - 1, minlength=_BANK
        ) > _MOST_FILLED * len(sums)
        keep_mask = ~is_saturated[sum_idx & _BANK - 1]
        items = sum_idx[keep_mask] // _BANK
        columns = sum_idx[keep_mask] & _BANK - 1
        list_hits = list_hits[keep_mask[len(stack_hits) :]]

        totals = self._own_sums(postings, items, columns).astype(np.float32)
        gain_idx = (
            np.arange(len(items) - len(list_hits), len(items)),
            cells[list_hits] & _MAX_SHARING - 1,
        )
        totals[gain_idx] += np.where(
            gains[list_hits] < _TOP_GAIN, gains[list_hits] * _FINE, np.inf
        )
        quotas = (_FINE * self._quotas[items]).astype(np.float32)
        passing, offsets = np.divmod(
            np.flatnonzero(totals >= quotas[:, None]), _MAX_SHARING
        )
        slots = columns[passing] * _MAX_SHARING + offsets
        is_done = ~is_saturated.repeat(_MAX_SHARING) & (
            np.bincount(slots, minlength=_SEATS) <= max_candidates
        )
        results = (
            slots,
            items[passing],
            totals[passing, offsets] / quotas[passing].astype(float),
        )
        return *(arr[is_done[slots]] for arr in results), is_done

    def _own_sums(
        self, postings: _QueryPostings, items: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """For each (item position, bank column) pair, sum the stack per query in that column."""
        fine_table = np.zeros((self._n_lines + 1, _SEATS), np.uint8)
        fine_table[postings.lines, postings.seats & _SEATS - 1] = np.ceil(
            postings.numbers * _FINE
        )
        sums = np.zeros((len(items), _MAX_SHARING), np.uint16)
        for stripe in split_into_stripes(
            _MAX_SHARING * self._heights[items] / POSTINGS_PER_STRIPE
        ):
            sizes = self._heights[items[stripe]]
            cells = self._lines.take(
                concat_ranges(self._bottoms[items[stripe]], sizes)
            ).astype(np.intp)
            cells *= _BANK
            cells += columns[stripe].repeat(sizes)
            # Accumulate four 16-bit sums per word (SWAR); none is large enough to carry.
            words = fine_table.view(np.uint64).take(cells)
            starts = np.cumsum(sizes) - sizes
            for parity in range(2):
                totals = np.add.reduceat(words >> 8 * parity & _EVEN_BYTES, starts)
                sums[stripe, parity::2] = totals.view(np.uint16).reshape(
                    len(stripe), -1
                )
        return sums


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned byte array. Alignment makes addition about 25% faster."""
    buffer = np.zeros(prod(shape) + 64, np.uint8)
    return buffer[-buffer.ctypes.data % 64 :][: prod(shape)].reshape(shape)


def _factors(index: InvertedIndex, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimate frequent-term and item factors whose products slightly exceed most weights."""
    fractions = (np.arange(31) + 0.5) / 31
    sample = index.list_starts[:n_terms, None] + (
        index.sizes[:n_terms, None] * fractions
    ).astype(int)
    sample_weights = index.listed_weights(sample)
    sample_items = index.holders[sample]
    item_factors = np.zeros(index.width)
    for _ in range(2):
        term_factors = np.median(
            sample_weights / (item_factors[sample_items] if item_factors.any() else 1),
            axis=1,
        )
        for columns, slots, terms, weights in index.common_postings(n_terms):
            # Positive float32 values sort in the same order as their bit patterns.
            keys = np.sort(
                slots << 32
                | (weights / term_factors[terms]).astype(np.float32).view(np.int32)
            )
            lengths = np.bincount(slots, minlength=len(columns))
            median_idx = (np.cumsum(lengths) - (lengths + 1) // 2)[lengths > 0]
            item_factors[columns[lengths > 0]] = (
                keys[median_idx].astype(np.int32).view(np.float32) + 1e-30
            )
    item_factors[item_factors == 0] = np.median(item_factors[item_factors > 0])
    return term_factors, item_factors * _SLACK_FACTOR


def _build_item_stacks(
    index: InvertedIndex, term_factors: np.ndarray, item_steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's stack size, the concatenated stacks and a mask of items too big to stack."""
    sizes = np.zeros(index.width, int)
    stacks = []
    is_unstacked = np.zeros(index.width, bool)
    for columns, slots, terms, weights in index.common_postings(len(term_factors)):
        repeats = np.ceil(weights / term_factors[terms] / item_steps[columns][slots])
        required = np.bincount(slots, repeats, len(columns))
        is_unstacked[columns] = required > _MAX_STACK_HEIGHT
        sizes[columns] = np.where(required > _MAX_STACK_HEIGHT, 0, required)
        stacks.append(
            terms.repeat(
                np.where(required[slots] > _MAX_STACK_HEIGHT, 0, repeats).astype(int)
            )
        )
    return sizes, np.concatenate(stacks).astype(np.uint16), is_unstacked
