"""Flat-array utilities for sparse vectors and scored cells, used by executor-side search steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmkin.functions.vectors import ROUNDING_OFFSET, SCORE_DECIMALS

CELLS_PER_STRIPE = 1 << 20
_SCALE = 10.0**SCORE_DECIMALS
# Scores that differ by more than this cannot tie once they are rounded.
TIE_MARGIN = 2 / _SCALE
_SKETCH_WORDS = 4
_SKETCH_DEPTH = 16
# Partial norms are rounded up to multiples of (row norm / _SKETCH_STEPS), so they fit in 16 bits.
_SKETCH_STEPS = 65_000


class SparseRows:
    """Sparse matrix of (slot, term, weight) postings, sorted by slot (row index) and then term."""

    def __init__(
        self, n_rows: int, slots: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ):
        order = stable_argsort(slots * (int(terms.max(initial=0)) + 1) + terms)
        self.slots = slots[order]
        self.terms = terms[order]
        self.weights = weights[order]
        self.lengths = np.bincount(slots, minlength=n_rows)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def where(self, mask: np.ndarray) -> SparseRows:
        """Return the same rows with only the postings selected by `mask`."""
        filtered = self.slots[mask], self.terms[mask], self.weights[mask]
        return SparseRows(len(self.lengths), *filtered)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-posting `values` by row."""
        return np.bincount(self.slots, values, len(self.lengths))

    def reaches(self) -> np.ndarray:
        """Return the L2 norm of each row's prefix up to and including each posting, rounded up."""
        sums = np.cumsum(np.append(0, self.weights**2))
        return np.sqrt(sums[1:] - np.repeat(sums[self.starts], self.lengths) + 1e-9)

    def postings_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each posting of `rows`, return its row's index in `rows` and its array position."""
        lengths = self.lengths[rows]
        return np.repeat(np.arange(len(rows)), lengths), concat_ranges(
            self.starts[rows], lengths
        )


class BitSketches:
    """Each row's terms hashed into a few hundred bits, giving cheap upper bounds on dot products.

    If two rows share n bits, their dot product is at most the product of the L2 norms of each
    row's n highest-weight bits.
    """

    def __init__(self, n_rows: int, chunks: Iterable[SparseRows]):
        """Build the sketches from consecutive `chunks` of rows."""
        self._words = np.zeros((_SKETCH_WORDS, n_rows), np.uint64)
        self._lengths = np.zeros(n_rows * _SKETCH_DEPTH, np.uint16)
        self._steps = np.zeros(n_rows, np.float32)
        offset, n_bits = 0, 64 * _SKETCH_WORDS
        for rows in chunks:
            keys, sq_norms = sum_by_key(
                rows.slots * n_bits + rows.terms % n_bits, rows.weights**2
            )
            slots, bits = np.divmod(keys, n_bits)
            flags = np.uint64(1) << (bits % 64).astype(np.uint64)
            np.add.at(self._words.ravel(), bits // 64 * n_rows + offset + slots, flags)
            depths = np.minimum(positions_within_rows(slots) + 1, _SKETCH_DEPTH - 1)
            ranks = np.empty_like(slots)
            ranks[np.argsort(-sq_norms)] = np.arange(len(sq_norms))
            sorted_sq_norms = sq_norms[np.argsort(slots * len(sq_norms) + ranks)]
            table = np.zeros((len(rows.lengths), _SKETCH_DEPTH))
            np.add.at(table.ravel(), slots * _SKETCH_DEPTH + depths, sorted_sq_norms)
            norms = np.sqrt(table.cumsum(axis=1))
            steps = np.maximum(norms[:, -1:], 1e-12) / _SKETCH_STEPS
            self._lengths[offset * _SKETCH_DEPTH :][: table.size] = np.ceil(
                norms / steps
            ).ravel()
            # Inflate slightly so float32 rounding never makes a bound too small.
            self._steps[offset:][: len(table)] = steps.ravel() * (1 + 4e-7)
            offset += len(table)

    def bounds(
        self, rows: np.ndarray, other: BitSketches, columns: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the score of each `rows[i]` with row `columns[i]` of `other`."""
        n_shared = np.zeros(len(rows), np.int16)
        for words, other_words in zip(self._words, other._words):
            n_shared += np.bitwise_count(words[rows] & other_words[columns])
        np.minimum(n_shared, _SKETCH_DEPTH - 1, out=n_shared)
        return self._lengths_at(rows, n_shared) * other._lengths_at(columns, n_shared)

    def _lengths_at(self, rows: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
        return self._steps.take(rows) * self._lengths.take(
            rows * _SKETCH_DEPTH + n_bits
        )


def flatten(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the `terms` and `weights` list columns into (row index, term, weight) arrays."""
    row_idx = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["terms"]).to_numpy()
    )
    return row_idx, *(
        pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "weights")
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the non-negative `keys`.

    When a key and its index fit in one int64, sorting the packed values is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed += np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of `values` per key. Keys must be non-negative."""
    order = stable_argsort(keys)
    keys = keys[order]
    is_first = np.diff(keys, prepend=-1) > 0
    return keys[is_first], np.bincount(np.cumsum(is_first) - 1, values[order])


def promising_cells(
    scores: np.ndarray, count: int, bars: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, columns) for a superset of each row's top `count` cells above its threshold.

    `bars` holds the per-row thresholds. Ties are broken by lowest column index.
    """
    n_rows, n_cols = scores.shape
    n_groups = max(256, 4 * count)
    if n_cols >= n_groups:
        # At least `count` column groups contain a score this high, so lower ones need no sorting.
        maxima = (
            scores[:, : n_cols - n_cols % n_groups]
            .reshape(n_rows, -1, n_groups)
            .max(axis=1)
        )
        bars = np.maximum(
            bars, np.partition(maxima, -count, axis=1)[:, -count] - TIE_MARGIN
        )
    is_candidate = scores > bars[:, None]
    if np.count_nonzero(is_candidate) > n_rows * max(count, n_cols // 16):
        # Sorting many ties would be expensive, so compute each row's exact top-k cutoff.
        keys = np.floor(scores * _SCALE + ROUNDING_OFFSET) * n_cols - np.arange(n_cols)
        is_candidate &= keys >= np.partition(keys, -count, axis=1)[:, [-count]]
    return np.divmod(np.flatnonzero(is_candidate), n_cols)


def top_k_indices_per_row(
    rows: np.ndarray, items: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each row's top `count` entries by rounded score, with ties by item."""
    order = np.lexsort((items, -np.floor(scores * _SCALE + ROUNDING_OFFSET), rows))
    return order[positions_within_rows(rows[order]) < count]


def positions_within_rows(rows: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its row. `rows` must be sorted."""
    positions = np.arange(len(rows))
    return positions - np.maximum.accumulate(
        positions * (np.diff(rows, prepend=-1) > 0)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def split_into_stripes(costs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of nonzero `costs` in batches that sum to at most 1 or hold one entry."""
    positions = np.flatnonzero(costs)
    cum_costs, start = np.cumsum(costs[positions]), 0
    while start < len(positions):
        stop = max(
            start + 1,
            np.searchsorted(cum_costs, 1 + (cum_costs[start - 1] if start else 0)),
        )
        yield positions[start:stop]
        start = stop
