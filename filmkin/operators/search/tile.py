"""The per-task step of block search: find the top-k items of one block for each of its queries.

A query is first scored against the items that share a rare term with it, and the k-th best score
raises its threshold. Any other item can score only on common terms. These are ordered by descending
frequency, and a row's prefix norm (its reach) at a term is its norm up to that term, so a pair
scores at most the product of its prefix norms at the last shared term (Anastasiu and Karypis, CIKM
2015). Posting lists are sorted by prefix norm, and a query scans all of them in lockstep until that
bound falls to its rising threshold. Candidates are pruned with `BitSketches` before exact scoring.

This works well for short rows with close neighbours. For long texts with distant neighbours the
bounds prune little, so the whole block goes through a `CandidateScreen` instead, or through a
`CandidateSweep` where the screen is too coarse. Large batches of such queries that already have a
threshold go through a `ThresholdSieve`, which is cheaper still. A small sample of queries runs as a
trial to decide whether the rest should scan the posting lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from filmkin.operators.search.inverted import (
    POSTINGS_PER_STRIPE,
    QueryBatch,
    InvertedIndex,
)
from filmkin.operators.search.screen import CandidateScreen, estimate_screen_costs
from filmkin.operators.search.sieve import ThresholdSieve
from filmkin.operators.search.sparse_rows import (
    CELLS_PER_STRIPE,
    TIE_MARGIN,
    BitSketches,
    SparseRows,
    top_k_indices_per_row,
    positions_within_rows,
    promising_cells,
    concat_ranges,
    split_into_stripes,
    sum_by_key,
)
from filmkin.operators.search.sweep import (
    EXACT_SCORE_COST,
    CandidateSweep,
    batch_cell_indices,
)

# A term is rare if its document frequency within the block is at most this.
_RARE_TERM_MAX_DF = 64
# Decreasing score bounds down to which the common-term posting lists are scanned, one per step.
_THRESHOLD_LEVELS = [*0.85 ** np.arange(1, 25), 0.0]
# Cost of checking a pair, in accumulated postings. Seeking within a list costs twice as much.
_LOOKUP_COST = 25
# A query's posting list scan is aborted once it costs as much as this many screens.
_PATIENCE = 5
_QUERIES_PER_TRIAL = 128
# Trials pause while their accumulated overhead exceeds this share of the total screening cost.
_TRIAL_SHARE = 1 / 100
# A term that touches this share of the score matrix is cheaper to include in the dense product.
_BUSY_SHARE = 1 / 400
_MAX_MATRIX_CELLS = 1 << 23
# The sieve scans the whole block, which pays off only with at least this many queries and items.
_LEAST_SIEVED_QUERIES = 128
_LEAST_SIEVED_ITEMS = 8192
# A query with more sieve candidates than this per top-k slot needs the screen's tighter bounds.
_SIEVED_CELLS_PER_PLACE = 12
_MATCH_ARROW_SCHEMA = pa.schema(
    {"query": pa.int64(), "item": pa.int64(), "similarity": pa.float64()}
)


class _QueryState:
    """Queries in block-local term IDs, with their current top-k items and entry thresholds."""

    def __init__(
        self, vectors: SparseRows, thresholds: np.ndarray, count: int, n_common: int
    ):
        self.vectors = vectors
        self.bars = thresholds
        self.count = count
        self._n_common = n_common
        self.items = np.full((len(thresholds), count), -1)
        self.scores = np.zeros((len(thresholds), count))

    @cached_property
    def common(self) -> SparseRows:
        """The query postings that have a common term and a positive weight."""
        vectors = self.vectors
        return vectors.where((vectors.terms < self._n_common) & (vectors.weights > 0))

    @cached_property
    def sketches(self) -> BitSketches:
        """Bit sketches of the `common` postings."""
        return BitSketches(len(self.bars), [self.common])

    def offer(self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored cells into the top-k lists. Cells must be distinct and not yet listed."""
        above_threshold = scores > self.bars[rows]
        rows = rows[above_threshold]
        columns = columns[above_threshold]
        scores = scores[above_threshold]
        changed_rows = np.unique(rows)
        row_indices, ranks = np.nonzero(self.items[changed_rows] >= 0)
        entries = changed_rows[row_indices], ranks
        rows = np.append(rows, entries[0])
        columns = np.append(columns, self.items[entries])
        scores = np.append(scores, self.scores[entries])
        top_k = top_k_indices_per_row(rows, columns, scores, self.count)
        entries = rows[top_k], positions_within_rows(rows[top_k])
        self.items[entries], self.scores[entries] = columns[top_k], scores[top_k]
        self.bars[changed_rows] = np.maximum(
            self.bars[changed_rows], self.scores[changed_rows, -1] - TIE_MARGIN
        )


class Tile:
    """An inverted index of items (row_id, terms, weights) with integer terms and positive weights.

    `visits` counts queries, and `cells_scored` counts query-item pairs each time one is checked.
    """

    def __init__(self, items: pa.Table):
        self.cells_scored = self.visits = 0
        self._index = InvertedIndex(items)
        self._width, self._sizes = self._index.width, self._index.sizes
        self._n_common = np.count_nonzero(self._sizes > _RARE_TERM_MAX_DF)
        self._spent = self._trial_debt = self._sieve_balance = 0
        self._sieve: ThresholdSieve | None = None

    def best(self, batches: Iterable[pa.RecordBatch], count: int) -> pa.Table:
        """Collect the output of `matches` into one table."""
        return pa.Table.from_batches(self.matches(batches, count), _MATCH_ARROW_SCHEMA)

    def matches(
        self, batches: Iterable[pa.RecordBatch], count: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield (query, item, similarity) for each query's top `count` items above its threshold.

        Queries are rows (row_id, terms, weights, bar), where `bar` is the threshold. A long query
        may span several adjacent rows. Queries are streamed, so memory use does not depend on how
        many there are.
        """
        for batch in self._index.receive(batches):
            if self._trial_debt > 0:
                yield self._answer(batch, count, by_lists=False)[0]
                continue
            is_trial = np.arange(len(batch.row_ids)) % _QUERIES_PER_TRIAL == 0
            trial_matches, lists_are_cheaper = self._answer(
                batch.where(is_trial), count, by_lists=True
            )
            yield trial_matches
            if not is_trial.all():
                yield self._answer(batch.where(~is_trial), count, lists_are_cheaper)[0]

    @cached_property
    def _sketches(self) -> BitSketches:
        parts = (
            rows.where(rows.terms < self._n_common)
            for *_, rows in self._index.in_stripes()
        )
        return BitSketches(self._width, parts)

    @cached_property
    def _screen(self) -> CandidateScreen:
        return CandidateScreen(self._index)

    @cached_property
    def _sweep(self) -> CandidateSweep:
        return CandidateSweep(self._index)

    def _answer(
        self, batch: QueryBatch, count: int, by_lists: bool
    ) -> tuple[pa.RecordBatch, bool]:
        """Return the batch's matches and whether they cost less than screening every query."""
        queries = _QueryState(batch.vectors, batch.bars, count, self._n_common)
        rows = np.arange(len(batch.row_ids))
        cost_before = self._spent
        screen_costs = estimate_screen_costs(self._index, batch.vectors)
        self.visits += len(rows)
        if by_lists:
            self._meet_on_rare_terms(queries)
            rows = self._meet_on_common_terms(
                queries, _PATIENCE * screen_costs / _LOOKUP_COST
            )
        overhead = (
            self._spent - cost_before + screen_costs[rows].sum() - screen_costs.sum()
        )
        self._trial_debt += max(overhead, 0) - _TRIAL_SHARE * screen_costs.sum()
        if self._width >= _LEAST_SIEVED_ITEMS and self._sieve_balance >= 0:
            rows = self._sieve_rows(queries, rows)
        if len(rows):
            rows = self._screen_rows(queries, rows)
        if len(rows):
            self._score_whole_rows(queries, self._sweep_rows(queries, rows))
        entries = np.nonzero(queries.items >= 0)
        item_ids = self._index.row_ids[queries.items[entries]]
        matches = [batch.row_ids[entries[0]], item_ids, queries.scores[entries]]
        return pa.record_batch(matches, schema=_MATCH_ARROW_SCHEMA), overhead < 0

    def _meet_on_rare_terms(self, queries: _QueryState) -> None:
        rare = queries.vectors.where(queries.vectors.terms >= self._n_common)
        for stripe in split_into_stripes(
            rare.totals(self._sizes[rare.terms]) / POSTINGS_PER_STRIPE
        ):
            cells, rare_scores = sum_by_key(
                *self._products(rare, *rare.postings_of(stripe))
            )
            self._judge(
                queries, stripe[cells // self._width], cells % self._width, rare_scores
            )

    def _meet_on_common_terms(
        self, queries: _QueryState, max_postings: np.ndarray
    ) -> np.ndarray:
        """Scan the common-term lists. Return the queries aborted for exceeding `max_postings`."""
        common, index = queries.common, self._index
        prefix_norms = common.reaches()
        starts = index.list_starts[common.terms]
        cursors = starts
        is_aborted = np.zeros(len(queries.bars), bool)
        is_active = ~is_aborted
        for level in _THRESHOLD_LEVELS:
            postings = np.flatnonzero(is_active[common.slots])
            min_norms = (
                np.maximum(queries.bars, level)[common.slots[postings]]
                / prefix_norms[postings]
            )
            self._spent += 2 * _LOOKUP_COST * len(postings)
            depths = np.zeros_like(cursors)
            depths[postings] = np.maximum(
                index.list_ends(common.terms[postings], min_norms) - cursors[postings],
                0,
            )
            is_aborted |= common.totals(cursors + depths - starts) > max_postings
            for stripe in split_into_stripes(
                common.totals(depths) * ~is_aborted / POSTINGS_PER_STRIPE
            ):
                _, postings = common.postings_of(stripe)
                rows = np.repeat(common.slots[postings], depths[postings])
                self._judge(
                    queries,
                    rows,
                    index.holders[concat_ranges(cursors[postings], depths[postings])],
                    0.0,
                )
            cursors = cursors + depths
            is_active = ~is_aborted & (queries.bars < level)
        return np.flatnonzero(is_aborted)

    def _products(
        self, rows: SparseRows, positions: np.ndarray, postings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join query `postings` to items by term; return stripe cells and weight products."""
        sizes = self._sizes[rows.terms[postings]]
        item_postings = concat_ranges(
            self._index.list_starts[rows.terms[postings]], sizes
        )
        cells = (
            np.repeat(positions * self._width, sizes)
            + self._index.holders[item_postings]
        )
        return cells, np.repeat(
            rows.weights[postings], sizes
        ) * self._index.listed_weights(item_postings)

    def _judge(
        self,
        queries: _QueryState,
        rows: np.ndarray,
        columns: np.ndarray,
        rare_scores: np.ndarray | float,
    ) -> None:
        """Score the cells whose rare-term score plus sketch bound exceeds their threshold."""
        self.cells_scored += len(rows)
        self._spent += _LOOKUP_COST * len(rows)
        bounds = rare_scores + queries.sketches.bounds(rows, self._sketches, columns)
        self._score_cells(queries, rows, columns, bounds)

    def _score_cells(
        self,
        queries: _QueryState,
        rows: np.ndarray,
        columns: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        """Score the cells with the highest bounds first, to raise the threshold for the rest."""
        pending = np.flatnonzero(bounds > queries.bars[rows])
        pending = pending[np.argsort(rows[pending] + 1 / (2 + bounds[pending]))]
        is_first_pass = positions_within_rows(rows[pending]) < 2 * queries.count
        for subset in (pending[is_first_pass], pending[~is_first_pass]):
            subset = subset[bounds[subset] > queries.bars[rows[subset]]]
            subset = subset[
                (queries.items[rows[subset]] != columns[subset, None]).all(axis=1)
            ]
            if len(subset):
                keys = np.sort(rows[subset] * self._width + columns[subset])
                cells = np.divmod(keys[np.diff(keys, prepend=-1) > 0], self._width)
                self._spent += EXACT_SCORE_COST * self._index.lengths[cells[1]].sum()
                queries.offer(*cells, self._index.scores(queries.vectors, *cells))

    def _affordable_cells(self, count: int) -> float:
        """Return the number of candidates above which scoring the whole row is cheaper."""
        return 4 * count + self._width / (self._index.lengths.mean() + 16)

    def _sieve_rows(self, queries: _QueryState, rows: np.ndarray) -> np.ndarray:
        """Complete the top-k lists of `rows` with the sieve and return the unresolved rows.

        Once unresolved rows outnumber resolved ones, the sieve is a poor fit for the weights and
        is disabled.
        """
        n_attempted = np.count_nonzero(queries.bars[rows] > 0)
        if n_attempted < _LEAST_SIEVED_QUERIES:
            return rows
        self._sieve_balance -= n_attempted
        vectors = queries.vectors
        is_unresolved = np.ones(len(queries.bars), bool)
        self._sieve = sieve = self._sieve or ThresholdSieve(
            self._index, vectors.lengths[rows].mean()
        )
        max_candidates = min(
            self._affordable_cells(queries.count),
            _SIEVED_CELLS_PER_PLACE * queries.count,
        )
        for candidates in sieve.candidates(vectors, rows, queries.bars, max_candidates):
            self._score_cells(
                queries, candidates.rows, candidates.columns, candidates.bounds
            )
            is_unresolved[candidates.done] = False
            self._sieve_balance += 2 * len(candidates.done)
            self.cells_scored += len(candidates.done) * self._width
        if self._sieve_balance < 0:
            self._sieve = None
        return rows[is_unresolved[rows]]

    def _screen_rows(self, queries: _QueryState, rows: np.ndarray) -> np.ndarray:
        """Complete the top-k lists of `rows` with the screen and return the unresolved rows."""
        floors = np.full(len(queries.bars), np.inf)
        max_candidates = self._affordable_cells(queries.count)
        for candidates in self._screen.candidates(
            queries.vectors, rows, queries.bars, max_candidates, queries.count
        ):
            self._score_cells(
                queries, candidates.rows, candidates.columns, candidates.bounds
            )
            floors[candidates.done] = candidates.floors
        self.cells_scored += len(rows) * self._width
        return rows[floors[rows] > queries.bars[rows]]

    def _sweep_rows(self, queries: _QueryState, rows: np.ndarray) -> np.ndarray:
        """Rebuild the top-k lists of `rows`. Return rows with too many ties to score one by one."""
        index, overflow_rows = self._index, []
        max_candidates = self._affordable_cells(queries.count)

        def iter_candidates_within_limit() -> Iterator[tuple[int, np.ndarray]]:
            candidates = self._sweep.candidates(
                queries.vectors, rows, queries.bars, queries.count
            )
            for row, columns, _ in candidates:
                if len(columns) > max_candidates:
                    overflow_rows.append(row)
                else:
                    yield row, columns

        queries.items[rows], queries.scores[rows] = -1, 0
        self.cells_scored += len(rows) * self._width
        for cells in batch_cell_indices(iter_candidates_within_limit()):
            queries.offer(*cells, index.scores(queries.vectors, *cells))
        return np.array(overflow_rows, np.int64)

    def _score_whole_rows(self, queries: _QueryState, rows: np.ndarray) -> None:
        """Fill the top-k lists of `rows` by scoring them against every item.

        The densest terms use a matrix product; the rest are accumulated from their posting lists.
        """
        if not len(rows):
            return
        vectors, index = queries.vectors, self._index
        query_counts = np.bincount(
            vectors.terms[vectors.postings_of(rows)[1]], minlength=len(self._sizes)
        )
        densities = query_counts * self._sizes / (len(rows) * self._width)
        dense_terms = np.flatnonzero(densities > _BUSY_SHARE)
        dense_terms = dense_terms[np.argsort(-densities[dense_terms], kind="stable")][
            : _MAX_MATRIX_CELLS // self._width
        ]
        n_dense = len(dense_terms)
        dense_ids = np.full(len(densities), n_dense)
        dense_ids[dense_terms] = np.arange(n_dense)
        item_matrix = np.zeros((n_dense, self._width))
        for term_row, start, size in zip(
            item_matrix, index.list_starts[dense_terms], self._sizes[dense_terms]
        ):
            span = slice(start, start + size)
            term_row[index.holders[span]] = index.listed_weights(span)

        stripe_size = max(1, CELLS_PER_STRIPE // max(self._width, n_dense))
        for stripe in np.split(rows, range(stripe_size, len(rows), stripe_size)):
            positions, postings = vectors.postings_of(stripe)
            query_matrix = np.zeros((len(stripe), n_dense + 1))
            query_matrix[positions, dense_ids[vectors.terms[postings]]] = (
                vectors.weights[postings]
            )
            scores = query_matrix[:, :-1] @ item_matrix
            is_sparse = dense_ids[vectors.terms[postings]] == n_dense
            np.add.at(
                scores.ravel(),
                *self._products(vectors, positions[is_sparse], postings[is_sparse]),
            )
            self.cells_scored += scores.size
            positions, columns = promising_cells(
                scores, queries.count, queries.bars[stripe]
            )
            queries.offer(stripe[positions], columns, scores[positions, columns])
