"""Forward and inverted indexes over one block of items, stored as flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from filmkin.operators.search.sparse_rows import (
    SparseRows,
    flatten,
    concat_ranges,
    split_into_stripes,
)

POSTINGS_PER_STRIPE = 1 << 17
_POSTINGS_PER_QUERY_BATCH = 1 << 18
_PIECES_PER_QUERY_BATCH = 8192
_QUERY_TERMS_PER_STRIPE = 4096
_ITEM_TERMS_PER_STRIPE = 1 << 15
_MARKS = 1 << 18
# Larger than any term ID, with low bits that spread a stripe's rows across the hash filter.
_ROW_STRIDE = (1 << 32) + 162_013
_PREFIX_NORM_STEPS = 1 << 12


class QueryBatch(NamedTuple):
    """A batch of complete queries, encoded with a block's term IDs."""

    row_ids: np.ndarray
    bars: np.ndarray
    vectors: SparseRows

    def where(self, mask: np.ndarray) -> QueryBatch:
        """Return the queries selected by the boolean `mask`."""
        rows = self.vectors
        posting_mask = mask[self.vectors.slots]
        slots = (np.cumsum(mask) - 1)[rows.slots[posting_mask]]
        vectors = SparseRows(
            np.count_nonzero(mask),
            slots,
            rows.terms[posting_mask],
            rows.weights[posting_mask],
        )
        return QueryBatch(self.row_ids[mask], self.bars[mask], vectors)


class InvertedIndex:
    """Inverted index over items (row_id, terms, weights), with term IDs by descending frequency.

    An item's column is its index in `row_ids`. Its prefix norm at a term is its L2 norm up to that
    term. Each term's posting list in `holders` begins at its offset in `list_starts` and is sorted
    by descending prefix norm. The arrays are filled one stripe (a batch of postings) at a time, so
    peak memory during construction stays close to their final size.
    """

    def __init__(self, items: pa.Table):
        if (np.diff(items["row_id"].to_numpy()) < 0).any():
            items = items.sort_by("row_id")
        self.row_ids, columns = np.unique(
            items["row_id"].to_numpy(), return_inverse=True
        )
        self.width = len(self.row_ids)
        lengths = pc.list_value_length(items["terms"]).to_numpy()
        self.lengths = np.bincount(columns, lengths, self.width).astype(np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._vocabulary, self.sizes, self._terms = _encode_terms_by_frequency(
            pc.list_flatten(items["terms"])
        )
        self._weights = np.concatenate(
            [np.zeros(0), *pc.list_flatten(items["weights"]).chunks]
        )
        self.list_starts = np.cumsum(self.sizes) - self.sizes

        self.longest_reach = 1e-9
        for _, span, rows in self.in_stripes():
            self._terms[span], self._weights[span] = rows.terms, rows.weights
            self.longest_reach = rows.reaches().max(initial=self.longest_reach)
        self._make_lists()

    def in_stripes(self) -> Iterator[tuple[np.ndarray, slice, SparseRows]]:
        """Yield (columns, posting slice, sparse vectors) for each stripe of items."""
        for columns in split_into_stripes((self.lengths + 1) / POSTINGS_PER_STRIPE):
            slots = np.repeat(np.arange(len(columns)), self.lengths[columns])
            span = slice(
                self._starts[columns[0]], self._starts[columns[0]] + len(slots)
            )
            yield columns, span, SparseRows(
                len(columns), slots, self._terms[span], self._weights[span]
            )

    def common_postings(self, num_terms: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (columns, slots, terms, weights) per stripe for the `num_terms` most frequent terms."""
        for columns in split_into_stripes((self.lengths + 1) / POSTINGS_PER_STRIPE):
            slots = np.arange(len(columns)).repeat(self.lengths[columns])
            start = self._starts[columns[0]]
            offsets = np.flatnonzero(
                self._terms[start : start + len(slots)] < num_terms
            )
            yield columns, slots[offsets], self._terms[start + offsets], self._weights[
                start + offsets
            ]

    def listed_weights(self, positions: np.ndarray | slice) -> np.ndarray:
        """Return the weights of the postings at the given `positions` in `holders`."""
        return self._weights[self._keys[positions] & self._room - 1]

    def list_ends(self, terms: np.ndarray, prefix_norms: np.ndarray) -> np.ndarray:
        """Return a posting list cutoff per term, from which all prefix norms are below the given one."""
        return np.searchsorted(
            self._keys, self._list_keys(terms, prefix_norms) + self._room
        )

    def receive(self, batches: Iterable[pa.RecordBatch]) -> Iterator[QueryBatch]:
        """Assemble query chunks (row_id, terms, weights, bar) into batches of complete queries.

        A query's chunks must be adjacent. Out-of-vocabulary terms are dropped as they are read,
        which bounds the size of the longest query.
        """
        buffer, num_chunks = [], 0
        for batch in batches:
            lengths = pc.list_value_length(batch["terms"]).to_numpy()
            for stripe in split_into_stripes(
                lengths / _POSTINGS_PER_QUERY_BATCH + 1 / _PIECES_PER_QUERY_BATCH
            ):
                chunks = batch.slice(stripe[0], len(stripe))
                row_ids, thresholds = (
                    chunks[name].to_numpy().copy() for name in ("row_id", "bar")
                )
                chunk_idx, hashes, weights = flatten(chunks)
                terms = self._vocabulary.get_indexer(hashes)
                # Buffer the last query, since it may continue in the next chunks.
                last_query_start = np.argmax(row_ids == row_ids[-1])
                has_complete_query = last_query_start > 0 or (
                    buffer and buffer[-1][0][-1] != row_ids[0]
                )
                for start, stop in [
                    (0, last_query_start),
                    (last_query_start, len(stripe)),
                ][not has_complete_query :]:
                    mask = (terms >= 0) & (chunk_idx >= start) & (chunk_idx < stop)
                    postings = (
                        num_chunks - start + chunk_idx[mask],
                        terms[mask],
                        weights[mask],
                    )
                    buffer.append(
                        (row_ids[start:stop], thresholds[start:stop], *postings)
                    )
                    num_chunks += stop - start
                    if stop == last_query_start:
                        yield _build_query_batch(buffer)
                        buffer, num_chunks = [], 0
        if buffer:
            yield _build_query_batch(buffer)

    def scores(
        self, vectors: SparseRows, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of each (row, column) pair. Pairs must be sorted by row.

        Each stripe of queries records its postings in a Bloom-style hash filter that fits in the
        CPU cache. Only item terms that pass the filter are looked up.
        """
        scores = np.zeros(len(rows))
        is_row_start = np.diff(rows, prepend=-1) != 0
        query_costs = is_row_start * vectors.lengths[rows] / _QUERY_TERMS_PER_STRIPE
        for pairs in split_into_stripes(
            query_costs + self.lengths[columns] / _ITEM_TERMS_PER_STRIPE
        ):
            unique_rows, pair_slots = np.unique(rows[pairs], return_inverse=True)
            query_slots, query_postings = vectors.postings_of(unique_rows)
            query_keys = np.append(
                query_slots * _ROW_STRIDE + vectors.terms[query_postings],
                len(unique_rows) * _ROW_STRIDE,
            )
            hash_filter = np.zeros(_MARKS, bool)
            hash_filter[query_keys & _MARKS - 1] = True
            lengths = self.lengths[columns[pairs]]
            item_postings = concat_ranges(self._starts[columns[pairs]], lengths)
            item_keys = np.repeat(pair_slots * _ROW_STRIDE, lengths) + self._terms.take(
                item_postings
            )
            item_hits = np.flatnonzero(hash_filter.take(item_keys & _MARKS - 1))
            query_hits = np.searchsorted(query_keys, item_keys[item_hits])
            item_hits, query_hits = (
                hits[query_keys[query_hits] == item_keys[item_hits]]
                for hits in (item_hits, query_hits)
            )
            products = (
                vectors.weights[query_postings[query_hits]]
                * self._weights[item_postings[item_hits]]
            )
            pair_idx = np.arange(len(pairs), dtype=np.int32).repeat(lengths)[item_hits]
            scores[pairs] = np.bincount(pair_idx, products, len(pairs))
        return scores

    def _make_lists(self) -> None:
        """Build the posting lists.

        Each sort key stores its posting's position in the low bits, so the keys can be sorted in
        place without a separate index array.
        """
        self._room = 1 << len(self._terms).bit_length()
        self._steps = min(
            _PREFIX_NORM_STEPS, (1 << 62) // self._room // (len(self.sizes) + 1)
        )
        self._keys = np.arange(len(self._terms))
        for _, span, rows in self.in_stripes():
            self._keys[span] += self._list_keys(rows.terms, rows.reaches())
        self._keys.sort()
        posting_columns = np.repeat(np.arange(self.width, dtype=np.int32), self.lengths)
        self.holders = np.empty_like(posting_columns)
        for span in spans(len(posting_columns)):
            self.holders[span] = posting_columns[self._keys[span] & self._room - 1]

    def _list_keys(self, terms: np.ndarray, prefix_norms: np.ndarray) -> np.ndarray:
        """Return integer keys that sort postings by term, then by descending prefix norm."""
        norm_buckets = np.clip(1 - prefix_norms / self.longest_reach, 0, 1) * (
            self._steps - 1
        )
        return (
            terms.astype(np.int64) * self._steps + norm_buckets.astype(np.int64)
        ) * self._room


def spans(num_postings: int) -> Iterator[slice]:
    """Yield slices that cover `num_postings` postings, one stripe at a time."""
    starts = range(0, num_postings, POSTINGS_PER_STRIPE)
    return (slice(start, start + POSTINGS_PER_STRIPE) for start in starts)


def _encode_terms_by_frequency(
    hashes: pa.ChunkedArray,
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the vocabulary by descending frequency, its term counts, and each input's term ID."""
    unique_hashes, counts = (
        np.array(field) for field in hashes.value_counts().flatten()
    )
    # Arrow would otherwise retain its hash table's memory, which the arrays below cannot reuse.
    pa.default_memory_pool().release_unused()
    # Break ties by hash so that term order is independent of the shuffle and sums are deterministic.
    order = np.argsort(unique_hashes)
    order = order[np.argsort(-counts[order], kind="stable")]
    vocabulary = pd.Index(unique_hashes[order])
    term_ids = np.empty(len(hashes), np.int32)
    for chunk, stop in zip(hashes.chunks, accumulate(map(len, hashes.chunks))):
        term_ids[stop - len(chunk) : stop] = vocabulary.get_indexer(chunk.to_numpy())
    return vocabulary, counts[order], term_ids


def _build_query_batch(parts: list[tuple[np.ndarray, ...]]) -> QueryBatch:
    chunk_row_ids, thresholds, chunk_idx, terms, weights = map(
        np.concatenate, zip(*parts)
    )
    row_ids, first_chunk_idx, slots = np.unique(
        chunk_row_ids, return_index=True, return_inverse=True
    )
    vectors = SparseRows(
        len(row_ids), slots[chunk_idx], terms.astype(np.int64), weights
    )
    return QueryBatch(row_ids, thresholds[first_chunk_idx], vectors)
