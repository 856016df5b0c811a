"""Tests that indexing a block does not copy its postings in the Arrow memory pool."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from filmkin.operators.search.inverted import InvertedIndex


def test_multi_batch_block_is_indexed_without_arrow_copies():
    n_rows, terms_per_row = 25_000, 40
    terms = np.random.default_rng(0).integers(
        0, 50, (n_rows, terms_per_row)
    ) + 50 * np.arange(terms_per_row)
    offsets = np.arange(n_rows + 1, dtype=np.int32) * terms_per_row
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values.ravel())
        for values in (terms, terms + 1.0)
    ]
    table = pa.table([np.arange(n_rows), *list_arrays], ["row_id", "terms", "weights"])
    pool = pa.default_memory_pool()
    bytes_before = pool.total_bytes_allocated()
    index = InvertedIndex(pa.Table.from_batches(table.to_batches(3000)))
    assert pool.total_bytes_allocated() - bytes_before < 2 * terms.size

    doc_freqs = np.bincount(terms.ravel())
    terms_by_freq_desc = np.argsort(-doc_freqs, kind="stable")
    expected = np.repeat(terms_by_freq_desc + 1.0, doc_freqs[terms_by_freq_desc])
    assert np.array_equal(index.listed_weights(slice(None)), expected)
