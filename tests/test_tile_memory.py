"""Task memory usage scales with the size of the item block, not the number of queries."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from filmkin.operators.search.tile import Tile
from tests.support import assert_same_rows
from tests.test_search import PIECE_COLUMNS, to_arrow_table
from tests.vectors import random_unit_vectors


def test_indexing_peak_memory_is_bounded_per_posting():
    n_rows, terms_per_row = 50_000, 40
    terms = np.random.default_rng(0).integers(
        0, 1000, (n_rows, terms_per_row)
    ) + 1000 * np.arange(terms_per_row)
    offsets = np.arange(n_rows + 1, dtype=np.int32) * terms_per_row
    flat_arrays = terms.ravel(), np.full(terms.size, terms_per_row**-0.5)
    list_arrays = [pa.ListArray.from_arrays(offsets, values) for values in flat_arrays]
    items = pa.table([np.arange(n_rows), *list_arrays, np.zeros(n_rows)], PIECE_COLUMNS)
    tracemalloc.start()
    try:
        assert len(Tile(items).best(items[:300].to_batches(), 3)) == 900
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 70 * terms.size


def test_streams_results_for_queries_split_across_batches():
    matrix = random_unit_vectors(60, 30, 0.3)
    query_chunks = [
        to_arrow_table(matrix * (np.arange(30) % 3 == chunk_id))
        for chunk_id in range(3)
    ]
    query_batches = iter(pa.concat_tables(query_chunks).sort_by("row_id").to_batches(2))
    result_batches = Tile(to_arrow_table(matrix)).matches(query_batches, 4)
    first_batch = next(result_batches)
    assert query_batches.__length_hint__() > 80
    similarities = matrix @ matrix.T
    top_k_indices = np.argsort(-similarities.round(6), axis=1, kind="stable")[:, :4]
    expected = [
        (query, item, similarities[query, item])
        for (query, _), item in np.ndenumerate(top_k_indices)
    ]
    assert_same_rows(pa.Table.from_batches([first_batch, *result_batches]), expected)
