"""Test that exact per-cell scoring uses little memory and is unaffected by marker collisions."""

from __future__ import annotations

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest

from filmkin.operators.search import inverted, sparse_rows
from tests.test_search import to_arrow_table
from tests.vectors import random_unit_vectors


def assert_all_cell_scores() -> None:
    matrix = random_unit_vectors(30, 60, 0.3)
    index = inverted.InvertedIndex(to_arrow_table(matrix))
    for row_ids, _, vectors in index.receive(to_arrow_table(matrix).to_batches()):
        scores = index.scores(vectors, *np.divmod(np.arange(30 * len(row_ids)), 30))
        np.testing.assert_allclose(
            scores, (matrix[row_ids] @ matrix.T).ravel(), atol=1e-12
        )


def test_scoring_small_block_has_low_peak_memory():
    assert_all_cell_scores()
    tracemalloc.start()
    try:
        assert_all_cell_scores()
        assert tracemalloc.get_traced_memory()[1] < 2 << 20
    finally:
        tracemalloc.stop()


def test_term_marker_collisions_do_not_affect_scores():
    with patch.object(inverted, "_MARKS", 4):
        assert_all_cell_scores()


@pytest.mark.parametrize("step", [1, 1 << 58])
def test_argsort_is_stable_for_small_and_large_keys(step):
    keys = np.random.default_rng(0).integers(0, 20, 500) * step
    assert (sparse_rows.stable_argsort(keys) == np.argsort(keys, kind="stable")).all()
