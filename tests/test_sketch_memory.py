"""Tests that sketches add little memory overhead to short rows and tightly bound dot products."""

from __future__ import annotations

import numpy as np

from filmkin.operators.search.sparse_rows import BitSketches, SparseRows
from tests.vectors import random_unit_vectors


def test_sketches_use_under_72_bytes_per_row_and_give_valid_upper_bounds():
    matrix = random_unit_vectors(300, 200, 0.02) * np.logspace(-9, 9, 300)[:, None]
    row_indices, terms = np.nonzero(matrix)
    sketches = BitSketches(
        len(matrix),
        [SparseRows(len(matrix), row_indices, terms, matrix[row_indices, terms])],
    )
    assert sum(array.nbytes for array in vars(sketches).values()) < 72 * len(matrix)

    dot_products = matrix @ matrix.T
    rows, columns = np.indices(dot_products.shape).reshape(2, -1)
    bounds = sketches.bounds(rows, sketches, columns).reshape(dot_products.shape)
    assert (bounds >= dot_products).all()
    np.testing.assert_allclose(bounds.diagonal(), dot_products.diagonal(), rtol=1e-4)
