"""Test that stored vectors are factorized directly, with task-local random initialization."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np

from filmkin.learning import row_blocks
from filmkin.learning.latent import factorize, factorize_blocks
from filmkin.learning.row_blocks import RowBlocks
from filmkin.operators.features import postings_of
from tests.support import rows_of
from tests.vectors import random_unit_vectors, materialize_vectors


def test_vector_factorization_matches_postings_without_shuffling_initial_values(spark):
    matrix = random_unit_vectors(200, 60, 0.05)
    vectors_df = materialize_vectors(spark, matrix)
    with patch.object(row_blocks, "hosted", wraps=row_blocks.hosted) as shuffle_spy:
        actual = dict(
            rows_of(factorize_blocks(RowBlocks.of_vectors(vectors_df), 3, 10).rows)
        )
    shuffled_df, source_df, _ = shuffle_spy.call_args_list[0].args
    assert "values" not in shuffled_df.columns and set(source_df.inputFiles()) == set(
        vectors_df.inputFiles()
    )

    expected = dict(rows_of(factorize(postings_of(vectors_df), ["row_id"], 3, 10).rows))
    assert set(actual) == set(expected) == set(np.flatnonzero(matrix.any(axis=1)))
    for row_id, coordinates in expected.items():
        np.testing.assert_allclose(
            np.abs(actual[row_id]), np.abs(coordinates), atol=1e-9
        )
