"""Tests that factorization shuffles the basis once per block, not one basis row per posting."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from filmkin.learning import row_blocks
from filmkin.learning.latent import factorize
from filmkin.operators.features import postings_of
from tests.support import rows_of, measure_shuffle_bytes
from tests.vectors import random_unit_vectors, materialize_vectors

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_multi_block_factorization_returns_projections_with_bounded_shuffle(
    spark, settings
):
    matrix = random_unit_vectors(3000, 200, 0.1)
    results = []
    postings_df = postings_of(materialize_vectors(spark, matrix))

    def collect_factors():
        results.extend(map(rows_of, factorize(postings_df, ["row_id"], 32, 10)[:2]))

    with settings(LARGE_TABLE_CONF), patch.object(
        row_blocks, "POSTINGS_PER_BLOCK", 25_000
    ):
        assert measure_shuffle_bytes(spark, collect_factors) < 250 * np.count_nonzero(
            matrix
        )
    row_factors, term_factors = map(dict, results)
    basis = np.array([term_factors[f"t{term}"] for term in range(200)])
    assert basis.T @ basis == pytest.approx(np.eye(32), abs=1e-9)
    np.testing.assert_allclose(
        [row_factors[row] for row in range(3000)], matrix @ basis, atol=1e-9
    )
