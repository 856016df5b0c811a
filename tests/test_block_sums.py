"""Test that block sums can be shuffled in single precision while totals keep full precision."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow as pa

from filmkin.learning import row_blocks
from filmkin.learning.latent import aggregate_block_sums, factorize
from filmkin.learning.row_blocks import build_partial_sum_batches
from filmkin.operators.features import postings_of
from tests.support import rows_of, measure_shuffle_bytes
from tests.vectors import random_unit_vectors, materialize_vectors


def test_single_precision_reduces_shuffle_size_and_preserves_totals(spark):
    rng, results = np.random.default_rng(0), []
    sums = rng.standard_normal((3, 500, 32))
    totals = rng.standard_normal((3, 2, 32))
    terms = pa.chunked_array([np.arange(500)])
    batches = [
        batch
        for block in zip(sums, totals)
        for batch in build_partial_sum_batches(terms, *block)
    ]
    partials_df = spark.createDataFrame(pa.Table.from_batches(batches))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.extend(aggregate_block_sums(partials_df, 32, "float"))
    )
    assert shuffle_bytes < 6 * sums.size
    sums_by_term = [values for _, values in sorted(rows_of(results[0]))]
    np.testing.assert_allclose(sums_by_term, sums.sum(axis=0), rtol=0, atol=1e-6)
    np.testing.assert_allclose(results[1], totals.sum(axis=0), rtol=0, atol=1e-14)


def test_multi_block_factorization_matches_single_block(spark):
    postings_df = postings_of(
        materialize_vectors(spark, random_unit_vectors(120, 80, 0.1))
    )
    single_block = factorize(postings_df, ["row_id"], 3, 10)
    with patch.object(row_blocks, "POSTINGS_PER_BLOCK", 500):
        multi_block = factorize(postings_df, ["row_id"], 3, 10)
    coordinates = (
        [values for _, values in sorted(rows_of(factors.rows))]
        for factors in (multi_block, single_block)
    )
    np.testing.assert_allclose(*coordinates, rtol=0, atol=1e-6)
