"""Tests that block-wise training results do not depend on how documents are partitioned."""

from __future__ import annotations

from unittest.mock import patch

from filmkin.learning import row_blocks
from filmkin.learning.topics import fit_topic_mixtures
from filmkin.operators.features import postings_of
from tests.support import assert_same_rows, rows_of
from tests.vectors import random_unit_vectors, materialize_vectors


def test_topic_mixtures_are_independent_of_block_size(spark):
    postings_df = postings_of(
        materialize_vectors(spark, random_unit_vectors(120, 80, 0.1))
    ).selectExpr("row_id", "term", "ceil(4 * weight) AS tf", "row_id % 3 AS cluster_id")
    single_block_rows = rows_of(fit_topic_mixtures(postings_df, ["row_id"], 3, 0.05))
    with patch.object(row_blocks, "POSTINGS_PER_BLOCK", 200):
        assert_same_rows(
            fit_topic_mixtures(postings_df, ["row_id"], 3, 0.05), single_block_rows
        )
