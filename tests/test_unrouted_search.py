"""Vectors with many terms are searched against every block, avoiding shuffles to compute bounds."""

from __future__ import annotations

from unittest.mock import patch

from filmkin.operators.neighbors import ExclusionMode, prepare_neighbor_search
from filmkin.operators.search import routing
from filmkin.operators.search.blocks import BlockLimits
from tests.support import assert_same_rows
from tests.test_search import brute_force_top_k
from tests.vectors import random_unit_vectors, materialize_vectors


def test_multi_block_search_skips_block_maxima_for_long_vectors(spark):
    matrix = random_unit_vectors(60, 100, 0.3)
    vectors_df = materialize_vectors(spark, matrix)
    with patch.object(
        routing, "block_maxima", wraps=routing.block_maxima
    ) as block_maxima_spy:
        neighbors_df = prepare_neighbor_search(
            vectors_df, 3, ExclusionMode.ITSELF, limits=BlockLimits(500)
        )(vectors_df)
    assert_same_rows(
        neighbors_df, brute_force_top_k(matrix, 3, ExclusionMode.ITSELF, False)
    )
    assert not block_maxima_spy.called
