"""Test that multi-block search pads only incomplete neighbor lists with zero-score films."""

from __future__ import annotations

from unittest.mock import patch

from filmkin.operators import neighbors
from filmkin.operators.neighbors import ExclusionMode, prepare_neighbor_search
from filmkin.operators.search.blocks import BlockLimits
from tests.support import assert_same_rows
from tests.test_search import brute_force_top_k
from tests.vectors import random_unit_vectors, materialize_vectors


def test_full_neighbor_lists_are_not_padded(spark):
    matrix = random_unit_vectors(40, 30, 0.4)
    matrix[:, 0] = matrix[[20, 30]] = 0
    # This row matches many others, but the scores round to zero and tie with non-matches.
    matrix[30, :2] = 1, 1e-8
    vectors_df = materialize_vectors(spark, matrix)
    with patch.object(neighbors, "fillers", wraps=neighbors.fillers) as fillers_spy:
        neighbors_df = prepare_neighbor_search(
            vectors_df, 3, ExclusionMode.ITSELF, True, limits=BlockLimits(300)
        )(vectors_df)
    assert_same_rows(
        neighbors_df, brute_force_top_k(matrix, 3, ExclusionMode.ITSELF, True)
    )
    assert_same_rows(fillers_spy.call_args.args[0].select("row_id"), [(20,), (30,)])
