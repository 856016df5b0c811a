"""Test that a thresholded search over a few blocks returns exact results in a single pass."""

from __future__ import annotations

from filmkin.operators.neighbors import ExclusionMode, prepare_neighbor_search
from filmkin.operators.search.blocks import BlockIndex, BlockLimits
from filmkin.operators.search.probing import Probe
from tests.support import assert_same_rows
from tests.test_screen import spy
from tests.test_search import brute_force_top_k
from tests.vectors import random_unit_vectors, materialize_vectors


def test_skips_probe_routing_for_five_blocks(spark):
    matrix = random_unit_vectors(60, 100, 0.2)
    vectors_df = materialize_vectors(spark, matrix)
    limits = BlockLimits(int((matrix > 0).sum()) // 5 + 1)
    with spy(Probe, "routes") as routes_spy, spy(BlockIndex, "_visit") as visit_spy:
        neighbors_df = prepare_neighbor_search(
            vectors_df, 3, ExclusionMode.ITSELF, False, 0.35, limits, Probe()
        )(vectors_df)
    exact_neighbors = brute_force_top_k(matrix, 3, ExclusionMode.ITSELF, False)
    assert_same_rows(neighbors_df, [row for row in exact_neighbors if row[3] >= 0.35])
    assert (routes_spy.call_count, visit_spy.call_count) == (0, 1)
