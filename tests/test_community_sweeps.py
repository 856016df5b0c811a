"""Test that splitting a hub node's edges across tasks does not change the detected communities."""

from __future__ import annotations

from itertools import combinations
from unittest.mock import patch

from filmkin.operators import graph
from tests.support import assert_same_rows, rows_of
from tests.test_graph import make_edges_df


def test_communities_are_independent_of_edge_chunk_size(spark):
    pairs = [
        pair
        for start in (0, 10, 20)
        for pair in combinations(range(start, start + 6), 2)
    ]
    edges_df = make_edges_df(
        spark, pairs + [(node, 99, 0.1 + node / 100) for node in range(30)]
    )
    expected = rows_of(graph.detect_communities(edges_df, tolerance=0.5))
    with patch.object(graph, "_TIES_PER_PIECE", 4):
        assert_same_rows(graph.detect_communities(edges_df, tolerance=0.5), expected)
