"""Tests for graph algorithms on topologies not covered by the film tables."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np

from filmkin.operators import graph
from filmkin.plans.graph import neighbor_communities
from tests.support import assert_same_rows, reference_connected_components, rows_of


def make_edges_df(spark, edges):
    rows = [(*edge, 1.0)[:3] for edge in edges]
    return spark.createDataFrame(rows, "source long, target long, weight double")


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    shuffled = random.Random(1).sample(range(300), 300)
    edges = [*pairwise(shuffled), *pairwise(range(1000, 1200)), (5000, 5000)]
    edges += [(2999, leaf) for leaf in range(2000, 2100)] * 2
    expected = [
        (node, min_node)
        for node, min_node in reference_connected_components(edges).items()
        if node != min_node
    ]
    assert_same_rows(graph.connected_components(make_edges_df(spark, edges)), expected)


def test_hop_counts_follow_directed_edges_to_any_depth(spark):
    edges_df = make_edges_df(
        spark, [*pairwise(range(18)), (17, 0), (3, 6), (99, 0), (12, 2)]
    )
    expected = [(node, node if node < 6 else node - 2) for node in range(18)]
    assert_same_rows(graph.compute_hop_counts(edges_df, 0), expected)


def test_random_walk_matches_transition_matrix_power(spark):
    edges_df = make_edges_df(
        spark, [(0, 1, 3.0), (0, 2, 1.0), (1, 0, 0.5), (1, 2, 0.5), (3, 0, 1.0)]
    )
    transition_matrix = np.array([[0.2, 0.6, 0.2], [0.6, 0, 0.4], [1, 0, 0]])
    scores_df = graph.random_walk_with_restart(
        spark.range(4), edges_df, start=0, steps=7, restart=0.2
    )
    assert_same_rows(
        scores_df, enumerate(np.linalg.matrix_power(transition_matrix, 7)[0])
    )


def test_cliques_joined_by_single_edges_are_separate_communities(spark):
    cliques = [range(start, start + 8) for start in (0, 10, 20)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)] + [
        (0, 10),
        (11, 20),
    ]
    community_by_node = dict(
        rows_of(graph.detect_communities(make_edges_df(spark, edges), tolerance=0.001))
    )
    assert [
        len({community_by_node[node] for node in clique}) for clique in cliques
    ] == [1, 1, 1]
    assert len(set(community_by_node.values())) == 3
