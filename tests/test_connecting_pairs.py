"""Test that near-duplicate clusters are connected by few edges, even across blocks."""

from __future__ import annotations

import numpy as np

from filmkin.operators.search.blocks import BlockLimits
from filmkin.operators.search.threshold import find_connecting_pairs
from tests.support import reference_connected_components, rows_of
from tests.vectors import random_unit_vectors, materialize_vectors


def test_preserves_connected_components_across_blocks(spark):
    matrix = random_unit_vectors(500, 300, 0.03)
    matrix[:400] += 3 * matrix[[400, 401] * 200]
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    all_edges = set(
        map(tuple, np.argwhere(np.triu(matrix @ matrix.T, 1).round(6) >= 0.4))
    )
    pairs_df = find_connecting_pairs(
        materialize_vectors(spark, matrix), 0.4, 5, BlockLimits(3000)
    )
    edges = [row[:2] for row in rows_of(pairs_df)]
    assert set(edges) <= all_edges and len(edges) < len(all_edges) / 10
    assert reference_connected_components(edges) == reference_connected_components(
        all_edges
    )
