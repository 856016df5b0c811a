"""Tests that search on long vectors with distant neighbors is exact and needs few dot products."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from filmkin.operators.search.inverted import InvertedIndex
from filmkin.operators.search.tile import Tile
from tests.support import assert_same_rows
from tests.test_search import to_arrow_table
from tests.vectors import random_unit_vectors


@pytest.mark.parametrize("places_known", [0, 3, 30])
def test_few_pairs_beyond_top_k_are_scored_exactly(places_known):
    items = random_unit_vectors(14_000, 700, 0.5 / np.arange(1, 701) ** 0.5)
    queries = items[:600].copy()
    queries[::7, [2, 400]] = -1000
    scores = queries @ items.T
    ranked_items = np.argsort(-scores.round(6), axis=1, kind="stable")
    thresholds = (scores[np.arange(600), ranked_items[:, places_known]] - 1e-8) * bool(
        places_known
    )
    pairs = [(query, item) for query in range(600) for item in ranked_items[query, :10]]
    expected = [
        (*pair, scores[pair]) for pair in pairs if scores[pair] > thresholds[pair[0]]
    ]

    exact_scores_fn = InvertedIndex.scores
    with patch.object(
        InvertedIndex, "scores", autospec=True, side_effect=exact_scores_fn
    ) as scores_spy:
        actual = Tile(to_arrow_table(items)).best(
            to_arrow_table(queries, thresholds).to_batches(), 10
        )
    assert_same_rows(actual, expected)
    assert sum(len(call.args[2]) for call in scores_spy.call_args_list) < 100 * len(
        queries
    )
