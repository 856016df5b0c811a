"""Tests that thresholded queries scan a block in bulk and their 8-bit bounds never prune a match."""

from __future__ import annotations

import numpy as np
import pytest

from filmkin.operators.search.inverted import InvertedIndex
from filmkin.operators.search.screen import CandidateScreen
from filmkin.operators.search.sieve import ThresholdSieve
from filmkin.operators.search.tile import Tile
from tests.support import assert_same_rows
from tests.test_screen import spy
from tests.test_search import to_arrow_table, normalize_rows
from tests.vectors import random_unit_vectors

TERM_PROBABILITIES = 0.3 / np.arange(1, 1501) ** 0.6


def count_screened_queries(items: np.ndarray) -> int:
    """Run 700 queries, verify their matches and return how many required CandidateScreen."""
    queries = items[:700].copy()
    queries[::7, [2, 400]] = -1000
    scores = queries @ items.T
    ranked_items = np.argsort(-scores.round(6), axis=1, kind="stable")
    thresholds = np.maximum(scores[np.arange(700), ranked_items[:, 15]] - 1e-8, 0)
    pairs = [(query, item) for query in range(700) for item in ranked_items[query, :10]]
    with spy(CandidateScreen, "candidates") as screen_spy:
        actual = Tile(to_arrow_table(items)).best(
            to_arrow_table(queries, thresholds).to_batches(350), 10
        )
    assert_same_rows(
        actual,
        [(*pair, scores[pair]) for pair in pairs if scores[pair] > thresholds[pair[0]]],
    )
    return sum(len(call.args[2]) for call in screen_spy.call_args_list)


def test_thresholded_count_vectors_mostly_skip_per_query_screening():
    assert (
        count_screened_queries(
            normalize_rows(
                np.random.default_rng(0).poisson(TERM_PROBABILITIES, (9000, 1500))
            )
        )
        < 70
    )


def test_sieve_is_not_retried_for_unsuitable_weights():
    with spy(ThresholdSieve, "candidates") as sieve_spy:
        count_screened_queries(random_unit_vectors(9000, 1500, 3 * TERM_PROBABILITIES))
    assert sieve_spy.call_count == 1


@pytest.mark.parametrize("spread", [0, 0.3, 3])
@pytest.mark.parametrize("length", [0, 0.5, 100])
@pytest.mark.parametrize("n_queries", [40, 2500])
def test_upper_bounds_hold_for_any_weight_magnitude_and_sign(spread, length, n_queries):
    rng = np.random.default_rng(1)
    term_mask = rng.random((3000, 400)) < 0.4 / np.arange(1, 401) ** 0.6
    term_mask[[5, 1500]], term_mask[6] = True, np.arange(400) == 399
    items = normalize_rows(term_mask * rng.lognormal(0, spread, term_mask.shape))
    queries = items[:n_queries] * rng.lognormal(0, 5, (n_queries, 1))
    queries[::3, 30], queries[1::3, 40] = -1e12, -0.01
    scores = queries @ items.T
    thresholds = np.maximum(np.sort(scores)[:, -4] * (1 - 1e-9), 0)

    index = InvertedIndex(to_arrow_table(items))
    n_done = 0
    for row_ids, batch_thresholds, vectors in index.receive(
        to_arrow_table(queries, thresholds).to_batches()
    ):
        rows = np.arange(len(row_ids))
        bounds = np.full((len(row_ids), len(items)), np.inf)
        for candidates in ThresholdSieve(index, length).candidates(
            vectors, rows, batch_thresholds, np.inf
        ):
            bounds[candidates.done] = candidates.floors[:, None]
            np.maximum.at(
                bounds,
                (candidates.rows, index.row_ids[candidates.columns]),
                candidates.bounds,
            )
            n_done += len(candidates.done)
        assert (bounds >= scores[row_ids]).all()
    assert n_done
