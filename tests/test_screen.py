"""Tests that integer bounds never prune a match and let long vectors skip frequent-term postings."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from filmkin.operators.search import screen
from filmkin.operators.search.inverted import InvertedIndex
from filmkin.operators.search.screen import CandidateScreen
from filmkin.operators.search.sweep import CandidateSweep
from filmkin.operators.search.tile import Tile
from tests.support import assert_same_rows
from tests.test_search import to_arrow_table
from tests.vectors import random_unit_vectors


def spy(target, name):
    return patch.object(target, name, autospec=True, side_effect=getattr(target, name))


def brute_force_top_cells(queries, items):
    scores = queries @ items.T
    top_items = np.argsort(-scores.round(6), axis=1, kind="stable")[:, :10]
    return [
        (query, item, scores[query, item])
        for (query, _), item in np.ndenumerate(top_items)
    ]


@pytest.fixture(scope="module")
def items():
    return random_unit_vectors(6000, 900, 0.5 / np.arange(1, 901) ** 0.6)


def test_frequent_terms_are_not_accumulated_per_posting(items):
    queries = items[:100]
    with spy(CandidateScreen, "_gains") as gains_spy, spy(
        CandidateSweep, "candidates"
    ) as sweep_spy:
        actual = Tile(to_arrow_table(items)).best(
            to_arrow_table(queries).to_batches(), 10
        )
    assert_same_rows(actual, brute_force_top_cells(queries, items))
    n_accumulated = sum(
        len(CandidateScreen._gains(*call.args)[0]) for call in gains_spy.call_args_list
    )
    assert 0 < n_accumulated < (queries > 0).sum(axis=0) @ (items > 0).sum(axis=0) / 3
    assert not sweep_spy.called


@pytest.mark.parametrize("spread", [0, 0.3, 3])
@pytest.mark.parametrize("share", [0.2, 3])
def test_upper_bounds_hold_for_any_weight_magnitude_and_sign(spread, share):
    rng = np.random.default_rng(1)
    term_mask = rng.random((700, 400)) < share / np.arange(1, 401) ** 0.5
    items = term_mask * rng.lognormal(0, spread, term_mask.shape)
    items[0] = items.max()
    queries = items[:60] * rng.lognormal(0, 5, (60, 1))
    queries[::3, 30], queries[1::3, 40] = -1e12, -0.01
    index = InvertedIndex(to_arrow_table(items))
    for row_ids, thresholds, vectors in index.receive(
        to_arrow_table(queries).to_batches()
    ):
        bounds = np.zeros((len(row_ids), len(items)))
        for candidates in CandidateScreen(index).candidates(
            vectors, np.arange(len(thresholds)), thresholds, np.inf, 700
        ):
            bounds[candidates.rows, candidates.columns] = candidates.bounds
        assert (bounds >= queries[row_ids] @ items.T).all()


@pytest.mark.parametrize("setting", [{"_GUESS": 1}, {"_MAX_TERMS": 15}])
def test_unresolved_queries_fall_back_to_sweep(items, setting):
    with patch.multiple(screen, **setting), spy(
        CandidateSweep, "candidates"
    ) as sweep_spy:
        actual = Tile(to_arrow_table(items)).best(
            to_arrow_table(items[:100]).to_batches(), 10
        )
    assert_same_rows(actual, brute_force_top_cells(items[:100], items))
    assert sweep_spy.called


def test_frequent_term_matching_backs_off_after_failed_trial(items):
    with spy(Tile, "_meet_on_common_terms") as match_spy:
        actual = Tile(to_arrow_table(items)).best(
            to_arrow_table(items[:200]).to_batches(5), 10
        )
    assert_same_rows(actual, brute_force_top_cells(items[:200], items))
    assert 0 < match_spy.call_count < 10
