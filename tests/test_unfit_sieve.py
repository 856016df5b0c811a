"""A task releases its candidate filter (`ThresholdSieve`) once it stops using it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from filmkin.operators.search.sieve import ThresholdSieve
from filmkin.operators.search.tile import Tile
from tests.support import assert_same_rows
from tests.test_screen import spy
from tests.test_search import to_arrow_table


def test_releases_candidate_filter_that_resolves_too_few_queries():
    items = to_arrow_table(np.full((9000, 4), 0.5))
    queries = (
        items[:300]
        .drop_columns("bar")
        .append_column("bar", pa.array(np.full(300, 0.5)))
    )
    tile = Tile(items)
    with spy(ThresholdSieve, "candidates") as candidates_spy:
        actual = tile.best(queries.to_batches(), 2)
    assert candidates_spy.called and tile._sieve is None
    assert_same_rows(
        actual, [(query, item, 1.0) for query in range(300) for item in range(2)]
    )
