"""Test that single-precision prefiltering does not change top-k results for dense vectors."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from filmkin.operators.search import dense
from tests.support import assert_same_rows


@pytest.mark.parametrize(("n_copies", "is_screened"), [(20, True), (8000, False)])
def test_falls_back_to_exact_row_scoring_only_with_many_ties(n_copies, is_screened):
    rng = np.random.default_rng(0)
    values = rng.standard_normal((9001, 16))
    values[:n_copies] = values[0] + 1e-4 * values[:n_copies]
    table = pa.table(
        {"row_id": range(9001), "values": list(values), "bar": np.full(9001, -np.inf)}
    )
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    cosines = unit_vectors[:200] @ unit_vectors.T
    top_k = np.argsort(-cosines.round(6), axis=1, kind="stable")[:, :11]
    with patch.object(
        dense, "promising_cells", wraps=dense.promising_cells
    ) as fallback_spy:
        actual = pa.Table.from_batches(
            dense._search_block(table[:200].to_batches(), table, 11)
        )
    assert_same_rows(
        actual, [(q, item, cosines[q, item]) for (q, _), item in np.ndenumerate(top_k)]
    )
    assert fallback_spy.called != is_screened
