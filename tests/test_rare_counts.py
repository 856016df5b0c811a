"""Tests that frequent terms are filtered per row, unless there are too many to inline in a plan."""

from __future__ import annotations

from unittest.mock import patch

from filmkin.operators import features
from filmkin.sources.scratch import materialize
from tests.support import measure_shuffle_bytes


def test_frequent_terms_are_filtered_without_shuffle(spark):
    counts_expr = (
        "if(id = 0, map('it\\'s', 1L), map('a' || id, 3L, 'b' || id, 4L, 'it\\'s', 2L))"
    )
    counts_df = materialize(
        spark.range(40).selectExpr("id", f"{counts_expr} AS counts")
    )
    weighting, actual = features.MaxDfCounts(0.05), {}
    model_df = materialize(weighting.fit(counts_df))
    expected = {0: {}} | {row: {f"a{row}": 0.6, f"b{row}": 0.8} for row in range(1, 40)}
    assert not measure_shuffle_bytes(
        spark, lambda: actual.update(weighting.vectors(counts_df, model_df).collect())
    )
    assert actual == expected
    with patch.object(features, "_MAX_STRUCK_TERMS", 0):
        assert dict(weighting.vectors(counts_df, model_df).collect()) == expected
