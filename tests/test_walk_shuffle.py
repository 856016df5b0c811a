"""Each random walk step joins one row per node rather than one row per edge."""

from __future__ import annotations

from unittest.mock import patch

from filmkin.operators import graph
from tests.support import assert_same_rows


def test_materializes_transitions_as_one_row_per_node(spark):
    edges_df = spark.range(100).selectExpr(
        "id div 10 AS source", "id % 10 AS target", "1D AS weight"
    )
    with patch.object(graph, "materialize", wraps=graph.materialize) as materialize_spy:
        scores_df = graph.random_walk_with_restart(
            spark.range(10), edges_df, start=0, steps=2, restart=0.2
        )
    assert_same_rows(scores_df, enumerate([0.28] + [0.08] * 9))
    assert materialize_spy.call_args.args[0].count() == 10
