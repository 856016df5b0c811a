"""Tests that Naive Bayes prediction aggregates the scores for all labels within a task."""

from __future__ import annotations

import numpy as np

from filmkin.learning.naive_bayes import predict_labels
from filmkin.sources.scratch import materialize
from tests.support import assert_same_rows, measure_shuffle_bytes
from tests.vectors import random_unit_vectors, materialize_vectors


def test_shuffle_size_does_not_scale_with_documents_times_labels(spark, settings):
    matrix = random_unit_vectors(4000, 40, 0.4)
    evidence = np.random.default_rng(0).integers(1, 4, (40, 60))
    model_rows = [
        (f"t{t}", f"{label:02d}", int(e)) for (t, label), e in np.ndenumerate(evidence)
    ]
    model_df = materialize(
        spark.createDataFrame(model_rows, "term string, label string, evidence long")
    )
    documents_df = materialize_vectors(spark, matrix).selectExpr(
        "row_id", "map_keys(vector) AS tokens"
    )
    expected_labels = 59 - ((matrix > 0) @ evidence)[:, ::-1].argmax(axis=1)
    expected = [(row, f"{label:02d}") for row, label in enumerate(expected_labels)]
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(large_table_conf):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: assert_same_rows(predict_labels(documents_df, model_df), expected),
        )
    assert shuffle_bytes < 40 * np.count_nonzero(matrix)
