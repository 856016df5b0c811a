from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from filmkin.llm.boosted_trees import BoostingParams, fit_trees
from filmkin.llm.quality_classifier import classify_quality
from filmkin.llm.queries import quality_scores
from filmkin.llm.text_statistics import STATISTIC_NAMES, compute_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_parquet_rows, table
from tests.support import rows_of

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def ring():
    points = np.random.default_rng(0).uniform(-1, 1, (4000, 4)).astype(np.float32)
    is_inside = np.hypot(points[:, 0], points[:, 1]) < 0.7
    return fit_trees(points[:3000], is_inside[:3000]), points[3000:], is_inside[3000:]


def test_trees_learn_nonlinear_decision_boundary(ring):
    model, points, is_inside = ring
    assert np.mean((model.predict(points) > 0.5) == is_inside) > 0.96


def test_vectorized_prediction_matches_tree_traversal(ring):
    model, points, _ = ring
    for point, probability in zip(points[:30], model.predict(points)):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


@pytest.mark.parametrize("seed", range(5))
def test_split_gains_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 12, (600, 4)).astype(float)
    labels = (rng.random(600) < matrix[:, 0] * matrix[:, 1] / 130).astype(float)
    params = BoostingParams(trees=1, depth=3, feature_share=1)
    model = fit_trees(matrix, labels, params)
    base_rate = 1 / (1 + np.exp(-model.bias))

    def score_node(mask):
        return (base_rate - labels[mask]).sum() ** 2 / (
            mask.sum() * base_rate * (1 - base_rate) + 1
        )

    def compute_gain(mask, goes_right):
        child_masks = [mask & ~goes_right, mask & goes_right]
        return (sum(map(score_node, child_masks)) - score_node(mask)) * (
            min(map(sum, child_masks)) >= params.min_leaf_rows
        )

    node_masks = [np.ones(600, bool)]
    for mask, feature, threshold in zip(
        node_masks, model.features[0], model.thresholds[0]
    ):
        best_gain = max(
            compute_gain(mask, column > value)
            for column in matrix.T
            for value in range(12)
        )
        goes_right = matrix[:, feature] > threshold
        assert compute_gain(mask, goes_right) == pytest.approx(
            best_gain * (best_gain > params.min_gain)
        )
        node_masks += [mask & ~goes_right, mask & goes_right]


def test_split_ties_use_the_lower_threshold():
    matrix = np.repeat([[0.0], [1], [2], [3]], 10, axis=0)
    model = fit_trees(
        matrix, np.repeat([0.0, 1, 1, 0], 10), BoostingParams(trees=1, depth=1)
    )
    assert model.thresholds[0, 0] == 0.5


def test_computes_statistics_for_short_text():
    actual = dict(
        zip(
            STATISTIC_NAMES,
            compute_statistics(b"Go go now.\n\nGo go now.\nstop"),
            strict=True,
        )
    )
    expected = {
        "words": 7,
        "mean_word_length": 20 / 7,
        "distinct_words": 3 / 7,
        "echoed_words": 2 / 7,
        "repeated_pairs": 2 / 7,
        "lines": 3,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "upper_case": 2 / 27,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not compute_statistics(b"").any()


def test_scores_all_edge_case_rows_with_capped_training_sample(spark):
    texts = {
        100 + i: prose(i, 50) if i % 2 else prose(i, 50).upper() for i in range(200)
    }
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *texts.items(), (101, texts[101]), (None, "x")],
    )
    labels = table(
        spark,
        [*((i, i % 2) for i in texts), (101, 0), (3, None), (None, 1)],
        LABELS_SCHEMA,
    )
    scores = rows_of(classify_quality(docs, labels, max_examples=60).scores)
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == scores[1][1]
    assert all(
        (score > 0.5) == doc_id % 2 for doc_id, score in scores if doc_id in texts
    )


def test_handles_empty_labels_and_documents(spark):
    labels = table(spark, [], LABELS_SCHEMA)
    assert rows_of(classify_quality(documents(spark, [(1, "a")]), labels).scores) == [
        (1, 0.5)
    ]
    assert classify_quality(documents(spark, []), labels).scores.collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    predictions = {
        row.doc_id: row for row in quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0)
        for i, row in predictions.items()
    )
    held_out = [
        row
        for row in read_parquet_rows(sample_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row["quality"] for row in held_out]
        )
        > 0.97
    )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    is_held_out = col("doc_id").isin([row["doc_id"] for row in held_out])
    spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert rows_of(quality_scores(spark, str(tmp_path))) == rows_of(
        predictions.values()
    )
