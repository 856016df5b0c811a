"""Score document quality with boosted trees trained on text statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, xxhash64

from filmkin.llm.boosted_trees import BoostingParams, TreeEnsemble, fit_trees
from filmkin.llm.text_statistics import STATISTIC_NAMES, text_statistics
from filmkin.sources.scratch import materialize


class ClassificationResult(NamedTuple):
    """Rows (doc_id, score) and the fitted model, which `quality_score` can apply to other texts."""

    scores: DataFrame
    model: TreeEnsemble


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> ClassificationResult:
    """Train on `labels` (doc_id, quality) and predict each document's probability of quality 1.

    The trees are fitted on a seeded sample of at most `max_examples` labelled documents and score
    all documents from their text alone. Tied splits resolve to the first feature in the seeded
    feature order, at its lowest threshold.

    Null text is scored as empty, and long texts are not truncated. Every row is scored, including
    those with a null or duplicate doc_id. Null labels are ignored, and if a doc_id has several
    labels the highest is used. Other columns are ignored. With no labels every score is 0.5, and
    empty input returns no scores.
    """
    features = materialize(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )
    doc_labels = (
        labels.groupBy("doc_id").agg(expr("max(quality) = 1 AS is_good")).dropna()
    )
    labelled = features.join(doc_labels, "doc_id")
    sample_key = xxhash64(lit(boosting.seed), "doc_id") / 2.0**64 + 0.5
    # Pre-filter so that only about twice the sample size reaches the task that applies the limit.
    examples = (
        labelled.where(sample_key * labelled.count() <= 2 * max_examples)
        .orderBy(sample_key, "statistics")
        .limit(max_examples)
        .toArrow()
    )
    model = fit_trees(
        _to_feature_matrix(examples["statistics"]),
        examples["is_good"].to_numpy(),
        boosting,
    )
    scores = features.select(
        "doc_id", quality_score("statistics", model).alias("score")
    )
    return ClassificationResult(scores, model)


def quality_score(statistics: Column | str, model: TreeEnsemble) -> Column:
    """Score a `text_statistics` column with the model."""

    @arrow_udf("double")
    def predict(rows: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_feature_matrix(rows)))

    return predict(statistics)


def _to_feature_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), len(STATISTIC_NAMES))
