"""Combine multiple similarity scores into a single relevance probability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, sqrt


def with_probability(
    pairs: DataFrame, score_cols: Sequence[str], label_col: str, is_training: Column
) -> DataFrame:
    """Add the `probability` that the label is 1; null unless the training set has both classes.

    Fits a logistic regression on the square roots of the scores. Most cosine similarities are
    near 0, and the square root spreads them out.
    """
    features_df = pairs.withColumn(
        "features", array_to_vector(array(*map(sqrt, score_cols)))
    )
    training_df = features_df.where(is_training)
    if training_df.select(label_col).distinct().count() < 2:
        return pairs.withColumn("probability", lit(None).cast("double"))
    model = LogisticRegression(
        labelCol=label_col, regParam=1e-3, tol=1e-4, maxIter=30
    ).fit(training_df)
    return model.transform(features_df).select(
        *pairs.columns, vector_to_array("probability")[1].alias("probability")
    )
