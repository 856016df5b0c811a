"""Helpers for generating random sparse vectors and materializing them as DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from filmkin.sources.scratch import materialize


def random_unit_vectors(
    n_rows: int, n_terms: int, density: float | np.ndarray
) -> np.ndarray:
    """Return L2-normalized or all-zero rows; each term is nonzero with probability `density`."""
    rng = np.random.default_rng(0)
    matrix = (rng.random((n_rows, n_terms)) < density) * (
        0.5 + rng.random((n_rows, n_terms))
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def materialize_vectors(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    rows = [
        (row_id, {f"t{term}": float(row[term]) for term in np.flatnonzero(row)})
        for row_id, row in enumerate(matrix)
    ]
    return materialize(
        spark.createDataFrame(rows, "row_id long, vector map<string, double>")
    )
