"""Truncated singular value decomposition of a sparse matrix (Halko, Martinsson and Tropp, 2011).

The matrix is partitioned into `RowBlocks`, and both bases are DataFrames with one array per row or
term. Each task multiplies the basis by its block and then by the block's transpose, so neither the
rows nor the vocabulary need to fit on one machine; only small Gram matrices reach the driver.

When the basis is replicated to multiple blocks, it is shuffled in single precision. All arithmetic
uses double precision and starts from the rounded basis, so the components stay orthonormal.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from filmkin.learning.row_blocks import (
    RowBlocks,
    TextBatch,
    matrix_to_lists,
    lists_to_matrix,
    build_partial_sum_batches,
)
from filmkin.sources.scratch import materialize_and_clean_shuffle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENERGY_TOLERANCE = 0.03
PARTIAL_SUMS_SCHEMA = "line bigint, values array<double>"
_RANK_TOLERANCE = 1e-11


class Factors(NamedTuple):
    """Latent coordinates per row and component loadings per term, each in a `values` column."""

    rows: DataFrame
    terms: DataFrame
    count: int


def factorize(
    entries: DataFrame,
    row_key: Sequence[str],
    num_factors: int,
    tolerance: float = ENERGY_TOLERANCE,
) -> Factors:
    """Compute the truncated SVD of a matrix given as (*row_key, term, weight) entries.

    Returns `num_factors` orthonormal components, capped at the matrix rank, in descending order of
    energy (squared singular value). Subspace iteration starts from a random basis seeded by term
    and stops once the relative gain in energy is within `tolerance`.
    """
    return factorize_blocks(RowBlocks.of(entries, row_key), num_factors, tolerance)


def factorize_blocks(blocks: RowBlocks, num_factors: int, tolerance: float) -> Factors:
    """Like `factorize`, for a matrix that is already partitioned into blocks."""
    width, energy = 2 * num_factors, 0.0
    random_values_sql = ", ".join(
        f"xxhash64(term, {i}) / 9.3e18D" for i in range(width)
    )
    initial_values = expr(
        f"CAST(array({random_values_sql}) AS array<{_storage_precision(blocks)}>)"
    )
    next_basis, gram = _power_iteration_step(
        blocks, blocks.terms(), np.eye(width), values=initial_values
    )
    if not gram.any():
        basis = blocks.terms().withColumn("values", initial_values)
        return Factors(
            project(blocks, basis, np.eye(width)).limit(0), basis.limit(0), 0
        )

    while True:
        basis = next_basis
        whitening = _whitening_matrix(gram)
        transform = whitening @ _whitening_matrix(_gram_matrix(basis, whitening))
        next_basis, gram = _power_iteration_step(blocks, basis, transform)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        prev_energy = energy
        energy = eigenvalues[-num_factors:].sum()
        if energy <= prev_energy * (1 + tolerance):
            transform = transform @ eigenvectors[:, ::-1][:, :num_factors]
            return Factors(
                project(blocks, basis, transform),
                _rotate_rows(basis, transform),
                transform.shape[1],
            )


def project(blocks: RowBlocks, basis: DataFrame, transform: np.ndarray) -> DataFrame:
    """Return `blocks @ basis @ transform` as (*row_key, values), for a (term, values) basis."""

    def project_block(
        block_basis: pa.Table, batches: Iterator[TextBatch]
    ) -> Iterator[pa.RecordBatch]:
        matrix = _to_transformed_matrix(block_basis["values"], transform)
        for batch in batches:
            yield batch.labels.append_column(
                "values", matrix_to_lists(batch.times(matrix))
            )

    return blocks.per_row(basis, project_block, "values array<double>")


def aggregate_block_sums(
    partial_sums: DataFrame, width: int, precision: str = "double"
) -> tuple[DataFrame, np.ndarray]:
    """Sum the `build_partial_sum_batches` output of all blocks.

    Returns the materialized (term, values) sums and the totals matrix. The per-term sums are
    shuffled and stored as the type `precision`; the totals always use doubles.
    """
    split_exprs = (
        f"if(line IS NULL, CAST(values AS array<{precision}>), NULL) AS values",
        "if(line IS NULL, NULL, values) AS totals",
    )
    sums_sql = ", ".join(f"sum(ifnull(values[{i}], totals[{i}]))" for i in range(width))
    # Terms are unique within a block, so map-side aggregation would only fill memory and spill.
    sums = materialize_and_clean_shuffle(
        partial_sums.selectExpr("term", "line", *split_exprs)
        .repartition("term", "line")
        .groupBy("term", "line")
        .agg(expr(f"array({sums_sql}) AS values"))
        .selectExpr("term", "line", *split_exprs)
    )
    totals = sorted(sums.where("line IS NOT NULL").select("line", "totals").collect())
    term_sums = sums.where("line IS NULL").select("term", "values")
    return term_sums, np.array([values for _, values in totals])


def weighted_sum(width: int, weight_col: str = "weight") -> Column:
    """Aggregate `values` arrays of length `width` into their element-wise weighted sum."""
    sums_sql = ", ".join(f"sum({weight_col} * values[{i}])" for i in range(width))
    return expr(f"CAST(array({sums_sql}) AS array<double>) AS values")


def _power_iteration_step(
    blocks: RowBlocks, basis: DataFrame, transform: np.ndarray, **derived_cols: Column
) -> tuple[DataFrame, np.ndarray]:
    """Return `blocks.T @ Y` (materialized) and `Y.T @ Y`, for `Y = blocks @ basis @ transform`."""
    width = transform.shape[1]

    def multiply_block(
        block_basis: pa.Table, batches: Iterator[TextBatch]
    ) -> Iterator[pa.RecordBatch]:
        matrix = _to_transformed_matrix(block_basis["values"], transform)
        sums = np.zeros_like(matrix)
        gram = np.zeros((width, width))
        for batch in batches:
            product = batch.times(matrix)
            gram += product.T @ product
            batch.add_to(
                sums, np.repeat(product, batch.lengths, axis=0) * batch.weights[:, None]
            )
        yield from build_partial_sum_batches(block_basis["term"], sums, gram)

    partial_sums = blocks.per_term(
        basis, multiply_block, PARTIAL_SUMS_SCHEMA, **derived_cols
    )
    return aggregate_block_sums(partial_sums, width, _storage_precision(blocks))


def _storage_precision(blocks: RowBlocks) -> str:
    return "float" if blocks.count > 1 else "double"


def _to_transformed_matrix(
    values: pa.ChunkedArray, transform: np.ndarray
) -> np.ndarray:
    matrix = np.empty((len(values), transform.shape[1]))
    offset = 0
    for chunk in values.chunks:
        np.matmul(
            lists_to_matrix(chunk, len(transform)),
            transform,
            out=matrix[offset : offset + len(chunk)],
        )
        offset += len(chunk)
    return matrix


def _rotate_rows(df: DataFrame, transform: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def rotate(values: pa.Array) -> pa.Array:
        return matrix_to_lists(lists_to_matrix(values, len(transform)) @ transform)

    return df.withColumn("values", rotate("values"))


def _gram_matrix(df: DataFrame, transform: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of `values @ transform` by summing per-partition results."""
    width = transform.shape[1]

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            lists_to_matrix(batch[0], len(transform)) @ transform for batch in batches
        )
        total = sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((width, width))
        )
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    partial_sums = df.select("values").mapInArrow(
        compute_partial_gram, "cell bigint, part double"
    )
    cells = sorted(partial_sums.groupBy("cell").sum("part").collect())
    return np.reshape(
        [total for _, total in cells] or np.zeros(width**2), (width, width)
    )


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return W with `W.T @ gram @ W = I`, by descending eigenvalue and truncated to the rank."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues > _RANK_TOLERANCE * eigenvalues[-1])[::-1]
    return eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
