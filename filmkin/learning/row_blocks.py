"""Partition documents into blocks, each of which receives only the model rows for its terms.

Joining postings to a model duplicates a term's model row for every document containing it, and the
subsequent aggregation shuffles those copies. Here each model row is shuffled once per block, and
the aggregation happens within the task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64
from pyspark.sql.types import StructType

from filmkin.operators.search.routing import hosted, split_items_and_queries
from filmkin.operators.search.sparse_rows import split_into_stripes
from filmkin.sources.scratch import materialize_and_clean_shuffle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSTINGS_PER_BLOCK = 4_000_000
_MIN_POSTINGS_PER_BLOCK = 300_000
_POSTINGS_PER_STRIPE = 1 << 12
_ROWS_PER_BATCH = 1 << 13


class TextBatch(NamedTuple):
    """A small batch of complete sparse rows, restricted to the terms in the model.

    `labels` holds the key columns and `lengths` the number of postings per row. `lines` and
    `weights` hold each posting's model row index and weight.
    """

    labels: pa.RecordBatch
    lengths: np.ndarray
    lines: np.ndarray
    weights: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply this sparse batch by a dense `matrix` that has one row per model term."""
        sums = np.zeros((len(self.lengths), matrix.shape[1]))
        non_empty = self.lengths > 0
        products = matrix.take(self.lines, axis=0)
        products *= self.weights[:, None]
        sums[non_empty] = np.add.reduceat(
            products, (np.cumsum(self.lengths) - self.lengths)[non_empty]
        )
        return sums

    def add_to(self, matrix: np.ndarray, values: np.ndarray) -> None:
        """Scatter-add `values` (one row per posting) into the matching term rows of `matrix`."""
        width = matrix.shape[1]
        flat_indices = self.lines[:, None] * width + np.arange(width)
        np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())


BlockFunction = Callable[[pa.Table, Iterator[TextBatch]], Iterator[pa.RecordBatch]]


class RowBlocks:
    """Materialized (*row_key, terms, weights) rows, hash-partitioned into blocks.

    Blocks hold up to about `POSTINGS_PER_BLOCK` postings. Fewer blocks mean fewer copies of the
    model; set `on_all_cores` when the compute cost outweighs that replication.
    """

    def __init__(self, rows: DataFrame, on_all_cores: bool = False):
        self.row_key = [
            name for name in rows.columns if name not in ("terms", "weights")
        ]
        num_postings = rows.selectExpr("ifnull(sum(size(weights)), 0)").first()[0]
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        parallelism = min(
            num_cores if on_all_cores else ceil(num_cores / 2),
            num_postings // _MIN_POSTINGS_PER_BLOCK,
        )
        self.count = max(1, parallelism, ceil(num_postings / POSTINGS_PER_BLOCK))
        self._rows = rows.withColumn("tile", pmod(xxhash64(*self.row_key), self.count))
        block_terms = self._rows.selectExpr("tile", "explode(terms) AS term").distinct()
        self._held = materialize_and_clean_shuffle(block_terms)

    @classmethod
    def of(
        cls, entries: DataFrame, row_key: Sequence[str], on_all_cores: bool = False
    ) -> RowBlocks:
        """Build blocks from (*row_key, term, weight) entries."""
        sorted_postings = expr(
            "sort_array(collect_list(struct(term, double(weight) AS weight))) AS own"
        )
        grouped = entries.groupBy(*row_key).agg(sorted_postings)
        sparse_rows = grouped.selectExpr(
            *row_key, "own.term AS terms", "own.weight AS weights"
        )
        return cls(materialize_and_clean_shuffle(sparse_rows), on_all_cores)

    @classmethod
    def of_vectors(cls, rows: DataFrame) -> RowBlocks:
        """Build blocks from materialized (*row_key, vector) rows without shuffling postings."""
        row_key = [name for name in rows.columns if name != "vector"]
        array_exprs = (
            "map_keys(vector) AS terms",
            "CAST(map_values(vector) AS array<double>) AS weights",
        )
        return cls(rows.where("size(vector) > 0").selectExpr(*row_key, *array_exprs))

    def terms(self) -> DataFrame:
        """Return the distinct `term` values."""
        return self._held.select("term").distinct()

    def per_row(
        self, model: DataFrame, block_fn: BlockFunction, output_ddl: str
    ) -> DataFrame:
        """Apply `block_fn` to each block's `model` rows and documents.

        The result has the row key columns followed by the columns in `output_ddl`.
        """
        return self._apply(model, block_fn, self._rows.select(self.row_key), output_ddl)

    def per_term(
        self,
        model: DataFrame,
        block_fn: BlockFunction,
        output_ddl: str,
        **derived_cols: Column,
    ) -> DataFrame:
        """Like `per_row`, for a `block_fn` whose output is keyed by `term`.

        `derived_cols` are model columns computed within each block, so they are not shuffled.
        """
        return self._apply(model, block_fn, self.terms(), output_ddl, **derived_cols)

    def _apply(
        self,
        model: DataFrame,
        block_fn: BlockFunction,
        keys: DataFrame,
        output_ddl: str,
        **derived_cols: Column,
    ) -> DataFrame:
        row_key = self.row_key
        model_columns = [*model.columns, *derived_cols]

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_model, rows = split_items_and_queries(batches)
            yield from block_fn(
                block_model.select(model_columns),
                _iter_text_batches(rows, block_model["term"], row_key),
            )

        schema = StructType([*keys.schema, *StructType.fromDDL(output_ddl)])
        blocks = hosted(
            model.join(self._held, "term"), self._rows, self.count, **derived_cols
        )
        return blocks.applyInArrow(process_block, schema)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length `width` to a NumPy matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    height, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(height + 1, dtype=np.int32) * width, matrix.ravel()
    )


def build_partial_sum_batches(
    terms: pa.ChunkedArray, sums: np.ndarray, totals: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield (term, line, values) batches: `sums` keyed by `term`, then `totals` keyed by `line`."""
    terms = terms.combine_chunks()
    column_names = ["term", "line", "values"]
    for offset in range(0, len(terms), _ROWS_PER_BATCH):
        batch_terms = terms[offset : offset + _ROWS_PER_BATCH]
        values = matrix_to_lists(sums[offset : offset + _ROWS_PER_BATCH])
        yield pa.record_batch(
            [batch_terms, pa.nulls(len(batch_terms), pa.int64()), values], column_names
        )
    null_terms = pa.nulls(len(totals), terms.type)
    yield pa.record_batch(
        [null_terms, np.arange(len(totals)), matrix_to_lists(totals)], column_names
    )


def _iter_text_batches(
    batches: Iterator[pa.RecordBatch], terms: pa.ChunkedArray, row_key: Sequence[str]
) -> Iterator[TextBatch]:
    terms = terms.combine_chunks()
    for batch in batches:
        term_indices = (
            pc.index_in(batch["terms"].flatten(), value_set=terms)
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(term_indices >= 0)
        term_indices = term_indices[matched].astype(np.int64)
        weights = batch["weights"].flatten().to_numpy()[matched]
        row_ends = np.searchsorted(
            matched, np.cumsum(batch["terms"].value_lengths().to_numpy())
        )
        lengths = np.diff(row_ends, prepend=0)
        keys = batch.select(row_key)
        for stripe in split_into_stripes((lengths + 1) / _POSTINGS_PER_STRIPE):
            span = slice(row_ends[stripe[0]] - lengths[stripe[0]], row_ends[stripe[-1]])
            yield TextBatch(
                keys.slice(stripe[0], len(stripe)),
                lengths[stripe],
                term_indices[span],
                weights[span],
            )
