"""Naive Bayes on term presence. The model is a DataFrame, so it can be arbitrarily large."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from filmkin.learning.row_blocks import RowBlocks, TextBatch
from filmkin.operators.joins import prepare_lookup_join
from filmkin.operators.search.sparse_rows import (
    CELLS_PER_STRIPE,
    concat_ranges,
    split_into_stripes,
)
from filmkin.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pseudocount per term, distributed across labels in proportion to their size.
_SMOOTHING_COUNT = 4
# Appended to every document; its evidence encodes the class prior.
_BIAS_TERM = "''"
_DISTINCT_TERMS_SQL = f"array_append(array_distinct(tokens), {_BIAS_TERM})"
_EXPLODE_TERMS_SQL = f"explode({_DISTINCT_TERMS_SQL}) AS term"


def fit_naive_bayes(training_df: DataFrame) -> DataFrame:
    """Fit a (term, label, evidence) model from (tokens, label) rows.

    Evidence is the log-likelihood relative to a term never seen with the label, so only observed
    pairs need a row. It is stored as an integer scaled by 1e6, which makes sums order-independent.
    """
    term_counts = materialize(
        training_df.selectExpr("label", _EXPLODE_TERMS_SQL)
        .groupBy("term", "label")
        .count()
    )
    label_sizes = term_counts.groupBy("label").agg(F.sum("count").alias("label_size"))
    log_likelihood = f"log1p(count / ({_SMOOTHING_COUNT} * label_size / total_size))"
    return materialize(
        term_counts.join(prepare_lookup_join(label_sizes), "label")
        .withColumn("total_size", term_counts.agg(F.sum("count")).scalar())
        .selectExpr(
            "term",
            "label",
            f"bigint(1e6 * if(term = {_BIAS_TERM}, ln(count), {log_likelihood})) AS evidence",
        )
    )


def predict_labels(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Replace `tokens` with the most likely label, `prediction`. Other columns form the row key."""
    row_key = [name for name in rows.columns if name != "tokens"]
    docs = (
        rows.where("tokens IS NOT NULL")
        .selectExpr(*row_key, f"{_DISTINCT_TERMS_SQL} AS terms")
        .selectExpr("*", "array_repeat(1Y, size(terms)) AS weights")
    )
    evidence_by_term = model.groupBy("term").agg(
        expr("collect_list(struct(label, evidence)) AS votes")
    )
    label_type = model.schema["label"].dataType.simpleString()
    return RowBlocks(docs).per_row(
        evidence_by_term, _predict_batches, f"prediction {label_type}"
    )


def _predict_batches(
    lines: pa.Table, rows: Iterator[TextBatch]
) -> Iterator[pa.RecordBatch]:
    """Predict each row's label. Ties go to the greatest label; rows with no known term get null."""
    term_entries = lines["votes"].combine_chunks()
    entry_labels, evidence = term_entries.flatten().flatten()
    labels = entry_labels.unique().sort("descending")
    label_codes = pc.index_in(entry_labels, value_set=labels).to_numpy()
    evidence = evidence.to_numpy()
    entry_counts = term_entries.value_lengths().to_numpy().astype(np.int64)
    entry_starts = np.cumsum(entry_counts) - entry_counts
    num_labels = max(len(labels), 1)
    for batch in rows:
        row_ends = np.cumsum(batch.lengths)
        best_codes = np.zeros(len(batch.lengths), np.int64)
        for stripe in split_into_stripes(
            (batch.lengths + 1) * num_labels / CELLS_PER_STRIPE
        ):
            term_indices = batch.lines[
                row_ends[stripe[0]] - batch.lengths[stripe[0]] : row_ends[stripe[-1]]
            ]
            entry_indices = concat_ranges(
                entry_starts[term_indices], entry_counts[term_indices]
            )
            row_offsets = np.repeat(
                np.arange(len(stripe)) * num_labels, batch.lengths[stripe]
            )
            scores = np.zeros(len(stripe) * num_labels, np.int64)
            np.add.at(
                scores,
                np.repeat(row_offsets, entry_counts[term_indices])
                + label_codes[entry_indices],
                evidence[entry_indices],
            )
            best_codes[stripe] = scores.reshape(-1, num_labels).argmax(axis=1)
        predictions = labels.take(pa.array(best_codes, mask=batch.lengths == 0))
        yield batch.labels.append_column("prediction", predictions)
