"""Topic modeling by probabilistic latent semantic analysis with Dirichlet priors (Hofmann, 1999).

The model is a DataFrame of expected counts per term and topic, so it scales to any vocabulary size.
Each EM iteration joins it to the documents, fits their mixtures and sums the new counts per term.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from filmkin.learning.latent import (
    PARTIAL_SUMS_SCHEMA,
    aggregate_block_sums,
    weighted_sum,
)
from filmkin.learning.row_blocks import (
    RowBlocks,
    TextBatch,
    matrix_to_lists,
    lists_to_matrix,
    build_partial_sum_batches,
)
from filmkin.operators.ranking import ranking_order, top_k_per_group
from filmkin.sources.scratch import materialize_and_clean_shuffle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_TOP_WORDS = 10
_TOPIC_PRIOR, _WORD_PRIOR = 0.1, 0.1
_SHARE_TOLERANCE = 1e-3


def fit_topic_mixtures(
    postings: DataFrame, row_key: Sequence[str], num_topics: int, tolerance: float
) -> DataFrame:
    """Fit a topic model and return (*row_key, topic_id, share, top_words) per document and topic.

    `postings` has columns (*row_key, term, tf, cluster_id). Topics are initialized from the
    clusters because short documents stay stuck at a random initialization. Training stops when the
    relative log-likelihood gain is at most `tolerance`. Each document's shares sum to 1.
    """
    one_hot_sql = ", ".join(
        f"double(cluster_id = {topic})" for topic in range(num_topics)
    )
    assignments = postings.withColumn("values", expr(f"array({one_hot_sql})"))
    model = materialize_and_clean_shuffle(
        assignments.groupBy("term").agg(weighted_sum(num_topics, "tf"))
    )
    blocks = RowBlocks.of(
        postings.withColumn("weight", col("tf")), row_key, on_all_cores=True
    )

    def compute_expected_counts(
        term_table: pa.Table, batches: Iterator[TextBatch]
    ) -> Iterator[pa.RecordBatch]:
        term_probs = lists_to_matrix(term_table["chances"], num_topics)
        counts = np.zeros_like(term_probs)
        log_likelihood = np.zeros((1, num_topics))
        for batch in batches:
            joint_probs = np.repeat(
                _infer_topic_shares(batch, term_probs), batch.lengths, axis=0
            )
            joint_probs *= term_probs[batch.lines]
            marginal_probs = joint_probs.sum(axis=1)
            log_likelihood[0, 0] += batch.weights @ np.log(marginal_probs)
            batch.add_to(
                counts, joint_probs * (batch.weights / marginal_probs)[:, None]
            )
        yield from build_partial_sum_batches(term_table["term"], counts, log_likelihood)

    def infer_mixtures(
        term_table: pa.Table, batches: Iterator[TextBatch]
    ) -> Iterator[pa.RecordBatch]:
        term_probs = lists_to_matrix(term_table["chances"], num_topics)
        for batch in batches:
            yield batch.labels.append_column(
                "shares", matrix_to_lists(_infer_topic_shares(batch, term_probs))
            )

    log_likelihood = -np.inf
    while True:
        term_probs = _term_topic_probabilities(model, num_topics)
        updated_model, totals = aggregate_block_sums(
            blocks.per_term(term_probs, compute_expected_counts, PARTIAL_SUMS_SCHEMA),
            num_topics,
        )
        prev_log_likelihood, log_likelihood = log_likelihood, totals.sum()
        if (
            not log_likelihood
            or log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood)
        ):
            break
        model = updated_model

    mixtures = blocks.per_row(term_probs, infer_mixtures, "shares array<double>")
    return mixtures.selectExpr(
        *row_key, "posexplode(shares) AS (topic_id, share)"
    ).select(
        *row_key,
        col("topic_id").cast("long"),
        "share",
        lit(_get_top_words(model, num_topics))[col("topic_id")].alias("top_words"),
    )


def _term_topic_probabilities(model: DataFrame, num_topics: int) -> DataFrame:
    """Return (term, chances), where `chances` is the smoothed P(term | topic) for each topic."""
    n_terms, topic_totals = model.agg(count("*"), weighted_sum(num_topics, "1")).first()
    probs_sql = ", ".join(
        f"(values[{topic}] + {_WORD_PRIOR}D) / {(total or 0) + _WORD_PRIOR * n_terms}D"
        for topic, total in enumerate(topic_totals)
    )
    return model.selectExpr("term", f"array({probs_sql}) AS chances")


def _infer_topic_shares(batch: TextBatch, term_probs: np.ndarray) -> np.ndarray:
    """Infer topic shares. Each document converges independently, so batching has no effect."""
    lengths = batch.lengths
    counts = batch.weights
    probs = term_probs[batch.lines]
    num_topics = term_probs.shape[1]
    shares = np.full((len(lengths), num_topics), 1 / num_topics)
    active_docs = np.arange(len(lengths))
    while len(active_docs):
        marginal_probs = np.einsum(
            "ij,ij->i", np.repeat(shares[active_docs], lengths, axis=0), probs
        )
        contributions = probs * (counts / marginal_probs)[:, None]
        new_shares = shares[active_docs] * np.add.reduceat(
            contributions, np.cumsum(lengths) - lengths
        )
        new_shares += _TOPIC_PRIOR
        new_shares /= new_shares.sum(axis=1, keepdims=True)
        is_active = (
            np.abs(new_shares - shares[active_docs]).max(axis=1) > _SHARE_TOLERANCE
        )
        shares[active_docs] = new_shares
        if not is_active.all():
            posting_mask = np.repeat(is_active, lengths)
            active_docs = active_docs[is_active]
            lengths = lengths[is_active]
            counts = counts[posting_mask]
            probs = probs.compress(posting_mask, axis=0)
    return shares


def _get_top_words(model: DataFrame, num_topics: int) -> list[str]:
    topic_counts = model.selectExpr("term", "posexplode(values) AS (topic_id, count)")
    top_terms = top_k_per_group(
        topic_counts, ["topic_id"], ranking_order("count", "term"), _NUM_TOP_WORDS
    )
    rows = sorted(top_terms.select("topic_id", "rank", "term").collect())
    return [
        " ".join(term for topic_id, _, term in rows if topic_id == topic)
        for topic in range(num_topics)
    ]
