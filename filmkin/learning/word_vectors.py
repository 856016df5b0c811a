"""Word vectors from a spectral factorisation of co-occurrence (Dhillon, Foster and Ungar, 2015).

Words are similar if they co-occur with the same words. The within-document co-occurrence matrix is
never built: its top eigenvectors are the top singular vectors of the scaled document-term matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, zip_with

from filmkin.learning.latent import factorize, project, weighted_sum
from filmkin.learning.row_blocks import RowBlocks
from filmkin.operators.features import postings_of, term_totals
from filmkin.operators.joins import prepare_lookup_join
from filmkin.sources.scratch import materialize

# Added to every word's total count so that a few rare words can't dominate a latent dimension.
_SMOOTHING_COUNT = 20
_ENERGY_TOLERANCE = 0.1
_N_TOKENS_SQL = "aggregate(map_values(counts), 0L, (sum, tf) -> sum + tf) AS n_tokens"


def learn_word_vectors(
    term_counts: DataFrame, dimensions: int
) -> tuple[DataFrame, int]:
    """Return word vectors (term, values) learned from rows (row_id, counts), and their dimension."""
    scale_sql = f"1 / sqrt(total + {_SMOOTHING_COUNT}) AS scale"
    scales = term_totals(term_counts).selectExpr("term", scale_sql)
    entries = materialize(
        postings_of(term_counts.selectExpr("*", _N_TOKENS_SQL), "counts", "tf")
        .join(prepare_lookup_join(scales), "term")
        .selectExpr("row_id", "term", "tf * scale / sqrt(n_tokens) AS weight")
    )
    factors = factorize(entries, ["row_id"], dimensions, _ENERGY_TOLERANCE)
    scaled_values_sql = "transform(values, x -> x * scale) AS values"
    return (
        materialize(
            factors.terms.join(scales, "term").selectExpr("term", scaled_values_sql)
        ),
        factors.count,
    )


def embed_texts(term_counts: DataFrame, dimensions: int) -> DataFrame:
    """Return (row_id, values) with the mean word vector of each non-empty row (row_id, counts).

    Embeddings are mean-centered; otherwise the corpus mean would make all documents look similar.
    """
    word_vectors, vector_size = learn_word_vectors(term_counts, dimensions)
    docs = term_counts.where("size(counts) > 0").selectExpr("*", _N_TOKENS_SQL)
    weights_sql = "transform(map_values(counts), tf -> tf / n_tokens) AS weights"
    blocks = RowBlocks(
        docs.selectExpr("row_id", "map_keys(counts) AS terms", weights_sql)
    )
    embeddings = materialize(project(blocks, word_vectors, np.eye(vector_size)))
    n_docs, sums = embeddings.agg(count("*"), weighted_sum(vector_size, "1")).first()
    mean = lit([total / n_docs for total in sums]).cast("array<double>")
    return embeddings.withColumn("values", zip_with("values", mean, lambda x, m: x - m))
