"""Cosine similarity of given pairs, and similarity aggregates that avoid enumerating pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from filmkin.functions.vectors import dot, elementwise_products
from filmkin.operators.catalog import KEY, QUERY_KEY
from filmkin.operators.features import Weighting, postings_of
from filmkin.operators.joins import prepare_lookup_join
from filmkin.sources.scratch import process_pairs_in_chunks


def score_pairs(
    pairs: DataFrame,
    id_cols: Sequence[str],
    vectors: DataFrame,
    score_cols: Mapping[str, str],
) -> DataFrame:
    """Add cosine similarities to `pairs`, whose two `id_cols` reference `row_id` in `vectors`.

    `score_cols` maps each unit vector column to its output column. The score is null if either
    ID is missing from `vectors`.
    """
    joined = pairs
    for id_col in id_cols:
        lookup_df = vectors.selectExpr(
            f"row_id AS {id_col}", *(f"{c} AS {id_col}_{c}" for c in score_cols)
        )
        joined = joined.join(lookup_df, id_col, "left")
    left, right = id_cols
    cosines = [
        dot(f"{left}_{c}", f"{right}_{c}").alias(name) for c, name in score_cols.items()
    ]
    return joined.select(*pairs.columns, *cosines)


def score_matches(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add `similarity` to (query, item) pairs."""
    return score_pairs(pairs, ("query", "item"), vectors, {"vector": "similarity"})


def cosines_with_row(
    counted: DataFrame, weighting: Weighting, id_col: str, query_id: int
) -> DataFrame:
    """Return (id_col, similarity) for every other row against the row with ID `query_id`.

    `id_col` must be unique. The result is empty if the query row doesn't exist. Only two sums
    per row are shuffled, which is cheaper for long texts than building their vectors.
    """
    is_query = col(id_col) == query_id
    query = counted.where(is_query).limit(1)
    candidates = counted.where(~is_query)
    if query.isEmpty():
        candidates = query
    model = weighting.fit(counted)
    query_terms = postings_of(
        weighting.vectors(query, model).drop(id_col), value="query_weight"
    )
    cosine_sql = "try_divide(sum(weight * query_weight), sqrt(sum(weight * weight)))"
    return (
        weighting.weigh(
            candidates.selectExpr(id_col, "explode_outer(counts) AS (term, tf)"), model
        )
        .join(prepare_lookup_join(query_terms), "term", "left")
        .groupBy(id_col)
        .agg(expr(f"ifnull({cosine_sql}, 0) AS similarity"))
    )


def compute_mean_cosines(vectors: DataFrame) -> DataFrame:
    """Return each catalog row's mean cosine with all rows, as a dot product with the centroid."""
    totals = postings_of(vectors).groupBy("term").agg(F.sum("weight").alias("total"))
    return (
        vectors.selectExpr(*KEY, "explode_outer(vector) AS (term, weight)")
        .join(prepare_lookup_join(totals), "term", "left")
        .groupBy(*KEY)
        .agg(expr("ifnull(sum(weight * total), 0) AS total"))
        .withColumn("n_rows", vectors.agg(count("*")).scalar())
        .selectExpr(*KEY, "total / n_rows AS mean_similarity")
    )


def explain_neighbors(neighbors: DataFrame, counted: DataFrame) -> DataFrame:
    """Add the number of terms each neighbor shares with its query and the top contributing term."""
    counts = counted.select(*KEY, "counts")
    return process_pairs_in_chunks(
        neighbors, "query_id", lambda chunk: _add_shared_term_columns(chunk, counts)
    )


def _add_shared_term_columns(neighbors: DataFrame, counts: DataFrame) -> DataFrame:
    return (
        neighbors.join(counts.toDF(*QUERY_KEY, "query_counts"), list(QUERY_KEY))
        .join(counts, list(KEY))
        .withColumn("shared", elementwise_products("query_counts", "counts"))
        .withColumn(
            "top",
            expr(
                "array_min(transform(shared, s -> struct(-s.product AS loss, s.term)))"
            ),
        )
        .selectExpr(
            *neighbors.columns,
            "bigint(size(shared)) AS n_shared",
            "top.term AS top_term",
            "try_divide(-top.loss, aggregate(shared.product, 0L, (a, b) -> a + b)) AS top_share",
        )
    )
