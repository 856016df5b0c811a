"""Approximate statistics for sizing, computed in bounded memory from sketches and samples."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from filmkin.functions.vectors import SCORE_DECIMALS
from filmkin.operators.ranking import NumberedRows
from filmkin.operators.scoring import score_matches

_HLL_PRECISION = 14
_FAILURE_PROBABILITY = 1e-3


def estimate_distinct_terms(df: DataFrame) -> DataFrame:
    """Return (field, n_occurrences, n_distinct) per column of `df`. All must be arrays of terms.

    `n_distinct` is a HyperLogLog estimate with a standard error below 1%. Terms are hashed first
    because the sketch skips empty strings.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in df.columns)
    empty_stack_args = ", ".join(f"'{name}', array()" for name in df.columns)
    n_columns = len(df.columns)
    sketch = f"hll_sketch_agg(if(term IS NULL, NULL, xxhash64(term)), {_HLL_PRECISION})"
    return (
        df.selectExpr(f"stack({n_columns}, {stack_args}) AS (field, terms)")
        .union(df.sparkSession.sql(f"SELECT stack({n_columns}, {empty_stack_args})"))
        .selectExpr("field", "explode_outer(terms) AS term")
        .groupBy("field")
        .agg(
            count("term").alias("n_occurrences"),
            expr(f"hll_sketch_estimate({sketch}) AS n_distinct"),
        )
    )


def estimate_frequent_terms(term_counts: DataFrame, min_fraction: float) -> DataFrame:
    """Return (term, df_estimate) for terms that make up at least `min_fraction` of all postings.

    A frequent-items sketch per task avoids shuffling the vocabulary. Its error is below a quarter
    of `min_fraction`, so no term below half of `min_fraction` is reported.
    """
    sketch = f"approx_top_k(term, {ceil(2 / min_fraction)}, {ceil(20 / min_fraction)})"
    return (
        term_counts.selectExpr("explode(map_keys(counts)) AS term")
        .selectExpr("count(*) AS n_postings", f"{sketch} AS leaders")
        .selectExpr("n_postings", "inline(leaders) AS (term, df_estimate)")
        .where(f"df_estimate >= {0.75 * min_fraction}D * n_postings")
        .drop("n_postings")
    )


def estimate_cosine_percentiles(
    index: NumberedRows, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate (percentile, similarity) over all pairs of distinct rows from a deterministic sample.

    Each row is paired with the same number of random other rows. The sample size comes from the
    Dvoretzky-Kiefer-Wolfowitz inequality, so the chance of exceeding `rank_error` is below 0.1%.
    """
    n_rows = max(index.size, 2)
    samples_per_row = ceil(log(2 / _FAILURE_PROBABILITY) / (2 * rank_error**2) / n_rows)
    random_offset = f"pmod(xxhash64(query, draw), {n_rows - 1})"
    pairs = (
        index.rows.where(lit(index.size > 1))
        .selectExpr(
            "row_id AS query", f"explode(sequence(1, {samples_per_row})) AS draw"
        )
        .selectExpr("query", f"(query + 1 + {random_offset}) % {n_rows} AS item")
    )
    # Rounding bounds the number of distinct values the percentile aggregate holds in memory.
    histogram = (
        score_matches(pairs, index.rows)
        .groupBy(F.round("similarity", SCORE_DECIMALS).alias("similarity"))
        .count()
    )
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        histogram.selectExpr(
            f"posexplode(percentile(similarity, array({quantiles}), count))"
        )
        .select(lit(list(percentiles))[col("pos")].cast("long"), "col")
        .toDF("percentile", "similarity")
    )
