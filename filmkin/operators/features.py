"""Term counting, weighting models and feature vectors.

Counts and vectors are stored as map columns. Postings are the same data exploded to one row per
term. Models are DataFrames with one row per term, so a vocabulary never has to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, unwrap_udt

from filmkin.functions.sql_text import format_string_literals
from filmkin.functions.text import token_counts
from filmkin.functions.vectors import collect_vector, l2_normalize
from filmkin.operators.joins import prepare_lookup_join
from filmkin.operators.ranking import top_k_rows
from filmkin.sources.scratch import materialize

_MAX_STRUCK_TERMS = 20_000


@dataclass(frozen=True)
class Weighting:
    """Base term weighting scheme, which uses raw counts and needs no model."""

    needs_model = False

    def count(self, rows: DataFrame) -> DataFrame:
        """Replace the `tokens` column with a `counts` map of term frequencies."""
        return rows.withColumn("counts", token_counts("tokens")).drop("tokens")

    def fit(self, counted: DataFrame) -> DataFrame | None:
        """Fit the model on rows with a `counts` column."""
        return None

    def weigh(self, postings: DataFrame, model: DataFrame | None) -> DataFrame:
        """Add `weight` to rows with `term` and `tf`; it is null for out-of-vocabulary terms."""
        return postings.withColumn("weight", col("tf").cast("double"))

    def vectors(self, counted: DataFrame, model: DataFrame | None = None) -> DataFrame:
        """Replace `counts` with an L2-normalized `vector`, fitting on `counted` by default.

        The other columns must form a unique key. A row without weighted terms gets an empty vector.
        """
        if not self.needs_model:
            return counted.withColumn("vector", l2_normalize("counts")).drop("counts")
        key_cols = [name for name in counted.columns if name != "counts"]
        weighted = self.weigh(
            counted.selectExpr(*key_cols, "explode_outer(counts) AS (term, tf)"),
            self.fit(counted) if model is None else model,
        )
        vectorized = weighted.groupBy(key_cols).agg(
            collect_vector("weight > 0").alias("vector")
        )
        return vectorized.withColumn("vector", l2_normalize("vector"))


@dataclass(frozen=True)
class CappedCounts(Weighting):
    """Raw counts of the `size` most frequent terms."""

    size: int = 20_000
    min_df: int = 1
    needs_model = True

    def fit(self, counted: DataFrame) -> DataFrame:
        """Return the vocabulary (term_id, term, total, df), breaking ties in code point order."""
        totals = term_totals(counted).where(f"df >= {self.min_df}")
        top_terms = top_k_rows(totals, [desc("total"), "term"], self.size)
        return top_terms.selectExpr("rank - 1 AS term_id", "term", "total", "df")

    def weigh(self, postings: DataFrame, model: DataFrame) -> DataFrame:
        joined = postings.join(prepare_lookup_join(model, self.size), "term", "left")
        return joined.withColumn(
            "weight", expr("if(term_id IS NULL, NULL, double(tf))")
        )


@dataclass(frozen=True)
class MaxDfCounts(Weighting):
    """Raw counts of the terms that appear in at most a `max_share` fraction of the rows."""

    max_share: float
    needs_model = True

    def fit(self, counted: DataFrame) -> DataFrame:
        """Return the stop words to exclude, as (term, df, n_rows)."""
        doc_freqs = _with_row_count(term_totals(counted).drop("total"), counted)
        return doc_freqs.where(f"df > {self.max_share} * n_rows")

    def weigh(self, postings: DataFrame, model: DataFrame) -> DataFrame:
        joined = postings.join(
            prepare_lookup_join(model.select("term", "df")), "term", "left"
        )
        return joined.withColumn("weight", expr("if(df IS NULL, double(tf), NULL)"))

    def vectors(self, counted: DataFrame, model: DataFrame | None = None) -> DataFrame:
        """Build vectors, filtering stop words out of each row's map to avoid a shuffle.

        Falls back to a join if there are too many stop words, which only happens with a tiny
        `max_share` or very long rows.
        """
        model = materialize(self.fit(counted)) if model is None else model
        stop_words = [row.term for row in model.take(_MAX_STRUCK_TERMS + 1)]
        if len(stop_words) > _MAX_STRUCK_TERMS:
            return super().vectors(counted, model)
        predicate = (
            f"term NOT IN ({format_string_literals(stop_words)})"
            if stop_words
            else "true"
        )
        filtered = counted.withColumn(
            "counts", expr(f"map_filter(counts, (term, tf) -> {predicate})")
        )
        return Weighting().vectors(filtered)


@dataclass(frozen=True)
class SmoothTfIdf(Weighting):
    """Smoothed TF-IDF, tf * (ln((N + 1) / (df + 1)) + 1), over an unbounded vocabulary."""

    needs_model = True

    def fit(self, counted: DataFrame) -> DataFrame:
        """Return the IDF model (term, df, n_rows, idf)."""
        doc_freqs = _with_row_count(term_totals(counted).drop("total"), counted)
        return doc_freqs.withColumn("idf", smooth_idf())

    def weigh(self, postings: DataFrame, model: DataFrame) -> DataFrame:
        joined = postings.join(
            prepare_lookup_join(model.select("term", "idf")), "term", "left"
        )
        return joined.withColumn("weight", expr("tf * idf"))


@dataclass(frozen=True)
class HashedTfIdf(Weighting):
    """TF-IDF, tf * ln((N + 1) / (df + 1)), over hash buckets; colliding terms are summed."""

    buckets: int = 20_000
    needs_model = True

    def count(self, rows: DataFrame) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="_hashed", numFeatures=self.buckets
        )
        hashed = hashing_tf.transform(rows).withColumn("_hashed", unwrap_udt("_hashed"))
        counts_sql = "CAST(map_from_arrays(_hashed.indices, _hashed.values) AS map<bigint, bigint>)"
        return hashed.selectExpr(
            "* EXCEPT (tokens, _hashed)", f"{counts_sql} AS counts"
        )

    def fit(self, counted: DataFrame) -> DataFrame:
        """Return (term, df, n_rows, idf) for every bucket, so the model also covers unseen text."""
        observed = counted.selectExpr("explode(map_keys(counts)) AS term", "1L AS df")
        all_buckets = counted.sparkSession.range(0, self.buckets, 1, 1).selectExpr(
            "id", "0L"
        )
        doc_freqs = (
            observed.union(all_buckets).groupBy("term").agg(F.sum("df").alias("df"))
        )
        return _with_row_count(doc_freqs, counted).withColumn("idf", plain_idf())

    def weigh(self, postings: DataFrame, model: DataFrame) -> DataFrame:
        idf_lookup = prepare_lookup_join(model.select("term", "idf"), self.buckets)
        return postings.join(idf_lookup, "term", "left").withColumn(
            "weight", expr("tf * idf")
        )


def plain_idf(doc_freq_col: str = "df", n_rows_col: str = "n_rows") -> Column:
    """Return the inverse document frequency, which is 0 for a term present in every row."""
    return expr(f"ln(({n_rows_col} + 1) / ({doc_freq_col} + 1))")


def smooth_idf(doc_freq_col: str = "df", n_rows_col: str = "n_rows") -> Column:
    """Return the smoothed inverse document frequency, which is 1 for a term in every row."""
    return plain_idf(doc_freq_col, n_rows_col) + 1


def postings_of(
    rows: DataFrame, column: str = "vector", value: str = "weight"
) -> DataFrame:
    """Explode a map column into one row per entry, with columns `term` and `value`."""
    # An inner explode would make Spark add a filter that computes the map a second time.
    entries = rows.selectExpr(
        f"* EXCEPT ({column})", f"explode_outer({column}) AS (term, {value})"
    )
    return entries.where("term IS NOT NULL")


def term_totals(counted: DataFrame) -> DataFrame:
    """Return each term's occurrence count (`total`) and document frequency (`df`)."""
    return (
        postings_of(counted, "counts", "tf")
        .groupBy("term")
        .agg(F.sum("tf").alias("total"), F.count("*").alias("df"))
    )


def _with_row_count(doc_freqs: DataFrame, counted: DataFrame) -> DataFrame:
    return doc_freqs.withColumn("n_rows", counted.agg(F.count("*")).scalar())
