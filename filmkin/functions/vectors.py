"""Operations on sparse vectors stored as term-to-weight maps, and score rounding for ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, map_keys, map_values, xxhash64

from filmkin.functions.sql_text import identifier, let_binding

SCORE_DECIMALS = 6
# Slightly above 0.5, so an exact half rounds up even if floating-point summation undershoots it.
ROUNDING_OFFSET = 0.5000001
_MERGE_LENGTH_THRESHOLD = 400


def collect_vector(condition: str) -> Column:
    """Aggregate the (term, weight) postings matching `condition` into a vector sorted by term."""
    entries = f"collect_list(if({condition}, struct(term, weight), NULL))"
    return expr(f"map_from_entries(sort_array({entries}))")


def l2_normalize(vector_col: str) -> Column:
    """Scale the vector to unit length and drop zero weights."""
    quoted_col = identifier(vector_col)
    scaled = f"transform_values(map_filter({quoted_col}, (t, w) -> w != 0), (t, w) -> w / norm)"
    return expr(let_binding("norm", _l2_norm_sql(f"map_values({quoted_col})"), scaled))


def elementwise_products(left: str, right: str) -> Column:
    """Return a (term, product) struct for each term present in both vectors."""
    return expr(_elementwise_products_sql(left, right))


def dot(left: str, right: str) -> Column:
    """Return the dot product (cosine similarity for unit vectors), or 0 if either is empty."""
    return expr(
        f"aggregate({_elementwise_products_sql(left, right)}, 0D, (sum, s) -> sum + s.product)"
    )


def signature(vector_col: str) -> Column:
    """Return a 128-bit hash for grouping equal vectors; their terms must be in the same order."""
    terms = map_keys(vector_col)
    weights = map_values(vector_col)
    return concat_ws(":", xxhash64(terms, weights), xxhash64(weights, terms))


def with_signature(df: DataFrame) -> DataFrame:
    """Add a `signature` column computed from `vector`, unless one already exists."""
    if "signature" in df.columns:
        return df
    return df.withColumn("signature", signature("vector"))


def to_fixed_point(score_col: str, decimals: int = SCORE_DECIMALS) -> Column:
    """Round the score to a fixed-point integer so floating-point error cannot break ties."""
    return expr(f"floor({identifier(score_col)} * 1e{decimals} + {ROUNDING_OFFSET}D)")


def _elementwise_products_sql(left: str, right: str) -> str:
    """Use map lookups (linear scans) unless both maps are large, where merging is faster."""
    a, b = identifier(left), identifier(right)
    lookup_sql = f"""transform(
        array_intersect(map_keys({a}), map_keys({b})),
        t -> struct(t AS term, {a}[t] * {b}[t] AS product))"""
    merge_sql = f"""filter(
        map_values(map_zip_with({a}, {b}, (t, x, y) -> struct(t AS term, x * y AS product))),
        s -> s.product IS NOT NULL)"""
    return f"if(least(size({a}), size({b})) > {_MERGE_LENGTH_THRESHOLD}, {merge_sql}, {lookup_sql})"


def _l2_norm_sql(values_sql: str) -> str:
    return f"sqrt(aggregate({values_sql}, 0D, (total, x) -> total + double(x) * double(x)))"
