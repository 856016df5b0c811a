"""Encode sparse vectors for search as chunks with the schema (row_id, terms, weights, is_whole).

Terms are 64-bit hashes. A vector is a single chunk unless it is too long for one row. The title is
encoded as an extra term. A query excludes a title by giving that term a large negative weight,
which pushes the pair's score below any cosine similarity.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from filmkin.operators.joins import spread
from filmkin.operators.search.sparse_rows import flatten, sum_by_key
from filmkin.sources.scratch import materialize

TERMS_PER_CHUNK = 1 << 16
# An item's title weight is small enough not to loosen the bounds that depend on the item's norm.
OWN_TITLE, BARRED_TITLE = 1e-9, -1e12
# Optional per-query threshold column: only matches that score above it are needed.
OWN_TITLE_EXCLUSION = "own_bar"
_TITLE_TERM_SQL = "xxhash64('title', title)"
_HASHED_TERMS_SQL = "transform(map_keys(vector), term -> xxhash64(term))"
_POSTINGS_PER_GROUP = 1 << 18


def chunk_vectors(rows: DataFrame, title_weight: float | None = None) -> DataFrame:
    """Return one chunk per non-empty row (row_id, vector), adding a `title` term if given a weight."""
    terms_sql = _HASHED_TERMS_SQL
    weights_sql = "map_values(vector)"
    if title_weight:
        terms_sql = f"array_append({terms_sql}, {_TITLE_TERM_SQL})"
        weights_sql = f"array_append({weights_sql}, {title_weight}D)"
    return rows.where("size(vector) > 0").selectExpr(
        "row_id",
        f"{terms_sql} AS terms",
        f"{weights_sql} AS weights",
        "true AS is_whole",
        *own_bar(rows),
    )


def own_bar(rows: DataFrame) -> list[str]:
    """Return `[OWN_TITLE_EXCLUSION]` if `rows` has that threshold column, otherwise an empty list."""
    return [name for name in rows.columns if name == OWN_TITLE_EXCLUSION]


def chunk_postings(
    postings: DataFrame,
    barred: DataFrame | None = None,
    terms_per_piece: int = TERMS_PER_CHUNK,
) -> DataFrame:
    """Group postings (row_id, term, weight) into materialized chunks of L2-normalized vectors.

    `barred` lists the titles to exclude as (row_id, title), with any number of rows per query.
    Both inputs are read twice.
    """
    hashed = postings.selectExpr("row_id", "xxhash64(term) AS term", "weight")
    if barred is not None:
        hashed = hashed.union(
            barred.selectExpr("row_id", _TITLE_TERM_SQL, f"{BARRED_TITLE}D")
        )
    vector_stats = hashed.groupBy("row_id").agg(
        expr("sqrt(sum(weight * weight) FILTER (WHERE weight > 0)) AS norm"),
        expr(f"ceil(count(*) / {terms_per_piece}) AS n_pieces"),
    )
    return materialize(
        hashed.join(materialize(vector_stats), "row_id")
        .groupBy("row_id", "n_pieces", expr("pmod(term, n_pieces)"))
        .agg(
            expr("collect_list(term) AS terms"),
            expr("collect_list(if(weight > 0, weight / norm, weight)) AS weights"),
        )
        .selectExpr("row_id", "terms", "weights", "n_pieces = 1 AS is_whole")
    )


def build_summands(rows: DataFrame) -> DataFrame:
    """Convert (row_id, title, vector) to (summand, terms, weights), each excluding its own title."""
    return rows.selectExpr(
        "row_id AS summand",
        f"array_append({_HASHED_TERMS_SQL}, {_TITLE_TERM_SQL}) AS terms",
        f"array_append(map_values(vector), {BARRED_TITLE}D) AS weights",
    )


def chunk_vector_sums(members: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """Return the L2-normalized sum of `vectors` for each `row_id` in `members` (row_id, summand).

    `vectors` comes from `build_summands`. Vectors are shuffled whole and summed within a task, so
    each sum must fit in one chunk. `size` is the approximate number of input postings over all sums.
    """
    num_groups = max(1, ceil(size / _POSTINGS_PER_GROUP))
    bucketed = members.join(vectors, "summand").withColumn(
        "group", pmod(F.hash("row_id"), num_groups)
    )
    schema = "row_id long, terms array<long>, weights array<double>, is_whole boolean"
    return spread(bucketed, "group").groupBy("group").applyInArrow(_sum_group, schema)


def _sum_group(group: pa.Table) -> pa.Table:
    group = group.sort_by([("row_id", "ascending"), ("summand", "ascending")])
    summand_idx, hashes, weights = flatten(group)
    row_ids, slots = np.unique(group["row_id"].to_numpy(), return_inverse=True)
    encoded = pa.array(hashes).dictionary_encode()
    num_terms = len(encoded.dictionary)
    keys, sums = sum_by_key(
        slots[summand_idx] * num_terms + encoded.indices.to_numpy(), weights
    )
    slots, term_ids = np.divmod(keys, num_terms)
    norms = np.sqrt(np.bincount(slots, np.maximum(sums, 0) ** 2))
    sums /= np.where(sums > 0, norms[slots], 1)
    offsets = np.searchsorted(slots, np.arange(len(row_ids) + 1)).astype(np.int32)
    terms = encoded.dictionary.take(term_ids)
    list_columns = [
        pa.ListArray.from_arrays(offsets, values) for values in (terms, pa.array(sums))
    ]
    is_whole = np.ones(len(row_ids), bool)
    return pa.table(
        [row_ids, *list_columns, is_whole], ["row_id", "terms", "weights", "is_whole"]
    )


def count_postings(chunks: DataFrame) -> int:
    """Return the total number of postings across all chunks."""
    return chunks.selectExpr("ifnull(sum(size(weights)), 0)").first()[0]
