"""All-pairs similarity join of unit vectors with a cosine threshold.

The exact join partitions the vectors into blocks and compares each pair of blocks in a task.
Candidates stay local to the task: only vectors and the pairs that reach the threshold are shuffled.

When pairs just above the threshold may be missed, prefix filtering is cheaper. Each vector's terms
are ordered from rarest to most frequent, and `reach` is the norm of the suffix starting at a term.
The suffixes contribute at most the product of their norms to a pair's score. For a high cosine,
pairs therefore only need to be joined on early, rare terms, and frequent terms never enter the join
(Bayardo, Ma and Srikant, WWW 2007; Anastasiu and Karypis, ICDE 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, greatest, least, sqrt

from filmkin.functions.vectors import SCORE_DECIMALS, to_fixed_point, signature
from filmkin.operators.features import postings_of
from filmkin.operators.joins import salted_join, prepare_lookup_join
from filmkin.operators.scoring import score_matches
from filmkin.operators.search import MATCH_SCHEMA
from filmkin.operators.search.blocks import BlockLimits, in_tiles
from filmkin.operators.search.inverted import InvertedIndex
from filmkin.operators.search.pairs import pairs_in_block
from filmkin.operators.search.pieces import count_postings, chunk_vectors
from filmkin.operators.search.routing import split_items_and_queries
from filmkin.sources.scratch import materialize, materialize_and_clean_shuffle

# Limits shuffle size: a step keeps one copy of the vectors per block until it finishes.
_BLOCKS_PER_STEP = 8
_TOLERANCE = 10.0**-SCORE_DECIMALS


class DeduplicatedVectors(NamedTuple):
    """Distinct non-empty vectors, and a (row_id, original) mapping for every row that has one."""

    vectors: DataFrame
    members: DataFrame


def deduplicate_vectors(vectors: DataFrame) -> DeduplicatedVectors:
    """Deduplicate non-empty vectors, keeping the lowest row_id as the representative of each."""
    with_signatures = vectors.where("size(vector) > 0").select(
        "row_id", "vector", signature("vector").alias("signature")
    )
    representatives = with_signatures.groupBy("signature").agg(
        F.min("row_id").alias("original")
    )
    materialized = materialize(
        with_signatures.join(
            prepare_lookup_join(representatives), "signature"
        ).selectExpr(
            "row_id", "original", "if(row_id = original, vector, NULL) AS vector"
        )
    )
    return DeduplicatedVectors(
        materialized.where("row_id = original").drop("original"),
        materialized.select("row_id", "original"),
    )


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float,
    exact_from: float | None = None,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return matches with query < item whose cosine is positive and, rounded, >= `threshold`.

    The result is exact unless `exact_from` exceeds `threshold`. In that case only pairs that share
    a rare term are compared, and pairs with a cosine below `exact_from` may be missed.
    """
    if exact_from is None:
        return _find_pairs_by_block(vectors, threshold, inf, limits)
    suffix_bound = exact_from - _TOLERANCE
    prefixes = _build_prefix_postings(vectors, suffix_bound)
    return _verify_candidates(
        _generate_candidates(prefixes, prefixes, suffix_bound, threshold),
        vectors,
        threshold,
    )


def find_connecting_pairs(
    vectors: DataFrame,
    threshold: float,
    hub_degree: int = 500,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return a subset of `find_similar_pairs` with the same connected components.

    A row that matches more than `hub_degree` rows in a block, as near duplicates do, is linked to
    only one of the rows that are already connected to each other.
    """
    return _find_pairs_by_block(vectors, threshold, hub_degree, limits)


def expand_duplicates(
    matches: DataFrame, deduplicated: DeduplicatedVectors, ordered: bool = True
) -> DataFrame:
    """Expand matches between representatives into pairs of all the rows they represent.

    If `ordered`, return both directions and self-pairs; otherwise only pairs with query < item.
    """
    stack_args = "2, query, item, item, query" if ordered else "1, query, item"
    representative_pairs = materialize(
        matches.selectExpr(f"stack({stack_args}) AS (a, b)", "similarity").union(
            deduplicated.vectors.selectExpr("row_id", "row_id", "1D")
        )
    )
    members = deduplicated.members
    with_queries = materialize(
        salted_join(
            representative_pairs, members.toDF("query", "a"), "a", ("b", "query")
        )
    )
    pairs = salted_join(with_queries, members.toDF("item", "b"), "b", ("query", "item"))
    if ordered:
        return pairs.select("query", "item", "similarity")
    return pairs.where("a != b OR query < item").selectExpr(
        "least(query, item) AS query", "greatest(query, item) AS item", "similarity"
    )


def _find_pairs_by_block(
    vectors: DataFrame, threshold: float, hub_degree: float, limits: BlockLimits
) -> DataFrame:
    """Find pairs by comparing each vector with its own block and all later blocks."""

    def find_pairs_in_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile_items, tile_queries = split_items_and_queries(batches)
        if len(tile_items) and tile_queries:
            index = InvertedIndex(tile_items)
            del tile_items
            yield from pairs_in_block(index, tile_queries, threshold, hub_degree)

    chunks = chunk_vectors(vectors)
    spark = vectors.sparkSession
    n_postings = count_postings(chunks)
    n_blocks = max(1, ceil(n_postings / limits.postings))
    items = chunks.withColumn("block", expr(f"pmod(xxhash64(row_id), {n_blocks})"))
    threshold_expr = f"{max(threshold - _TOLERANCE, 0.0)}D AS bar"
    all_pairs = None
    for first in range(0, n_blocks, _BLOCKS_PER_STEP):
        last = min(first + _BLOCKS_PER_STEP, n_blocks) - 1
        blocks_expr = f"explode(sequence(greatest(block, {first}), {last})) AS block"
        queries = items.where(f"block <= {last}").selectExpr(
            *chunks.columns, blocks_expr, threshold_expr
        )
        loads = {
            block: n_postings * (block + 1) // n_blocks
            for block in range(first, last + 1)
        }
        task_load = limits.task_load(
            sum(loads.values()), spark.sparkContext.defaultParallelism
        )
        pairs = in_tiles(items, queries, loads, task_load).applyInArrow(
            find_pairs_in_tile, MATCH_SCHEMA
        )
        pairs = materialize_and_clean_shuffle(pairs)
        all_pairs = pairs if all_pairs is None else all_pairs.union(pairs)
    return all_pairs


def _build_prefix_postings(vectors: DataFrame, suffix_bound: float) -> DataFrame:
    """Materialize the postings (row_id, term, weight, reach) that pass the prefix filter."""
    postings = postings_of(vectors.select("row_id", "vector"))
    shared_terms = postings.groupBy("term").count().where("count > 1")
    most_frequent_first = (
        Window.partitionBy("row_id")
        .orderBy(desc("count"), "term")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    suffix_norm = sqrt(expr("sum(weight * weight)").over(most_frequent_first))
    return materialize(
        postings.join(prepare_lookup_join(shared_terms), "term")
        .select("row_id", "term", "weight", suffix_norm.alias("reach"))
        .where(f"reach >= {suffix_bound}")
    )


def _generate_candidates(
    left: DataFrame, right: DataFrame, suffix_bound: float, threshold: float
) -> DataFrame:
    # The product of two suffix norms reaches the bound only if the larger reaches its square root.
    larger_side = left.where(f"reach * reach >= {suffix_bound}").toDF(
        "a", "term", "a_weight", "a_reach"
    )
    smaller_side = right.toDF("b", "term", "b_weight", "b_reach")
    return (
        salted_join(larger_side, smaller_side, "term", ("a", "b"))
        .where(f"a_reach * b_reach >= {suffix_bound}")
        .where("a_reach > b_reach OR (a_reach = b_reach AND a < b)")
        .groupBy(least("a", "b").alias("query"), greatest("a", "b").alias("item"))
        .agg(expr("sum(a_weight * b_weight) AS seen"))
        .where(f"seen + {suffix_bound} >= {threshold - _TOLERANCE}")
        .drop("seen")
    )


def _verify_candidates(
    pairs: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    meets_threshold = to_fixed_point("similarity") / 10**SCORE_DECIMALS >= threshold
    return score_matches(pairs, vectors).where(meets_threshold & expr("similarity > 0"))
