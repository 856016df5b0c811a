"""Batch nearest-neighbor search returning ranked lists (query, rank, item, similarity)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filmkin.functions.vectors import to_fixed_point
from filmkin.operators.catalog import KEY
from filmkin.operators.joins import broadcast_cross_join
from filmkin.operators.ranking import ranking_order, top_k_per_group
from filmkin.operators.search.blocks import BlockLimits
from filmkin.operators.search.dense import search_dense
from filmkin.operators.search.exact import ExactSearch
from filmkin.operators.search.probing import Probe

DEFAULT_TOP_K = 10
CLOSE_COSINE_THRESHOLD = 0.2
_ROUNDING_TOLERANCE = 1e-9


class ExclusionMode(StrEnum):
    """Strategy for excluding a query from its own results."""

    NOTHING = "nothing"
    ITSELF = "itself"
    TITLE = "title"
    # Drops the top match, so a query stays in its results when an earlier row ties with it.
    FIRST_RANK = "first_rank"


def find_nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    count: int,
    exclude: ExclusionMode,
    fill: bool = False,
    min_similarity: float = 0.0,
    probe: Probe | None = None,
) -> DataFrame:
    """Return each query's exact top `count` items. Both inputs are (row_id, title, vector).

    Only items that share a term and score at least `min_similarity` are returned, unless `fill`
    pads short lists with the first items at a score of 0. A `probe` sends each query to fewer
    item blocks, at the cost of approximate results just above `min_similarity`.
    """
    return prepare_neighbor_search(
        items, count, exclude, fill, min_similarity, probe=probe
    )(queries)


def prepare_neighbor_search(
    items: DataFrame,
    count: int,
    exclude: ExclusionMode,
    fill: bool = False,
    min_similarity: float = 0.0,
    limits: BlockLimits = BlockLimits(),
    probe: Probe | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Index `items` once and return `find_nearest_neighbors` as a function of the queries."""
    if count < 1:
        raise ValueError("a list must have room for at least one item")
    n_candidates = count + (exclude in (ExclusionMode.ITSELF, ExclusionMode.FIRST_RANK))
    other_titles = exclude == ExclusionMode.TITLE
    search = ExactSearch(
        items,
        n_candidates,
        other_titles,
        max(0.0, min_similarity - _ROUNDING_TOLERANCE),
        limits,
    )

    def find_neighbors(queries: DataFrame) -> DataFrame:
        matches = search.matches(queries, probe)
        if fill:
            # Matches from a multi-block index are materialized, so reading them twice is cheap.
            to_pad = (
                find_underfilled_queries(queries, matches, n_candidates)
                if search.index.blocks > 1
                else queries
            )
            matches = matches.unionByName(
                fillers(to_pad, items, n_candidates, other_titles)
            )
        return rank_matches(matches, count, exclude)

    return find_neighbors


def find_dense_neighbors(rows: DataFrame, count: int) -> DataFrame:
    """Return the `count` nearest other rows for each (row_id, values); cosines may be negative."""
    return rank_matches(search_dense(rows, count + 1), count, ExclusionMode.ITSELF)


def rank_matches(matches: DataFrame, count: int, exclude: ExclusionMode) -> DataFrame:
    """Rank the top `count` matches per query, keeping the highest score of duplicate pairs."""
    if exclude == ExclusionMode.ITSELF:
        matches = matches.where("query != item")
    deduplicated = (
        matches.repartition("query")
        .groupBy("query", "item")
        .agg(F.max("similarity").alias("similarity"))
    )
    skip = int(exclude == ExclusionMode.FIRST_RANK)
    ranked = top_k_per_group(
        deduplicated, ["query"], ranking_order("similarity", "item"), count, skip
    )
    return ranked.select("query", "rank", "item", "similarity")


def find_underfilled_queries(
    queries: DataFrame, matches: DataFrame, count: int
) -> DataFrame:
    """Return queries with fewer than `count` positive-score `matches`, which must be distinct."""
    by_query = matches.where(to_fixed_point("similarity") > 0).groupBy(
        col("query").alias("row_id")
    )
    return queries.join(
        by_query.count().where(f"count >= {count}"), "row_id", "left_anti"
    )


def fillers(
    queries: DataFrame, items: DataFrame, count: int, other_titles: bool
) -> DataFrame:
    """Return zero-score matches that pad each query's results.

    Ties are broken by item ID, so only the first `count` eligible items can be ranked.
    """
    if not other_titles:
        first_items = items.selectExpr("row_id AS item").orderBy("item").limit(count)
        return broadcast_cross_join(queries, first_items).selectExpr(
            "row_id AS query", "item", "0D AS similarity"
        )
    item_titles = items.selectExpr("row_id AS item", "title AS item_title")
    # Each query excludes one title, which accounts for at most `count` of these rows.
    first_items = (
        top_k_per_group(item_titles, ["item_title"], ["item"], count)
        .orderBy("item")
        .limit(2 * count)
    )
    return (
        broadcast_cross_join(queries, first_items.drop("rank"))
        .where("title != item_title")
        .selectExpr("row_id AS query", "item", "0D AS similarity")
    )


def resolve_row_ids(
    neighbors: DataFrame,
    id_col: str,
    rows: DataFrame,
    columns: Sequence[str] = KEY,
    prefix: str = "",
) -> DataFrame:
    """Replace the `row_id` in `id_col` with `columns` from `rows`, preserving column order."""
    output_cols = [prefix + name for name in columns]
    lookup_df = rows.select("row_id", *columns).toDF(id_col, *output_cols)
    position = neighbors.columns.index(id_col)
    return neighbors.join(lookup_df, id_col).select(
        *neighbors.columns[:position], *output_cols, *neighbors.columns[position + 1 :]
    )


def with_catalog_keys(neighbors: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace the `query` and `item` row IDs with their catalog keys."""
    return resolve_row_ids(
        resolve_row_ids(neighbors, "query", rows, prefix="query_"), "item", rows
    )
