"""Exact top-k search over rows (row_id, title, vector) with positive weights.

Heavily duplicated vectors are deduplicated first, so duplicates add no candidate pairs. Identical
queries reuse the matches of the first one, and identical items tie, so only the first few can reach
the top k. With few duplicates, deduplication is skipped and the results are the same.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from filmkin.functions.vectors import with_signature
from filmkin.operators.joins import prepare_lookup_join
from filmkin.operators.ranking import top_k_per_group
from filmkin.operators.search.blocks import BlockIndex, BlockLimits
from filmkin.operators.search.pieces import (
    BARRED_TITLE,
    OWN_TITLE,
    own_bar,
    chunk_vectors,
)
from filmkin.operators.search.probing import Probe
from filmkin.sources.scratch import materialize

_HARMLESS_COPIES = 256


class _SearchInput(NamedTuple):
    """The rows to search and their posting count, which is None if they were deduplicated."""

    rows: DataFrame
    size: int | None


class ExactSearch:
    """Index items to find each query's top `count` matches scoring above `min_score`.

    With `exclude_own_title`, a query never matches items with the same title. Items and queries
    should be materialized.
    """

    def __init__(
        self,
        items: DataFrame,
        count: int,
        exclude_own_title: bool = False,
        min_score: float = 0.0,
        limits: BlockLimits = BlockLimits(),
    ):
        self._items = items
        self._count = count
        self._above = min_score
        self._other_titles = exclude_own_title
        self._alike = ["signature", "title"] if exclude_own_title else ["signature"]
        self._side = candidates, size = self._without_crowds(items, count)
        if exclude_own_title and size is None:
            # Keep 2 * count rows, since a query's excluded title accounts for at most `count`.
            candidates = materialize(
                top_k_per_group(candidates, ["signature"], ["row_id"], 2 * count)
            )
        item_chunks = chunk_vectors(
            candidates, OWN_TITLE if exclude_own_title else None
        )
        self.index = BlockIndex(item_chunks, limits, size)

    def matches(self, queries: DataFrame, probe: Probe | None = None) -> DataFrame:
        """Return (query, item, similarity) for each query's top matches; a `probe` may miss some.

        Queries may carry a score threshold in an `own_bar` column. Among queries with identical
        vectors, any one query's threshold may be applied to all of them.
        """
        deduped_queries, size = (
            self._side if queries is self._items else self._without_crowds(queries, 1)
        )
        query_chunks = chunk_vectors(
            deduped_queries, BARRED_TITLE if self._other_titles else None
        )
        matches = self.index.search(query_chunks, self._count, self._above, size, probe)
        if deduped_queries is queries:
            return matches
        matches_by_key = (
            matches.groupBy(col("query").alias("row_id"))
            .agg(expr("collect_list(struct(item, similarity)) AS matches"))
            .join(deduped_queries.where("rank = 1"), "row_id")
            .select(*self._alike, "matches")
        )
        matched_queries = with_signature(queries).join(
            prepare_lookup_join(matches_by_key), self._alike
        )
        return matched_queries.selectExpr("row_id AS query", "inline(matches)")

    def _without_crowds(self, rows: DataFrame, count: int) -> _SearchInput:
        columns = ["row_id", *self._alike, "vector", *own_bar(rows)]
        rows_with_signature = with_signature(rows.where("size(vector) > 0")).select(
            columns
        )
        size, max_copies = (
            rows_with_signature.groupBy("signature")
            .agg(F.sum(F.size("vector")).alias("size"), F.count("*").alias("copies"))
            .selectExpr("ifnull(sum(size), 0)", "ifnull(max(copies), 0)")
            .first()
        )
        if max_copies <= _HARMLESS_COPIES:
            return _SearchInput(rows, size)
        return _SearchInput(
            materialize(
                top_k_per_group(rows_with_signature, self._alike, ["row_id"], count)
            ),
            None,
        )
