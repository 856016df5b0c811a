"""Exact top-k search that prunes item blocks using per-query score upper bounds.

A query's threshold (`bar`) is its k-th best score so far, across all blocks. Blocks are searched in
waves: the most promising block first, then the next three, the next twelve and so on. Before each
wave, and so before any vector is shuffled, blocks whose upper bound doesn't exceed the threshold
are pruned. The threshold is sent to the remaining blocks, where it lets `Tile` skip most postings.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, cycle, islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from filmkin.operators.ranking import ranking_order, top_k_per_group
from filmkin.operators.search import MATCH_SCHEMA, routing
from filmkin.operators.search.pieces import OWN_TITLE_EXCLUSION, count_postings
from filmkin.operators.search.probing import Probe
from filmkin.operators.search.routing import hosted, split_items_and_queries
from filmkin.operators.search.sparse_rows import TIE_MARGIN
from filmkin.operators.search.tile import Tile
from filmkin.sources.scratch import materialize, materialize_and_clean_shuffle

logger = logging.getLogger(__name__)

_WAVE_GROWTH_FACTOR = 4
# Limits shuffle size: each turn adds a copy of the queries, which is kept until the wave ends.
_MAX_TURNS_PER_WAVE = 12
_POSTINGS_PER_LANE = 2_500_000
# Upper bounds sum per-term maxima, so for longer queries they are too loose to prune much.
_MAX_BOUNDED_TERMS = 16
# A minimum score makes block searches cheap, so probing needs this many times the blocks to pay off.
_PROBING_FACTOR = 2


@dataclass(frozen=True)
class BlockLimits:
    """Per-task limits on item postings held in memory and query postings streamed.

    Each task must receive and index its block, so many queries are streamed through it to amortize
    that cost. To use idle cores, the per-task query load can shrink to `least_query_postings`.
    Below `least_bounded_blocks` blocks, computing upper bounds costs more than pruning saves.
    """

    postings: int = 5_000_000
    query_postings: int = 20_000_000
    least_query_postings: int = 8_000
    least_bounded_blocks: float = 4

    def task_load(self, total_postings: int, num_cores: int) -> int:
        """Return the number of query postings to assign to each task."""
        return min(
            ceil(max(total_postings / num_cores, self.least_query_postings)),
            self.query_postings,
        )


class BlockIndex:
    """Search index over item vectors with positive weights, partitioned into blocks.

    `item_chunks` should be cheap to re-read, and `size` is its posting count, if known. Two
    accumulators cover all executed searches: `cells_scored` counts the query-item pairs evaluated,
    and `visits` counts the queries sent to tasks.
    """

    def __init__(
        self,
        item_chunks: DataFrame,
        limits: BlockLimits = BlockLimits(),
        size: int | None = None,
    ):
        sc = item_chunks.sparkSession.sparkContext
        self.cells_scored = sc.accumulator(0)
        self.visits = sc.accumulator(0)
        self._limits = limits
        self._cores = sc.defaultParallelism
        size = count_postings(item_chunks) if size is None else size
        self.blocks = max(1, ceil(size / limits.postings))
        self._items = item_chunks.withColumn(
            "block", expr(f"pmod(xxhash64(row_id), {self.blocks})")
        )
        self._pieces = item_chunks

    def search(
        self,
        queries: DataFrame,
        count: int,
        min_score: float = 0.0,
        size: int | None = None,
        probe: Probe | None = None,
    ) -> DataFrame:
        """Return each query's top `count` matches with a dot product above `min_score`.

        `queries` holds vector chunks with `size` postings in total. Ties in the rounded score go to
        the lower `row_id`. A single-block index skips routing and returns the same rows. With many
        blocks, a `probe` selects blocks in place of the upper bounds and may miss matches.
        """
        size = count_postings(queries) if size is None else size
        if self.blocks == 1:
            return self.search_at_once(queries, count, min_score, size)
        if self._is_worth_routing(queries, size, probe):
            items, block_maxima = self._laid_out
            lane_load = min(
                self._limits.task_load(size, self._cores), _POSTINGS_PER_LANE
            )
            num_lanes = max(1, ceil(size / lane_load))
            build_routes = probe.routes if probe else routing.routes
            routes = build_routes(queries, block_maxima, num_lanes, min_score)
        elif probe and min_score > 0:
            return _top_k_matches(
                self.search_at_once(queries, count, min_score, size), count
            )
        else:
            items = self._items
            routes = routing.route_to_all_blocks(queries, self.blocks)
        return search_in_waves(
            queries, routes, partial(self._visit, items, count), count, min_score
        )

    def search_at_once(
        self, queries: DataFrame, count: int, min_score: float, size: int
    ) -> DataFrame:
        """Return each query's top `count` matches per block in one pass, for when pruning won't help."""
        all_blocks_sql = f"explode(sequence(0, {self.blocks - 1})) AS block"
        routed_queries = queries.selectExpr("*", all_blocks_sql, f"{min_score}D AS bar")
        return self._visit(
            self._items, count, routed_queries, dict.fromkeys(range(self.blocks), size)
        )

    @cached_property
    def _laid_out(self) -> tuple[DataFrame, DataFrame]:
        """The items partitioned so that blocks lack most common terms, and the per-block maxima."""
        items = materialize(routing.into_blocks(self._pieces, self.blocks))
        return items, materialize_and_clean_shuffle(routing.block_maxima(items))

    def _is_worth_routing(
        self, queries: DataFrame, size: int, probe: Probe | None
    ) -> bool:
        if self.blocks < self._limits.least_bounded_blocks * (
            _PROBING_FACTOR if probe else 1
        ):
            return False
        return probe is not None or size <= _MAX_BOUNDED_TERMS * queries.count()

    def _visit(
        self,
        item_blocks: DataFrame,
        count: int,
        visitors: DataFrame,
        loads: dict[int, int],
    ) -> DataFrame:
        cells_scored = self.cells_scored
        visits = self.visits
        if OWN_TITLE_EXCLUSION in visitors.columns:
            visitors = visitors.withColumn(
                "bar", greatest("bar", OWN_TITLE_EXCLUSION)
            ).drop(OWN_TITLE_EXCLUSION)

        def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, queries = split_items_and_queries(batches)
            if len(items) and queries:
                tile = Tile(items)
                del items
                yield from tile.matches(queries, count)
                cells_scored.add(tile.cells_scored)
                visits.add(tile.visits)

        task_load = self._limits.task_load(sum(loads.values()), self._cores)
        return in_tiles(item_blocks, visitors, loads, task_load).applyInArrow(
            search_tile, MATCH_SCHEMA
        )


def search_in_waves(
    queries: DataFrame,
    routes: DataFrame,
    search_blocks: Callable[[DataFrame, dict[int, int]], DataFrame],
    count: int,
    min_score: float,
) -> DataFrame:
    """Return each query's top `count` matches from the blocks listed in `routes`.

    `search_blocks` receives a wave's queries, replicated per `block` with their threshold (`bar`),
    and the load of each block. It returns the top matches above the threshold in each block.
    """
    routes = materialize_and_clean_shuffle(routes)
    matches = routes.selectExpr(
        "row_id AS query", "row_id AS item", "bound AS similarity"
    ).limit(0)
    start_turn, end_turn = 0, 1
    while True:
        thresholds = (
            matches.groupBy(col("query").alias("row_id"))
            .agg(
                F.count("*").alias("places"),
                (F.min("similarity") - TIE_MARGIN).alias("bar"),
            )
            .where(f"places = {count}")
        )
        wave = (
            routes.where(f"turn >= {start_turn} AND turn < {end_turn}")
            .join(thresholds, "row_id", "left")
            .withColumn("bar", greatest("bar", lit(min_score)))
            .where("bound > bar")
        )
        loads = dict(wave.groupBy("block").sum("load").collect())
        if not loads:
            return matches
        logger.info(
            "turns %d to %d: visiting %d blocks", start_turn, end_turn - 1, len(loads)
        )
        target_blocks = wave.groupBy("row_id").agg(
            expr("collect_list(struct(block, bar)) AS stops")
        )
        routed_queries = queries.join(target_blocks, "row_id").selectExpr(
            *queries.columns, "inline(stops)"
        )
        matches = _top_k_matches(
            matches.union(search_blocks(routed_queries, loads)), count
        )
        start_turn = end_turn
        end_turn = min(end_turn * _WAVE_GROWTH_FACTOR, end_turn + _MAX_TURNS_PER_WAVE)


def allocate_tiles(
    loads: dict[int, int], task_load: float, num_cores: int
) -> list[int]:
    """Return the tile count per block, giving heavily loaded blocks extra tiles to avoid stragglers.

    Later blocks are split first, so the longest-running tiles start early.
    """
    tile_counts = [0] * (max(loads) + 1)
    for block, load in loads.items():
        tile_counts[block] = max(1, round(load / task_load))
    if sum(tile_counts) > num_cores:
        hot_blocks = [
            block
            for block in sorted(loads, reverse=True)
            if 2 * loads[block] > task_load
        ]
        for block in islice(cycle(hot_blocks), -sum(tile_counts) % num_cores):
            tile_counts[block] += 1
    return tile_counts


def in_tiles(
    items: DataFrame, visitors: DataFrame, loads: dict[int, int], task_load: float
) -> GroupedData:
    """Group each block's items with its routed queries (`visitors`), split into tiles by load.

    Items are replicated to every tile of their block, and queries are hash-partitioned across them.
    """
    tile_counts = allocate_tiles(
        loads, task_load, items.sparkSession.sparkContext.defaultParallelism
    )
    *tile_offsets, num_tiles = accumulate(tile_counts, initial=0)
    count_sql, offset_sql = (
        f"get(array({str(values)[1:-1]}), int(block))"
        for values in (tile_counts, tile_offsets)
    )
    item_tiles_sql = f"explode(sequence(bigint({offset_sql}), {offset_sql} + {count_sql} - 1)) AS tile"
    query_tile_sql = (
        f"{offset_sql} + pmod(xxhash64(block, row_id), {count_sql}) AS tile"
    )
    return hosted(
        items.where(f"{count_sql} > 0").selectExpr("* EXCEPT (block)", item_tiles_sql),
        visitors.selectExpr("* EXCEPT (block)", query_tile_sql),
        num_tiles,
        "row_id",
    )


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    top_matches = top_k_per_group(
        matches, ["query"], ranking_order("similarity", "item"), count
    )
    return materialize_and_clean_shuffle(top_matches.drop("rank"))
