"""Assign items to blocks and route each query to the blocks it may need to search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    row_number,
    size,
    when,
)

from filmkin.operators.joins import MAX_TASKS
from filmkin.operators.search.sparse_rows import flatten, concat_ranges

_LAYOUT_TERMS = 16


def into_blocks(pieces: DataFrame, blocks: int) -> DataFrame:
    """Add a `block` column that partitions items into blocks with similar posting counts.

    Items are ordered by a bitmask of the most frequent terms they contain, so most blocks lack most
    of those terms. Items with the same bitmask are hash-distributed over that bitmask's range.
    """
    term_counts = pieces.selectExpr("explode(terms) AS term").groupBy("term").count()
    top_terms = term_counts.orderBy(desc("count"), "term").take(_LAYOUT_TERMS)
    bit_exprs = (
        f"if(is_whole AND array_contains(terms, {row.term}L), {1 << bit}, 0)"
        for bit, row in enumerate(reversed(top_terms))
    )
    masked_df = pieces.withColumn("kind", expr(" + ".join(bit_exprs)))
    # Safe to collect: there are at most 2 ** _LAYOUT_TERMS distinct bitmasks.
    masks, sizes = zip(
        *sorted(masked_df.groupBy("kind").agg(F.sum(size("terms"))).collect())
    )
    *starts, total = accumulate(sizes, initial=0)
    ranges = pa.table({"kind": masks, "start": starts, "size": sizes})
    block_expr = f"int((start + pmod(xxhash64(row_id), size)) div {-(-total // blocks)}) AS block"
    joined_df = masked_df.join(
        broadcast(pieces.sparkSession.createDataFrame(ranges)), "kind"
    )
    return joined_df.selectExpr(*pieces.columns, block_expr)


def block_maxima(items: DataFrame) -> DataFrame:
    """Return (term, block, maximum): each term's maximum weight in each block that contains it."""
    postings = items.selectExpr(
        "block", "inline(arrays_zip(terms, weights)) AS (term, weight)"
    )
    return postings.groupBy("term", "block").agg(F.max("weight").alias("maximum"))


def routes(
    queries: DataFrame, maxima: DataFrame, lanes: int, above: float
) -> DataFrame:
    """Return (row_id, block, bound, load, turn) for blocks where a query's score may exceed `above`.

    `bound` is the dot product of the query and the block's `maxima`, an upper bound on the score of
    any item in the block. `turn` is the block's zero-based rank for the query by descending bound,
    and `load` is the query's posting count. Queries are hashed into `lanes` partitions, each of
    which receives only the maxima of its own terms.
    """
    tiled_df = queries.withColumn(
        "tile", expr(f"pmod(xxhash64(row_id, terms[0]), {lanes})")
    )
    tile_maxima_df = (
        tiled_df.selectExpr("tile", "explode(terms) AS term")
        .distinct()
        .join(maxima, "term")
        .groupBy("tile", expr("bigint(block) AS row_id"))
        .agg(
            collect_list("term").alias("terms"),
            collect_list("maximum").alias("weights"),
        )
    )
    bound_window = Window.partitionBy("row_id").orderBy(desc("bound"), "block")
    return (
        hosted(tiled_df, tile_maxima_df, lanes)
        .applyInArrow(
            _compute_block_bounds, "row_id long, block long, bound double, load long"
        )
        .repartition("row_id")
        .groupBy("row_id", "block")
        .agg(expr("sum(bound) * (1 + 1e-9) AS bound"), F.sum("load").alias("load"))
        .where(col("bound") > above)
        .withColumn("turn", row_number().over(bound_window) - 1)
    )


def route_to_all_blocks(queries: DataFrame, blocks: int) -> DataFrame:
    """Like `routes`, but send every query to every block, unbounded. Intended for few blocks."""
    loads_df = queries.groupBy("row_id").agg(F.sum(size("weights")).alias("load"))
    return loads_df.selectExpr(
        "*", f"explode(sequence(0, {blocks - 1})) AS turn"
    ).selectExpr(
        "*",
        f"pmod(hash(row_id) + bigint(turn), {blocks}) AS block",
        "double('inf') AS bound",
    )


def hosted(
    hosts: DataFrame, guests: DataFrame, tiles: int, *order: str, **derived: Column
) -> GroupedData:
    """Group both inputs by `tile`, with `hosts` (build side) sorted before `guests` (probe side).

    A task can then buffer only the build side and stream the probe side in batches. Each side is
    sorted by `order`, and `tile` must be less than `tiles`. The `derived` columns are computed for
    the build side after the shuffle.
    """
    n_tasks = max(1, min(tiles, MAX_TASKS))
    return (
        hosts.withColumn("is_guest", lit(False))
        .unionByName(guests.withColumn("is_guest", lit(True)), allowMissingColumns=True)
        .withColumn("task", expr(f"int(tile % {n_tasks})"))
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("task", "tile", "is_guest", *order)
        .select(
            "*",
            *(when(~col("is_guest"), derived[name]).alias(name) for name in derived),
        )
        .groupBy("task", "tile")
    )


def split_items_and_queries(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, Iterator | None]:
    """Split a `hosted` tile, within a task, into a build table and probe batches (None if empty)."""
    build_batches = []
    for batch in batches:
        n_build = batch["is_guest"].false_count
        build_batches.append(batch.slice(0, n_build))
        if n_build < len(batch):
            return pa.Table.from_batches(build_batches), chain(
                [batch.slice(n_build)], batches
            )
    return pa.Table.from_batches(build_batches), None


def _compute_block_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    queries, blocks = split_items_and_queries(batches)
    rows, terms, weights = flatten(queries)
    row_ids = queries["row_id"].to_numpy()
    loads = np.bincount(rows, minlength=len(queries))
    by_term = np.argsort(terms)
    rows = rows[by_term]
    terms = terms[by_term]
    weights = np.maximum(weights[by_term], 0)
    for batch in blocks or ():
        for i, block in enumerate(batch["row_id"].to_pylist()):
            _, block_terms, maxima = flatten(batch.slice(i, 1))
            order = np.argsort(block_terms)
            starts = np.searchsorted(terms, block_terms[order])
            sizes = np.searchsorted(terms, block_terms[order], "right") - starts
            shared = concat_ranges(starts, sizes)
            bounds = np.bincount(
                rows[shared], weights[shared] * np.repeat(maxima[order], sizes)
            )
            hits = np.flatnonzero(bounds)
            columns = [
                row_ids[hits],
                np.full(len(hits), block),
                bounds[hits],
                loads[hits],
            ]
            yield pa.record_batch(columns, ["row_id", "block", "bound", "load"])
