"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks of words.

A source's blocks are given the quotients target / 1, target / 3, target / 5 and so on. Blocks are
assigned to consecutive shards in descending quotient order, which gives each shard an integer quota
per source and keeps every prefix of the shards as close to the weights as whole blocks allow. Each
source's documents are concatenated in seeded hash order, which determines the words in its blocks.
An exhausted source starts another epoch. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    ifnull,
    least,
    lit,
    regexp_count,
    shiftright,
    when,
    xxhash64,
)

from filmkin.llm.texts import WORD_PATTERN
from filmkin.operators.joins import spread
from filmkin.operators.ranking import assign_row_ids, sort_globally
from filmkin.sources.scratch import materialize

WeightFunction = Callable[[Column, Column], Column]

_RANGE_BITS = 12
_QUOTIENTS_PER_ROW = 65_536


@dataclass(frozen=True)
class MixSizeConfig:
    """Size limits for a mix: `share` of all words, with at most `max_epochs` epochs per source.

    Each source ends up within half of `block_words` of its target, at a cost of one row per block.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    blocks_per_shard: int = 16_384

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(f"out of range: {self}")


class DatasetMix(NamedTuple):
    """The DataFrames that describe a dataset mix.

    documents   (doc_id, source, size, source_size, target, taken), in words, including repeats
    quotas      (shard, source, n_blocks)
    pieces      (shard, source, block, doc_id, first_word, n_words), the content of every block
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through the given weights by source index."""
    return lambda _, index: get(
        array(*map(lit, cycle)), (index % len(cycle)).cast("int")
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    mix_size: MixSizeConfig = MixSizeConfig(),
    seed: int = 0,
) -> DatasetMix:
    """Mix (doc_id, text, source) rows by weight, deterministically for any input partitioning.

    `weights` maps a source and its zero-based index in code point order to its weight; a null
    weight counts as 0. A source's shortfall is redistributed among the others by weight. Each
    source's word count in the mix is within half a block of its target, and at most one of its
    documents is truncated. Ties between quotients go to the source with the lower index.

    A null or empty text has size 0 and is never sampled; long texts are counted in full. A null
    source is treated as a separate source and sorts last. Every row is a document, even with a null
    or duplicate doc_id. Other columns are ignored, and empty input produces an empty mix.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        )
    ).withColumn("range", shiftright("draw", 64 - _RANGE_BITS))
    range_sizes = materialize(
        doc_sizes.groupBy("source", "range").agg(F.sum("size").alias("words"))
    )
    source_sizes = range_sizes.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    indexed_sources = assign_row_ids(
        sort_globally(source_sizes, [col("source").asc_nulls_last()])
    )
    weight = greatest(weights(col("source"), col("row_id")).cast("double"), lit(0.0))
    weighted_sources = indexed_sources.rows.select(
        col("row_id").alias("place"),
        "source",
        "source_size",
        (col("source_size") * mix_size.max_epochs).alias("supply"),
        weight.alias("weight"),
    )
    budget = mix_size.share * (
        weighted_sources.agg(F.sum("source_size")).first()[0] or 0
    )
    sources = weighted_sources.withColumn(
        "target", _compute_source_targets(weighted_sources, budget)
    )

    block_words = mix_size.block_words
    blocks = _apportion_blocks(sources, block_words, mix_size.blocks_per_shard)
    quotas = blocks.groupBy("shard", "place", "source").agg(
        count("*").alias("n_blocks")
    )
    block_counts = quotas.groupBy("place").agg(F.sum("n_blocks").alias("n_blocks"))
    allocations = sources.join(block_counts, "place", "left").withColumn(
        "granted", expr(f"least(ifnull(n_blocks, 0) * {block_words}, supply)")
    )

    doc_offsets = _assign_word_offsets(doc_sizes, range_sizes, materialize(allocations))
    taken_expr = (
        "if(size = 0, 0, granted DIV source_size * size"
        " + greatest(0, least(size, granted % source_size - position))) AS taken"
    )
    documents = doc_offsets.selectExpr(
        "doc_id", "source", "size", "source_size", "target", taken_expr
    )
    return DatasetMix(
        documents, quotas.drop("place"), _pieces(doc_offsets, blocks, block_words)
    )


def _compute_source_targets(sources: DataFrame, budget: float) -> Column:
    """Compute each source's target word count by water-filling, capped at its supply.

    The words per unit of weight are increased until no additional source reaches its cap.
    """
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (col("weight") > 0) & (
            col("weight") * words_per_weight < col("supply")
        )
        n_uncapped, uncapped_weight, capped_words = sources.agg(
            count_if(is_uncapped),
            F.sum(when(is_uncapped, col("weight"))),
            F.sum(when(~is_uncapped & (col("weight") > 0), col("supply"))),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return least(col("weight") * words_per_weight, col("supply").cast("double"))
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped


def _apportion_blocks(
    sources: DataFrame, block_words: int, blocks_per_shard: int
) -> DataFrame:
    """Return (place, source, block, shard) for each allocated block.

    The cutoff quotient is half a block, which rounds every target to the nearest number of blocks.
    A source that contributes its entire supply also gets its final, partial block.
    """
    exact_blocks_expr = f"target / {block_words}"
    n_blocks_expr = f"if(target < supply, floor({exact_blocks_expr} + 0.5), ceil({exact_blocks_expr}))"
    block_ranges = (
        sources.withColumn("n_blocks", expr(n_blocks_expr).cast("long"))
        .where("n_blocks > 0")
        .withColumn(
            "first", expr(f"explode(sequence(0L, n_blocks - 1, {_QUOTIENTS_PER_ROW}))")
        )
    )
    blocks = spread(block_ranges, "place", "first").selectExpr(
        "place",
        "source",
        "target",
        f"explode(sequence(first, least(first + {_QUOTIENTS_PER_ROW}, n_blocks) - 1)) AS block",
    )
    ranked = assign_row_ids(
        sort_globally(blocks, [expr("target / (2 * block + 1)").desc(), "place"])
    )
    return ranked.rows.selectExpr(
        "place", "source", "block", f"row_id DIV {blocks_per_shard} AS shard"
    )


def _assign_word_offsets(
    doc_sizes: DataFrame, range_sizes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Join each document to its source and add `position`, its word offset within that source.

    The running sum is computed across hash ranges and then within each range, so no window
    partition holds all documents of a source.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    range_window = (
        Window.partitionBy("source").orderBy("range").rowsBetween(*preceding_frame)
    )
    doc_window = Window.partitionBy("place", "range").orderBy("draw", "doc_id", "size")
    range_offsets = (
        range_sizes.withColumn(
            "range_start", ifnull(F.sum("words").over(range_window), lit(0))
        )
        .withColumnsRenamed({"source": "owner", "range": "own_range"})
        .join(sources, expr("owner <=> source"))
        .drop("source")
    )
    offset_in_range = ifnull(
        F.sum("size").over(doc_window.rowsBetween(*preceding_frame)), lit(0)
    )
    return doc_sizes.join(
        range_offsets, expr("source <=> owner AND range = own_range")
    ).withColumn("position", col("range_start") + offset_in_range)


def _pieces(doc_offsets: DataFrame, blocks: DataFrame, block_words: int) -> DataFrame:
    return (
        doc_offsets.where("size > 0 AND position < granted")
        .withColumn(
            "start", expr("explode(sequence(position, granted - 1, source_size))")
        )
        .selectExpr("place", "doc_id", "start", "least(start + size, granted) AS stop")
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words}))"
            ),
        )
        .withColumn("begin", expr(f"greatest(start, block * {block_words})"))
        .join(blocks, ["place", "block"])
        .selectExpr(
            "shard",
            "source",
            "block",
            "doc_id",
            "begin - start AS first_word",
            f"least(stop, (block + 1) * {block_words}) - begin AS n_words",
        )
    )
