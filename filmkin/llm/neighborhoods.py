"""Exact links within neighbourhoods of any size, without listing their pairs.

A tile holds two blocks of documents at most, and its task returns one link per document. Most
neighbourhoods are a single block. A crowd of several is settled through its `shared_prefixes`:

1. Each document meets the most typical holder of its prefix, which joins up near copies of a text.
2. The holders of a shingle that are outside its largest group meet the holders within their reach.
   Only their deviations from the crowd's template travel, and groups are merged between rounds.

So near copies, texts that share a template, and chains all cost linear work, however many of them
the forest has put into one neighbourhood. Only texts that fall just short of very many others meet
all their blocks. Aggregates are stored before they are joined back, so that a small one is
broadcast by its true size and a hot key of a large one can be split.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, greatest, mode, pmod, xxhash64

from filmkin.llm.components import EDGE_SCHEMA, components, with_component
from filmkin.llm.deviations import (
    compute_template_deviations,
    find_tile_component_roots,
)
from filmkin.llm.prefixes import find_shared_prefixes
from filmkin.llm.shingles import SimilarityConfig, cluster_similar_sets, shingle_sets
from filmkin.operators.joins import spread
from filmkin.operators.ranking import top_k_per_group
from filmkin.sources.scratch import materialize

_NUM_BACKUP_LEADERS = 2
# A block of deviations holds no more hashes than one of texts, but this many times the documents.
_DEVIATIONS_PER_TEXT = 16
_SIZE_FILTER_SQL = "reach >= smallest AND n_shingles <= farthest"


def find_verified_edges(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Links that span the groups among stored rows (doc_id, neighborhood, n_shingles, text)."""
    crowded = _count_blocks(members, ["neighborhood"], similarity)
    whole = members.join(crowded, "neighborhood", "left_anti")
    seated = whole.selectExpr("doc_id", "neighborhood AS tile", "text")
    if crowded.isEmpty():
        return _compare_texts(seated, similarity)
    crowds = materialize(members.join(crowded, "neighborhood", "left_semi"))
    prefixes = materialize(find_shared_prefixes(crowds, similarity))
    followers = _assign_leaders(prefixes)
    teams = _assign_blocks(
        followers, _count_blocks(followers, ["leader"], similarity), "doc_id"
    )
    seats = materialize(_assign_leader_tiles(teams).distinct())
    found = components(_compare_texts(seats.join(crowds, "doc_id"), similarity))

    housed = prefixes.join(
        teams.selectExpr("doc_id", "xxhash64(leader, block) AS home"), "doc_id"
    )
    return _compare_texts(seated, similarity).union(
        _resolve_remaining_edges(crowds, housed, found, similarity)
    )


def _resolve_remaining_edges(
    crowds: DataFrame,
    prefixes: DataFrame,
    found: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """The components `found` so far, and the links that are still missing between them.

    Each block of outsiders first meets two blocks of partners. That is repeated with the merged
    groups as long as it halves the outsiders. Those that remain then meet all their partners.
    """
    roomy = replace(
        similarity, block_documents=_DEVIATIONS_PER_TEXT * similarity.block_documents
    )
    deviations, n_before = None, inf
    while True:
        contested = _find_cross_group_prefixes(
            materialize(with_component(prefixes, "doc_id", found, "component"))
        )
        n_outside = contested.where("is_outsider").count()
        if not n_outside:
            return found
        if deviations is None:
            involved = crowds.join(
                contested.select("doc_id").distinct(), "doc_id", "left_semi"
            )
            deviations = materialize(
                compute_template_deviations(materialize(involved), similarity)
            )
        seats = _assign_cross_group_tiles(contested, deviations, roomy)
        if 2 * n_outside > n_before or seats.where("NOT is_early").isEmpty():
            return found.union(_compare_deviations(seats, deviations, similarity))
        links = _compare_deviations(seats.where("is_early"), deviations, similarity)
        found = components(links.union(found))
        n_before = n_outside


def _count_blocks(
    documents: DataFrame, group: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """(*group, n_blocks) for the groups that need several blocks; each row is one document."""
    by_documents = count("*") / similarity.block_documents
    by_shingles = F.sum("n_shingles") / similarity.block_shingles
    n_blocks = ceil(greatest(by_documents, by_shingles)).alias("n_blocks")
    return materialize(documents.groupBy(*group).agg(n_blocks).where("n_blocks > 1"))


def _assign_blocks(rows: DataFrame, counts: DataFrame, unit: str) -> DataFrame:
    """Store the rows with a `block` out of their group's `n_blocks`; a `unit` stays together."""
    counted = rows.join(counts, counts.columns[:-1], "left").fillna({"n_blocks": 1})
    return materialize(counted.withColumn("block", pmod(xxhash64(unit), "n_blocks")))


def _assign_leaders(prefixes: DataFrame) -> DataFrame:
    """A shingle is led by its holder of greatest reach; a document follows its commonest leader."""
    leader = expr("max_by(doc_id, struct(reach, doc_id)) AS leader")
    return materialize(
        prefixes.join(materialize(prefixes.groupBy("shingle").agg(leader)), "shingle")
        .groupBy("doc_id", "n_shingles")
        .agg(mode("leader", deterministic=True).alias("leader"))
    )


def _assign_leader_tiles(teams: DataFrame) -> DataFrame:
    """(doc_id, tile). A few followers visit each block too, in case the leader is unlike them."""
    visits = (
        top_k_per_group(teams, ["leader"], [xxhash64("doc_id")], _NUM_BACKUP_LEADERS)
        .withColumn("doc_id", expr("explode(array(doc_id, leader))"))
        .withColumn("block", expr("explode(sequence(0L, n_blocks - 1))"))
        .drop("rank")
    )
    return teams.unionByName(visits).selectExpr(
        "doc_id", "xxhash64(leader, block) AS tile"
    )


def _find_cross_group_prefixes(prefixes: DataFrame) -> DataFrame:
    """The `prefixes` that may link two groups. Outside a shingle's largest, one `is_outsider`."""
    shingles = materialize(
        _limits(prefixes, "shingle", "component")
        .groupBy("shingle")
        .agg(
            expr("max_by(component, struct(n_holders, component)) AS largest"),
            F.min("smallest").alias("smallest"),
            F.max("farthest").alias("farthest"),
            count("*").alias("n_groups"),
        )
        .where("n_groups > 1")
    )
    reachable = prefixes.join(shingles, "shingle").where(_SIZE_FILTER_SQL)
    is_outsider = "component != largest AS is_outsider"
    return materialize(reachable.selectExpr(*prefixes.columns, is_outsider))


def _assign_cross_group_tiles(
    contested: DataFrame, deviations: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Stored rows (doc_id, tile, is_left, is_early). Similar documents of two groups share a tile.

    A tile has a block of outsiders on its left and a block of their partners on its right. Two
    tiles of each block at most are early.
    """
    outsiders = contested.where("is_outsider")
    partners = contested.join(materialize(_limits(outsiders, "shingle")), "shingle")
    sides = materialize(
        outsiders.selectExpr(*contested.columns, "true AS is_left").union(
            partners.where(_SIZE_FILTER_SQL).selectExpr(*contested.columns, "false")
        )
    )
    side = ["neighborhood", "is_left"]
    loads = deviations.selectExpr("doc_id", "size(deviations) AS n_shingles")
    documents = sides.select(*side, "doc_id").distinct().join(loads, "doc_id")
    blocked = _assign_blocks(sides, _count_blocks(documents, side, similarity), "home")
    opposite = _limits(blocked, "shingle", "is_left", "block").selectExpr(
        "shingle", "NOT is_left AS is_left", "block AS other", "smallest", "farthest"
    )
    left = "if(is_left, block, other)"
    right = "if(is_left, other, block)"
    tile = f"xxhash64(neighborhood, {left}, {right}) AS tile"
    is_early = f"{right} - {left} IN (0, 1) AS is_early"
    meetings = blocked.join(materialize(opposite), ["shingle", "is_left"]).where(
        _SIZE_FILTER_SQL
    )
    return materialize(
        meetings.selectExpr("doc_id", tile, "is_left", is_early).distinct()
    )


def _limits(prefixes: DataFrame, *group: str) -> DataFrame:
    """For each group of holders, the bounds that a partner must be `_WITHIN_REACH` of."""
    return prefixes.groupBy(*group).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("farthest"),
        count("*").alias("n_holders"),
    )


def _compare_texts(seated: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Links that span the groups within each tile of rows (tile, doc_id, text)."""

    def lowest(tile: pa.Table) -> np.ndarray:
        return cluster_similar_sets(
            shingle_sets(tile["text"], similarity.shingle_words), similarity
        )

    return _build_tile_edges(seated.select("tile", "doc_id", "text"), lowest)


def _compare_deviations(
    seats: DataFrame, deviations: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Links that span the similar pairs between the two sides of each tile."""
    sides = seats.groupBy("doc_id", "tile").agg(
        expr("bool_or(is_left) AS is_left"), expr("bool_or(NOT is_left) AS is_right")
    )
    seated = sides.join(deviations, "doc_id")
    return _build_tile_edges(
        seated, lambda tile: find_tile_component_roots(tile, similarity)
    )


def _build_tile_edges(
    seated: DataFrame, lowest: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Link each row of a `tile` with the row of it that `lowest` names."""

    def link(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        roots = lowest(tile)
        return pa.table({"source": ids, "target": ids[roots]}).filter(ids != ids[roots])

    return spread(seated, "tile").groupBy("tile").applyInArrow(link, EDGE_SCHEMA)
