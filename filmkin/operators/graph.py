"""Graph algorithms over edge lists (source, target[, weight]) whose nodes are `row_id`s.

Each algorithm iterates joins and aggregations and checkpoints its state to shared storage every
few steps, which keeps query plans short and limits recomputation after an executor is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr

from filmkin.operators.joins import prepare_lookup_join
from filmkin.sources.scratch import materialize, materialize_and_clean_shuffle

_STEPS_PER_CHECKPOINT = 5
_TIES_PER_PIECE = 1 << 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the nodes in `edges`, except each component's lowest node.

    Each iteration points every node at its lowest neighbor, contracts the resulting trees to
    their roots and continues on the edges between roots. The iteration count is logarithmic in
    the number of nodes, and only one iteration's shuffled edges are on disk at a time.
    """
    parent_dfs = [edges.selectExpr("source AS node", "target AS parent").limit(0)]
    active_edges = _canonicalize_edges(edges)
    while not active_edges.isEmpty():
        min_neighbors = active_edges.groupBy("source").agg(F.min("target"))
        roots = _compress_paths(min_neighbors.toDF("node", "parent"))
        parent_dfs.append(roots)
        active_edges = _canonicalize_edges(
            _replace_with_parents(
                _replace_with_parents(active_edges, "source", roots), "target", roots
            )
        )
    return _compress_paths(reduce(DataFrame.union, parent_dfs)).toDF(
        "node", "component"
    )


def random_walk_with_restart(
    nodes: DataFrame, edges: DataFrame, start: int, steps: int, restart: float
) -> DataFrame:
    """Return (node, score) for a random walk that resets to `start` with probability `restart`.

    Each step follows edges in proportion to their weight; dangling nodes always restart.
    In-degree is unbounded, but a node's outgoing edges must fit in a single array.
    """
    adjacency = edges.groupBy("source").agg(
        F.sum("weight").alias("total"),
        expr("collect_list(struct(target, weight)) AS links"),
    )
    follow_sql = f"transform(links, l -> struct(l.target, {1 - restart}D * l.weight / total AS chance))"
    restart_sql = (
        f"struct({start}L AS target, if(total IS NULL, 1D, {restart}D) AS chance)"
    )
    # Store a node's transitions, including the restart, in one row so steps join nodes, not edges.
    transitions = materialize(
        nodes.toDF("source")
        .join(adjacency, "source", "left")
        .selectExpr(
            "source",
            f"array_append(ifnull({follow_sql}, array()), {restart_sql}) AS moves",
        )
    )
    scores = nodes.sparkSession.sql(f"SELECT {start}L AS source, 1D AS score")
    for step in range(1, steps + 1):
        scores = (
            transitions.join(scores, "source")
            .selectExpr("score", "inline(moves)")
            .groupBy("target")
            .agg(expr("sum(score * chance)"))
            .toDF("source", "score")
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize_and_clean_shuffle(scores)
    return scores.toDF("node", "score")


def compute_hop_counts(edges: DataFrame, start: int) -> DataFrame:
    """Return (node, hops) for every node reachable from `start`, using breadth-first search.

    In-degree is unbounded, but a node's outgoing edges must fit in a single array.
    """
    adjacency = materialize(
        edges.groupBy(col("source").alias("node")).agg(
            collect_list("target").alias("targets")
        )
    )
    visited = frontier = edges.sparkSession.sql(f"SELECT {start}L AS node, 0L AS hops")
    depth = 0
    while not frontier.isEmpty():
        for _ in range(_STEPS_PER_CHECKPOINT):
            frontier = (
                frontier.join(adjacency, "node", "left")
                .selectExpr(
                    "hops", "posexplode(array_prepend(ifnull(targets, array()), node))"
                )
                .groupBy(col("col").alias("node"))
                .agg(expr("min(hops + least(pos, 1)) AS hops"))
            )
        depth += _STEPS_PER_CHECKPOINT
        min_hops = (
            visited.union(frontier).groupBy("node").agg(F.min("hops").alias("hops"))
        )
        visited = materialize(min_hops)
        frontier = visited.where(f"hops = {depth}")
    return visited


def detect_communities(edges: DataFrame, tolerance: float) -> DataFrame:
    """Return (node, community) using modularity-based label propagation (Barber and Clark, 2009).

    Each node joins the community where its edge weight most exceeds the weight expected from that
    community's volume, which prevents one label from taking over the graph. Some nodes skip each
    iteration so that neighbors don't swap labels indefinitely. Stops once two consecutive
    iterations have improved modularity by less than `tolerance`.

    A node's edges are aggregated in one task, which emits only the best candidate community.
    The edges of high-degree nodes are salted by community across several tasks.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    undirected = (
        edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, other)", "weight"
        )
        .groupBy("node", "other")
        .agg(expr("sum(bigint(ceil(weight * 1e6))) AS weight"))
    )
    strengths = undirected.groupBy("node").agg(
        F.sum("weight").alias("strength"),
        expr(f"ceil(count(*) / {_TIES_PER_PIECE}) AS n_pieces"),
    )
    self_loops = strengths.selectExpr("*", "node AS other", "0L AS weight")
    adjacency = materialize(
        undirected.join(prepare_lookup_join(strengths), "node").unionByName(self_loops)
    )
    total_weight = adjacency.selectExpr("ifnull(sum(double(weight)), 1)").first()[0]

    labels = adjacency.where("node = other").selectExpr(
        "node", "strength", "node AS community"
    )
    gain_sql = f"(pull - (volume - if(is_own, strength, 0)) * strength / {total_weight}D) / {total_weight}D"
    modularities = []
    while True:
        volumes = labels.groupBy("community").agg(
            expr("sum(double(strength)) AS volume")
        )
        skip_sql = f"is_own AND pmod(xxhash64(node, {len(modularities)}), 4) = 0"
        # Join volumes to the labels, which have far fewer rows than the edges.
        candidates = labels.selectExpr("node AS other", "community").join(
            prepare_lookup_join(volumes), "community"
        )
        labels = materialize_and_clean_shuffle(
            adjacency.join(candidates, "other")
            .withColumn("piece", expr("pmod(hash(community), n_pieces)"))
            .repartition("node", "piece")
            .groupBy("node", "piece", "strength", "community", "volume")
            .agg(F.sum("weight").alias("pull"), expr("any(node = other) AS is_own"))
            .groupBy("node", "strength")
            .agg(
                expr(
                    f"max_by(community, struct({skip_sql}, {gain_sql}, -community)) AS community"
                ),
                expr(f"sum(if(is_own, {gain_sql}, 0)) AS gain_before"),
            )
        )
        # The gains for unchanged labels sum to the previous modularity, plus a constant.
        modularities.append(labels.selectExpr("ifnull(sum(gain_before), 0)").first()[0])
        if max(modularities) < max(modularities[:-2], default=-1) + tolerance:
            return labels.select("node", "community")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its higher to its lower node, and deduplicate."""
    return materialize_and_clean_shuffle(
        edges.where("source != target")
        .selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
        .distinct()
    )


def _replace_with_parents(
    rows: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    joined = rows.join(parents.toDF(column, "_next"), column, "left")
    return joined.withColumn(column, coalesce("_next", column)).select(rows.columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root by pointer jumping, four hops per iteration."""
    parents = materialize_and_clean_shuffle(parents)
    while not parents.join(
        parents.selectExpr("node AS parent"), "parent", "left_semi"
    ).isEmpty():
        ancestors = parents
        for _ in range(3):
            ancestors = _replace_with_parents(ancestors, "parent", parents)
        parents = materialize_and_clean_shuffle(ancestors)
    return parents
