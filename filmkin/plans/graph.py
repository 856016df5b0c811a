"""Jobs that run graph algorithms on the film similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from filmkin.operators import graph
from filmkin.operators.catalog import KEY, LABEL_COLUMNS, QUERY_KEY, filter_by_titles
from filmkin.operators.joins import prepare_lookup_join
from filmkin.operators.neighbors import resolve_row_ids
from filmkin.operators.ranking import ranking_order, top_k_rows
from filmkin.operators.search.threshold import (
    deduplicate_vectors,
    find_connecting_pairs,
)
from filmkin.plans.examples import EXAMPLE_TITLE
from filmkin.plans.neighbors import get_current_neighbors
from filmkin.recipes import COMBINED, PLOT_SMOOTH
from filmkin.sources.scratch import materialize
from filmkin.workspace import Workspace

_MISSING_ROW_ID = -1


def similarity_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Group films into connected components by plot similarity, e.g. series and re-releases.

    Duplicate plots skip pairwise comparison and inherit the group of their first occurrence.
    """
    films = Workspace(spark, data_dir).index(PLOT_SMOOTH).rows
    deduplicated = deduplicate_vectors(films)
    edges = find_connecting_pairs(deduplicated.vectors, threshold).toDF(
        "source", "target", "weight"
    )
    labeled_df = (
        films.join(deduplicated.members, "row_id", "left")
        .join(
            graph.connected_components(edges).toDF("original", "component"),
            "original",
            "left",
        )
        .withColumn("label", coalesce("component", "original", "row_id"))
    )
    return _label_groups(labeled_df, films, "group")


def neighbor_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.005,
    out_dir: str | None = None,
) -> DataFrame:
    """Detect communities in the stored neighbor graph, for use as browsing categories.

    Each community is identified by the key of its first row. Isolated films form singletons.
    """
    edges, films = _load_neighbor_graph(Workspace(spark, data_dir, out_dir))
    communities = graph.detect_communities(edges, tolerance).toDF("row_id", "community")
    labeled_df = films.join(communities, "row_id", "left").withColumn(
        "label", coalesce("community", "row_id")
    )
    return _label_groups(labeled_df, films, "community")


def recommend_random_walk(
    spark: SparkSession,
    data_dir: str,
    *,
    title: str = EXAMPLE_TITLE,
    count: int = 50,
    steps: int = 20,
    restart: float = 0.15,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend films beyond direct neighbors using a random walk with restart from `title`."""
    edges, films = _load_neighbor_graph(Workspace(spark, data_dir, out_dir))
    start_id = _first_row_id(films, title)
    scores = graph.random_walk_with_restart(
        films.select("row_id"), edges, start_id, steps, restart
    )
    visited = resolve_row_ids(scores.where("score > 0"), "node", films, LABEL_COLUMNS)
    candidates = visited.where(col("title") != title)
    ranked = top_k_rows(candidates, ranking_order("score", *KEY, decimals=9), count)
    return ranked.select("rank", *LABEL_COLUMNS, "score")


def recommendation_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    title: str = EXAMPLE_TITLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each film's in-degree in the neighbor graph and its hop count from `title`."""
    edges, films = _load_neighbor_graph(Workspace(spark, data_dir, out_dir))
    edges = materialize(edges.drop("weight"))
    hops = graph.compute_hop_counts(edges, _first_row_id(films, title))
    return (
        films.join(
            edges.groupBy(col("target").alias("row_id")).count(), "row_id", "left"
        )
        .join(hops.toDF("row_id", "hops"), "row_id", "left")
        .selectExpr(*KEY, "ifnull(count, 0) AS n_listed", "hops")
    )


def _load_neighbor_graph(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return the current neighbor graph's edges (similarity > 0, no self-loops) and its films."""
    neighbors, source_workspace = get_current_neighbors(workspace, COMBINED)
    row_ids = source_workspace.films.select("row_id", *KEY)
    edges = (
        neighbors.join(row_ids.toDF("source", *QUERY_KEY), list(QUERY_KEY))
        .join(row_ids.toDF("target", *KEY), list(KEY))
        .where("similarity > 0 AND source != target")
        .selectExpr("source", "target", "similarity AS weight")
    )
    return edges, source_workspace.films


def _first_row_id(films: DataFrame, title: str) -> int:
    return (
        filter_by_titles(films, [title])
        .selectExpr(f"ifnull(min(row_id), {_MISSING_ROW_ID})")
        .first()[0]
    )


def _label_groups(labeled_df: DataFrame, films: DataFrame, prefix: str) -> DataFrame:
    """Group by `label` and return each row's key with its group's size and first row's key."""
    groups = labeled_df.groupBy("label").agg(
        F.min("row_id").alias("first"), F.count("*").alias(f"{prefix}_size")
    )
    group_keys = resolve_row_ids(groups, "first", films, prefix=f"{prefix}_")
    return (
        labeled_df.select(*KEY, "label")
        .join(prepare_lookup_join(group_keys), "label")
        .drop("label")
    )
