"""Jobs that materialize each film's nearest neighbors and serve recommendations from them."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from filmkin.operators.catalog import (
    KEY,
    LABEL_COLUMNS,
    QUERY_KEY,
    deduplicate_by_title,
)
from filmkin.operators.lookup import list_of, with_details
from filmkin.operators.neighbors import (
    DEFAULT_TOP_K,
    prepare_neighbor_search,
    with_catalog_keys,
)
from filmkin.operators.posters import IMAGE_BASE, current_posters
from filmkin.operators.ranking import sort_globally
from filmkin.operators.scoring import explain_neighbors
from filmkin.plans.examples import EXAMPLE_TITLE
from filmkin.recipes import COMBINED, METADATA_WORDS, PLOT_SMOOTH, RECIPES, Recipe
from filmkin.sources.table import Table
from filmkin.workspace import Workspace

LISTS_PER_PARTITION = 500_000
GRID_WIDTH = 5


def neighbor_table(workspace: Workspace, recipe: Recipe) -> Table:
    """Return the table that stores a recipe's neighbor lists."""
    return workspace.table(f"{recipe.name}_neighbors")


def get_or_compute_neighbors(
    workspace: Workspace,
    recipe: Recipe,
    count: int = DEFAULT_TOP_K,
    lists_per_partition: int = LISTS_PER_PARTITION,
) -> DataFrame:
    """Return the stored neighbors of every catalog row, first computing any that are missing.

    Results are written one partition at a time and sorted by query key, so a lookup reads a single
    row group and an interrupted run resumes after the last completed partition.
    """
    table = neighbor_table(workspace, recipe)
    label = workspace.recipe_label(recipe, count)
    if (existing_df := table.base(label)) is not None:
        return existing_df
    films, num_films = workspace.index(recipe)
    num_partitions = max(1, ceil(num_films / lists_per_partition))
    find_neighbors = prepare_neighbor_search(films, count, recipe.exclude, fill=True)

    def compute_partition(index: int) -> DataFrame:
        queries = (
            films
            if num_partitions == 1
            else films.where(f"row_id * {num_partitions} div {num_films} = {index}")
        )
        return sort_globally(
            with_catalog_keys(find_neighbors(queries), films), [*QUERY_KEY, "rank"]
        )

    return table.replace_in_parts(compute_partition, num_partitions, label)


def refreshed_catalog_table(workspace: Workspace, label: str) -> Table:
    """Return the table holding the catalog snapshot used by the refresh labeled `label`."""
    return workspace.table(f"refreshed_catalogs/{label}")


def get_source_workspace(workspace: Workspace, label: str) -> Workspace:
    """Return a workspace over the catalog that produced the neighbors labeled `label`."""
    table = refreshed_catalog_table(workspace, label)
    return workspace.with_catalog(table.read()) if table.exists() else workspace


def get_current_neighbors(
    workspace: Workspace, recipe: Recipe
) -> tuple[DataFrame, Workspace]:
    """Return the stored neighbors as of the latest refresh, along with their source workspace."""
    neighbors = get_or_compute_neighbors(workspace, recipe)
    table = neighbor_table(workspace, recipe)
    source_workspace = get_source_workspace(workspace, table.current_label())
    return (
        neighbors if source_workspace is workspace else table.read()
    ), source_workspace


def listed_films(
    workspace: Workspace, recipe: Recipe, sort_columns: Sequence[str]
) -> DataFrame:
    """Return the current neighbors' (id, movie_id, title) lookup table, sorted by `sort_columns`."""
    label = neighbor_table(workspace, recipe).current_label()
    return workspace.table(f"listed_films/{label}/by_{sort_columns[0]}").ensure(
        label,
        lambda: sort_globally(
            get_source_workspace(workspace, label).films.select(*LABEL_COLUMNS),
            sort_columns,
        ),
    )


def get_serving_neighbors(
    workspace: Workspace, recipe: Recipe
) -> tuple[DataFrame, DataFrame]:
    """Return the current neighbors and their film lookup table, which is sorted by title."""
    return get_current_neighbors(workspace, recipe)[0], listed_films(
        workspace, recipe, ["title", *KEY]
    )


def materialize_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = DEFAULT_TOP_K,
    out_dir: str | None = None,
) -> DataFrame:
    """Materialize each film's nearest neighbors by combined plot and metadata term counts."""
    return get_or_compute_neighbors(
        Workspace(spark, data_dir, out_dir), COMBINED, count
    )


def materialize_plot_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = DEFAULT_TOP_K,
    out_dir: str | None = None,
) -> DataFrame:
    """Materialize each film's nearest neighbors by smoothed TF-IDF of the plot."""
    return get_or_compute_neighbors(
        Workspace(spark, data_dir, out_dir), PLOT_SMOOTH, count
    )


def materialize_metadata_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = DEFAULT_TOP_K,
    out_dir: str | None = None,
) -> DataFrame:
    """Materialize each film's nearest neighbors by metadata term counts."""
    return get_or_compute_neighbors(
        Workspace(spark, data_dir, out_dir), METADATA_WORDS, count
    )


def stored_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    title: str = EXAMPLE_TITLE,
    recipe: str = COMBINED.name,
    out_dir: str | None = None,
) -> DataFrame:
    """Look up a title in a recipe's current neighbor table, building the table only if missing."""
    workspace = Workspace(spark, data_dir, out_dir)
    neighbors, films = get_serving_neighbors(workspace, RECIPES[recipe])
    films_by_key = listed_films(workspace, RECIPES[recipe], KEY)
    recommendations = with_details(
        list_of(title, films, neighbors).orderBy("rank"), (films_by_key, KEY)
    )
    return recommendations.select("rank", *LABEL_COLUMNS, "similarity")


def recommendation_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    image_base: str = IMAGE_BASE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a page of recommendations with posters per requested title, as a five-column grid."""
    workspace = Workspace(spark, data_dir, out_dir)
    neighbors, films = get_serving_neighbors(workspace, COMBINED)
    requested_titles = workspace.read("title_requests").select("title").distinct()
    queries = (
        deduplicate_by_title(films)
        .join(requested_titles, "title", "left_semi")
        .select(*LABEL_COLUMNS)
    )
    posters = current_posters(workspace.read("poster_payloads"), image_base)
    pages = (
        neighbors.join(queries.toDF(*QUERY_KEY, "query_title"), list(QUERY_KEY))
        .join(films.join(posters, "movie_id", "left"), list(KEY))
        .selectExpr(
            "query_title",
            "rank",
            f"(rank - 1) div {GRID_WIDTH} + 1 AS grid_row",
            f"(rank - 1) % {GRID_WIDTH} + 1 AS grid_slot",
            *LABEL_COLUMNS,
            "poster_url",
        )
    )
    return workspace.table("pages").replace(
        sort_globally(pages, ["query_title", "rank"])
    )


def explain_recommendations(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return the shared term that contributes most to each stored recommendation's score."""
    neighbors, source_workspace = get_current_neighbors(
        Workspace(spark, data_dir, out_dir), COMBINED
    )
    return explain_neighbors(
        neighbors.drop("similarity"), source_workspace.stored_counts(COMBINED)
    )
