"""Jobs that build and query the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmkin.operators.catalog import (
    CATALOG_COLUMNS,
    KEY,
    LABEL_COLUMNS,
    build_catalog,
    format_name_lists,
    find_rejected_rows,
    resolve_titles,
)
from filmkin.operators.posters import IMAGE_BASE, current_posters
from filmkin.operators.profiling import require_valid_json
from filmkin.operators.ranking import assign_row_ids, sort_globally, top_k_rows
from filmkin.operators.spelling import MAX_DISTANCE, find_closest_titles
from filmkin.workspace import Workspace


def catalog_build(
    spark: SparkSession,
    data_dir: str,
    *,
    by_id: bool = False,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Join movies to credits on title, drop incomplete rows and write the `catalog` table.

    The table stores the four name lists as arrays; the result shows them joined by '|'. With
    `by_id` the join key is the film ID, and with `strict` invalid JSON in any cell fails the run.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    movies = workspace.read("movies")
    credits = workspace.read("credits")
    if strict:
        require_valid_json(movies, credits)
    return format_name_lists(
        workspace.table("catalog").replace(build_catalog(movies, credits, by_id))
    )


def catalog_rejects(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine movies and credits excluded from the catalog, with the full record and reason."""
    workspace = Workspace(spark, data_dir, out_dir)
    rejected = find_rejected_rows(workspace.read("movies"), workspace.read("credits"))
    stored = workspace.table("catalog_rejects").replace(rejected)
    return stored.select("source", "source_id", "title", "reason")


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each catalog row a zero-based index, for title pickers and matrix positions."""
    titles = Workspace(spark, data_dir).catalog.select(*LABEL_COLUMNS)
    return assign_row_ids(sort_globally(titles, KEY)).rows.withColumnRenamed(
        "row_id", "row_index"
    )


def preview_rows(
    spark: SparkSession, data_dir: str, *, count: int = 2, start: int = 0
) -> DataFrame:
    """Return `count` full catalog rows starting at offset `start`."""
    rows = top_k_rows(Workspace(spark, data_dir).catalog, KEY, count, skip=start)
    return format_name_lists(rows).selectExpr(
        f"rank - 1 + {start} AS row_index", *CATALOG_COLUMNS
    )


def lookup_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested title against the catalog, flagging unknown and ambiguous titles."""
    workspace = Workspace(spark, data_dir)
    return resolve_titles(workspace.read("title_requests"), workspace.catalog)


def suggest_titles(
    spark: SparkSession, data_dir: str, *, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Suggest the closest catalog title for each requested title with no exact match."""
    workspace = Workspace(spark, data_dir)
    return find_closest_titles(
        workspace.read("title_requests"), workspace.catalog, max_distance
    )


def image_urls(
    spark: SparkSession, data_dir: str, *, image_base: str = IMAGE_BASE
) -> DataFrame:
    """Return the poster URL for each film in `credits`, or null if none has been fetched."""
    workspace = Workspace(spark, data_dir)
    films = workspace.read("credits").select("movie_id").distinct()
    posters = current_posters(workspace.read("poster_payloads"), image_base)
    return films.join(posters, "movie_id", "left").select("movie_id", "poster_url")
