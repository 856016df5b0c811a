"""Individual pipeline steps exposed as jobs, for inspecting a stage or feeding other tools."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filmkin.functions import json_cells, names
from filmkin.functions.text import whitespace_tokens, word_tokens
from filmkin.operators import catalog
from filmkin.operators.catalog import (
    DIRECTOR_JOB,
    KEY,
    LABEL_COLUMNS,
    MOVIE_FIELDS,
    NAME_LIST_COLUMNS,
    QUERY_KEY,
)
from filmkin.operators.features import postings_of
from filmkin.operators.joins import salted_join
from filmkin.operators.neighbors import DEFAULT_TOP_K, ExclusionMode
from filmkin.operators.profiling import profile_columns
from filmkin.operators.recommend import recommend
from filmkin.operators.reshaping import explode_with_index, union_with_label
from filmkin.plans.examples import EXAMPLE_TITLE
from filmkin.plans.neighbors import get_current_neighbors, neighbor_table
from filmkin.recipes import COMBINED, PLOT_HASHED, PLOT_SMOOTH, RECIPES
from filmkin.sources.csv_files import read_csv
from filmkin.sources.schemas import CREDITS_SCHEMA
from filmkin.workspace import Workspace

_JOINED_COLUMNS = (
    "movie_id",
    "title",
    "overview",
    "genres",
    "keywords",
    "cast_list",
    "crew",
)


def table_shape(
    spark: SparkSession, data_dir: str, *, table: str = "title_requests"
) -> DataFrame:
    """Return the size and column types of an input table or a `*.csv` file in `data_dir`."""
    return _profile_table(spark, data_dir, table).drop("n_null")


def null_counts(
    spark: SparkSession, data_dir: str, *, table: str = "movie_changes"
) -> DataFrame:
    """Count the nulls in each column of an input table or a `*.csv` file in `data_dir`."""
    return _profile_table(spark, data_dir, table).select("column_name", "n_null")


def join_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join movies to credits on title without any cleaning, keeping nulls and raw JSON.

    Duplicate input rows would fan out in the join, so each distinct row is returned once, with its
    count in `n_copies`.
    """
    workspace = Workspace(spark, data_dir)
    movies = (
        workspace.read("movies").groupBy(*MOVIE_FIELDS).agg(F.count("*").alias("m"))
    )
    credits = (
        workspace.read("credits")
        .groupBy(CREDITS_SCHEMA.names)
        .agg(F.count("*").alias("n"))
    )
    salt_columns = ("overview, genres, keywords", "movie_id, cast_list, crew")
    inputs = (workspace.read("movies"), workspace.read("credits"))
    joined_df = salted_join(
        movies, credits, "title", salt_columns, catalog.ROWS_PER_TASK, inputs
    )
    return joined_df.selectExpr(*_JOINED_COLUMNS, "m * n AS n_copies")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `join_credits` that contain no nulls."""
    return join_credits(spark, data_dir).dropna()


def json_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genre, keyword and cast JSON arrays into one row per name, with its position."""
    workspace = Workspace(spark, data_dir)

    def explode_names(table: str, key: str, column: str) -> DataFrame:
        df = workspace.read(table).dropDuplicates([key])
        parsed_df = df.select(
            col(key).alias("source_id"), json_cells.names(column).alias("name")
        )
        return explode_with_index(parsed_df, "name")

    names_by_column = {
        "genres": explode_names("movies", "id", "genres"),
        "keywords": explode_names("movies", "id", "keywords"),
        "cast_list": explode_names("credits", "movie_id", "cast_list"),
    }
    return union_with_label("column_name", names_by_column)


def json_names_where(
    spark: SparkSession, data_dir: str, *, job: str = DIRECTOR_JOB
) -> DataFrame:
    """Return each credited film's crew members whose job exactly matches `job`."""
    return explode_with_index(_crew_names_by_job(spark, data_dir, job), "name")


def json_first_where(
    spark: SparkSession, data_dir: str, *, job: str = DIRECTOR_JOB
) -> DataFrame:
    """Return each credited film's first crew member with the given `job`, or null if none."""
    return _crew_names_by_job(spark, data_dir, job).withColumn(
        "name", names.first_name_or_null("name")
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the catalog's four name list columns into the terms the recommenders compare."""
    name_lists = Workspace(spark, data_dir).catalog.select(*KEY, *NAME_LIST_COLUMNS)
    return catalog.format_name_lists(
        catalog.normalize_columns(name_lists, NAME_LIST_COLUMNS)
    )


def array_head(
    spark: SparkSession, data_dir: str, *, count: int = names.DEFAULT_NAME_LIMIT
) -> DataFrame:
    """Return the names used as tags: the first `count` genres, keywords and cast, all directors."""
    name_lists = Workspace(spark, data_dir).catalog.select(*KEY, *NAME_LIST_COLUMNS)
    truncated = {
        name: names.take_names(name, count)
        for name in NAME_LIST_COLUMNS
        if name != "directors"
    }
    return catalog.format_name_lists(name_lists.withColumns(truncated))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plot's whitespace-delimited tokens, including stop words."""
    plots = Workspace(spark, data_dir).catalog
    return explode_with_index(
        plots.select(*KEY, whitespace_tokens("overview").alias("token")), "token"
    )


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plot's word tokens, including stop words."""
    plots = Workspace(spark, data_dir).catalog
    return explode_with_index(
        plots.select(*KEY, word_tokens("overview").alias("token")), "token"
    )


def remove_stop_words(
    spark: SparkSession, data_dir: str, *, recipe: str = PLOT_SMOOTH.name
) -> DataFrame:
    """Return a recipe's tokens after stop word removal, with their positions."""
    tokenized_df = Workspace(spark, data_dir).tokens(RECIPES[recipe])
    return explode_with_index(tokenized_df.selectExpr(*KEY, "tokens AS token"), "token")


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plot's term frequency per hash bucket, which requires no fitted model."""
    term_counts = Workspace(spark, data_dir).counts(PLOT_HASHED)
    return postings_of(term_counts, "counts", "tf").withColumnRenamed("term", "bucket")


def idf_weights(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the IDF weight of every hash bucket, and return the non-empty buckets."""
    model = Workspace(spark, data_dir, out_dir).model(PLOT_HASHED)
    return model.where("df > 0").selectExpr("term AS bucket", "df", "idf")


def top_k(
    spark: SparkSession,
    data_dir: str,
    *,
    title: str = EXAMPLE_TITLE,
    recipe: str = PLOT_SMOOTH.name,
    exclude: ExclusionMode = ExclusionMode.ITSELF,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return a title's top-k recommendations using the given recipe and query exclusion mode."""
    custom_recipe = replace(RECIPES[recipe], exclude=ExclusionMode(exclude))
    recommendations = recommend(
        Workspace(spark, data_dir).vectors(custom_recipe), [title], custom_recipe, count
    )
    return recommendations.select("rank", *LABEL_COLUMNS, "similarity")


def rank_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    title: str = EXAMPLE_TITLE,
    recipe: str = COMBINED.name,
    first: int = DEFAULT_TOP_K + 1,
    last: int = 2 * DEFAULT_TOP_K,
) -> DataFrame:
    """Return a title's recommendations ranked `first` through `last`, by default page two."""
    exclude = RECIPES[recipe].exclude
    recommendations = top_k(
        spark, data_dir, title=title, recipe=recipe, exclude=exclude, count=last
    )
    return recommendations.where(col("rank") >= first)


def hydrate_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    recipe: str = COMBINED.name,
    out_dir: str | None = None,
) -> DataFrame:
    """Enrich a recipe's stored neighbors with titles, genres and directors for display."""
    workspace = Workspace(spark, data_dir, out_dir)
    if not neighbor_table(workspace, RECIPES[recipe]).exists():
        workspace.store_catalog()
    neighbors, source_workspace = get_current_neighbors(workspace, RECIPES[recipe])
    enriched_df = neighbors.join(
        catalog.format_name_lists(source_workspace.catalog), list(KEY)
    )
    return enriched_df.select(
        *QUERY_KEY, "rank", *LABEL_COLUMNS, "genres", "directors", "similarity"
    )


def _profile_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if table.endswith(".csv"):
        return profile_columns(read_csv(spark, f"{data_dir}/{table}"))
    return profile_columns(Workspace(spark, data_dir).read(table))


def _crew_names_by_job(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    credits = Workspace(spark, data_dir).read("credits").dropDuplicates(["movie_id"])
    return credits.select(
        "movie_id", json_cells.extract_names_by_job("crew", job).alias("name")
    )
