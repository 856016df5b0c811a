"""Build the catalog by joining movies to credits and parsing their JSON columns into name arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType

from filmkin.functions import json_cells
from filmkin.functions.names import normalize_name, normalize_names
from filmkin.operators.joins import salted_join, prepare_lookup_join
from filmkin.operators.ranking import top_k_per_group

# The join on title is many-to-many, so both ids form a composite key.
KEY = ("id", "movie_id")
QUERY_KEY = ("query_id", "query_movie_id")
LABEL_COLUMNS = (*KEY, "title")
NAME_LIST_COLUMNS = ("genres", "keywords", "cast_names", "directors")
CATALOG_COLUMNS = (*LABEL_COLUMNS, "overview", *NAME_LIST_COLUMNS)

MOVIE_FIELDS = ("title", "overview", "genres", "keywords")
CREDIT_FIELDS = ("title", "cast_list", "crew")
DIRECTOR_JOB = "Director"
ROWS_PER_TASK = 250_000


def parse_movies(movies: DataFrame) -> DataFrame:
    """Drop incomplete movies, deduplicate by id, and parse genres and keywords into arrays."""
    complete = movies.select("id", *MOVIE_FIELDS).dropna().dropDuplicates(["id"])
    return complete.withColumns(
        {name: json_cells.names(name) for name in ("genres", "keywords")}
    )


def parse_credits(credits: DataFrame) -> DataFrame:
    """Drop incomplete credits, deduplicate by movie_id, and parse cast and directors into arrays."""
    complete = (
        credits.select("movie_id", *CREDIT_FIELDS).dropna().dropDuplicates(["movie_id"])
    )
    return complete.select(
        "movie_id",
        "title",
        json_cells.names("cast_list").alias("cast_names"),
        json_cells.extract_names_by_job("crew", DIRECTOR_JOB).alias("directors"),
    )


def build_catalog(
    movies: DataFrame, credits: DataFrame, by_id: bool = False
) -> DataFrame:
    """Join complete movies and credits on exact title, or on id if `by_id` is set.

    Both sides are cleaned and parsed before the join fans out their rows.
    """
    parsed_movies = parse_movies(movies)
    parsed_credits = parse_credits(credits)
    if by_id:
        return parsed_movies.join(
            parsed_credits.drop("title"), expr("id = movie_id")
        ).select(*CATALOG_COLUMNS)
    return pair_by_title(parsed_movies, parsed_credits, sized_by=(movies, credits))


def pair_by_title(
    films: DataFrame,
    people: DataFrame,
    pairs_per_task: int = ROWS_PER_TASK,
    sized_by: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Join parsed movies and credits on title, salting skewed titles to spread them across tasks."""
    return salted_join(films, people, "title", KEY, pairs_per_task, sized_by).select(
        *CATALOG_COLUMNS
    )


def format_name_lists(df: DataFrame, separator: str = "|") -> DataFrame:
    """Format the four name arrays as delimited strings for display and export."""
    return df.withColumns(
        {name: array_join(name, separator) for name in NAME_LIST_COLUMNS}
    )


def normalize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize the names in `columns`, each of which may hold an array or a single name."""
    is_array = {
        field.name: isinstance(field.dataType, ArrayType) for field in df.schema
    }
    return df.withColumns(
        {
            name: normalize_names(name) if is_array[name] else normalize_name(name)
            for name in columns
        }
    )


def filter_by_titles(df: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Return the rows whose title exactly matches one of `titles`."""
    return df.where(col("title").isin(*titles))


def deduplicate_by_title(df: DataFrame) -> DataFrame:
    """Keep the first row per title, ordered by id and then movie_id."""
    return top_k_per_group(df, ["title"], KEY, 1).drop("rank")


def resolve_titles(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the request count, match count and first matching key for each requested title."""
    request_counts = (
        requests.where("title IS NOT NULL")
        .groupBy("title")
        .agg(count_distinct("request_id").alias("n_requests"))
    )
    catalog_matches = catalog.groupBy("title").agg(
        count("*").alias("n_matches"), F.min(struct(*KEY)).alias("first")
    )
    return request_counts.join(catalog_matches, "title", "left").selectExpr(
        "title", "n_requests", "ifnull(n_matches, 0) AS n_matches", "first.*"
    )


def find_rejected_rows(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the full movie and credit rows excluded from the catalog, with `source` and `reason`."""
    tagged = _tag_source(movies, "movies", "id", MOVIE_FIELDS).unionByName(
        _tag_source(credits, "credits", "movie_id", CREDIT_FIELDS),
        allowMissingColumns=True,
    )
    other_source_titles = (
        tagged.where("title IS NOT NULL")
        .groupBy("source", "title")
        .agg(F.max("is_complete").alias("has_complete_partner"))
        .withColumn("source", expr("if(source = 'movies', 'credits', 'movies')"))
    )
    reason = expr("""CASE
        WHEN NOT is_complete THEN 'null_field'
        WHEN has_complete_partner IS NULL THEN 'no_title_match'
        WHEN NOT has_complete_partner THEN 'partner_incomplete' END""")
    return (
        tagged.join(other_source_titles, ["source", "title"], "left")
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .drop("is_complete", "has_complete_partner")
        .dropDuplicates(["source", "source_id"])
    )


def split_by_id_validity(df: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into those with a unique, non-null id and rejects with a `reason`."""
    distinct_rows = df.distinct()
    rows_with_id = distinct_rows.where(f"{id_column} IS NOT NULL")
    duplicate_ids = prepare_lookup_join(
        rows_with_id.groupBy(id_column).count().where("count > 1")
    )
    null_id_rows = distinct_rows.where(f"{id_column} IS NULL").withColumn(
        "reason", lit("null_id")
    )
    conflicting_rows = rows_with_id.join(
        duplicate_ids, id_column, "left_semi"
    ).withColumn("reason", lit("conflicting_id"))
    return rows_with_id.join(
        duplicate_ids, id_column, "left_anti"
    ), null_id_rows.unionByName(conflicting_rows)


def _tag_source(
    df: DataFrame, source: str, id_column: str, required_columns: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        f"'{source}' AS source",
        f"{id_column} AS source_id",
        f"* EXCEPT ({id_column})",
        f"{' AND '.join(f'{name} IS NOT NULL' for name in required_columns)} AS is_complete",
    )
