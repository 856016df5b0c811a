"""Data quality reports for the input tables and their join on title."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    expr,
    sort_array,
    struct,
    transform,
)

from filmkin.functions.json_cells import json_array_error
from filmkin.functions.names import normalize_name
from filmkin.functions.sql_text import identifier, string_literal
from filmkin.operators.catalog import CREDIT_FIELDS, MOVIE_FIELDS

# The JSON columns of each input, mapped to the fields required in every array element.
_MOVIE_JSON_FIELDS = {"genres": ["name"], "keywords": ["name"]}
_CREDIT_JSON_FIELDS = {"cast_list": ["name"], "crew": ["name", "job"]}


class InvalidJsonError(ValueError):
    """Raised when a JSON cell is malformed or incomplete, so extraction would drop names."""


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and null count (including NaN), with the table's dimensions."""
    null_exprs = {
        name: f"count_if({_is_missing_sql(name, dtype)})" for name, dtype in df.dtypes
    }
    return _build_profile_report(df, dict(df.dtypes), "count(*)", null_exprs)


def profile_join(
    movies: DataFrame, credits: DataFrame, complete_only: bool
) -> DataFrame:
    """Profile the title join's columns from per-title counts, without joining the full rows."""
    movie_rows, credit_rows = _prepare_join_inputs(movies, credits, complete_only)
    null_exprs = {"title": "0L"}

    def count_by_title(
        df: DataFrame, count_col: str, other_count_col: str
    ) -> DataFrame:
        columns = [name for name in df.columns if name != "title"]
        null_exprs.update(
            {name: f"sum({name} * {other_count_col})" for name in columns}
        )
        return df.groupBy("title").agg(
            count("*").alias(count_col),
            *(expr(f"count_if({c} IS NULL) AS {c}") for c in columns),
        )

    counts = count_by_title(movie_rows, "m", "n").join(
        count_by_title(credit_rows, "n", "m"), "title"
    )
    return _build_profile_report(
        counts, dict(movie_rows.dtypes + credit_rows.dtypes), "sum(m * n)", null_exprs
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return (n_rows, n_duplicates), where a duplicate repeats another row in every column."""
    row_counts = df.groupBy(*map(identifier, df.columns)).agg(count("*").alias("_n"))
    return _build_duplicate_report(row_counts, "sum(_n)", "count(*)")


def count_join_duplicates(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Count duplicates in the title join of complete rows.

    Distinct input rows produce distinct joined rows, so per-title counts are sufficient.
    """

    def count_by_title(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.groupBy(df.columns)
            .count()
            .groupBy("title")
            .agg(
                F.sum("count").alias(count_col),
                count("*").alias(f"distinct_{count_col}"),
            )
        )

    movie_rows, credit_rows = _prepare_join_inputs(movies, credits, complete_only=True)
    counts = count_by_title(movie_rows, "m").join(
        count_by_title(credit_rows, "n"), "title"
    )
    return _build_duplicate_report(counts, "sum(m * n)", "sum(distinct_m * distinct_n)")


def find_title_collisions(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the titles for which the join matches a movie to the credits of a different ID."""
    title_ids = movies.selectExpr(
        "title", "id", "1 AS is_movie", "0 AS is_credit"
    ).union(credits.selectExpr("title", "movie_id", "0", "1"))
    return (
        title_ids.where("title IS NOT NULL")
        .groupBy("title", "id")
        .agg(F.max("is_movie").alias("m"), F.max("is_credit").alias("c"))
        .groupBy("title")
        .agg(
            expr("sum(m) AS n_movies"),
            expr("sum(c) AS n_credits"),
            expr("sum(m) * sum(c) AS n_pairs"),
            expr("sum(m) * sum(c) - sum(m * c) AS n_mixed"),
        )
        .where("n_mixed > 0")
    )


def find_invalid_json_cells(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Return (column_name, source_id, problem) for each malformed or incomplete JSON array."""

    def validate(
        df: DataFrame, id_col: str, json_fields: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        errors = [
            json_array_error(name, fields).alias(name)
            for name, fields in json_fields.items()
        ]
        stack_args = ", ".join(f"'{name}', {name}" for name in json_fields)
        return df.select(col(id_col).alias("source_id"), *errors).selectExpr(
            f"stack({len(json_fields)}, {stack_args}) AS (column_name, problem)",
            "source_id",
        )

    cells = validate(movies, "id", _MOVIE_JSON_FIELDS).union(
        validate(credits, "movie_id", _CREDIT_JSON_FIELDS)
    )
    return (
        cells.select("column_name", "source_id", "problem")
        .dropna(subset="problem")
        .distinct()
    )


def require_valid_json(movies: DataFrame, credits: DataFrame) -> None:
    """Raise `InvalidJsonError` for the first invalid JSON cell, if there is one."""
    error = (
        find_invalid_json_cells(movies, credits)
        .orderBy("column_name", "source_id")
        .first()
    )
    if error:
        raise InvalidJsonError(
            f"{error.column_name} of id {error.source_id}: {error.problem}"
        )


def find_name_collisions(catalog: DataFrame) -> DataFrame:
    """Return the terms to which several distinct cast or director names normalize."""
    people = catalog.select(
        array_distinct(concat("cast_names", "directors")).alias("names")
    )
    term_name_pairs = transform(
        "names",
        lambda name: struct(normalize_name(name).alias("term"), name.alias("name")),
    )
    # Flag the first spelling of each term so that a row is counted only once per term.
    flagged_sql = "transform(s, (e, i) -> struct(e.term, e.name, NOT get(s, i - 1).term <=> e.term))"
    return (
        people.select(sort_array(term_name_pairs).alias("s"))
        .selectExpr(f"inline({flagged_sql}) AS (term, name, is_first)")
        .where("term != ''")
        .groupBy("term", "name")
        .agg(count("*").alias("n_holding"), count_if("is_first").alias("n_first"))
        .groupBy("term")
        .agg(
            count("*").alias("n_names"),
            F.sum("n_first").alias("n_rows"),
            expr("min(struct(-n_holding, name)).name AS top_name"),
        )
        .where("n_names > 1")
    )


def _is_missing_sql(name: str, dtype: str) -> str:
    column = identifier(name)
    return f"{column} IS NULL" + (
        f" OR isnan({column})" if dtype in ("double", "float") else ""
    )


def _prepare_join_inputs(
    movies: DataFrame, credits: DataFrame, complete_only: bool
) -> tuple[DataFrame, DataFrame]:
    required_cols = None if complete_only else ["title"]
    return (
        movies.select(*MOVIE_FIELDS).dropna(subset=required_cols),
        credits.select("movie_id", *CREDIT_FIELDS).dropna(subset=required_cols),
    )


def _build_profile_report(
    df: DataFrame,
    dtypes: Mapping[str, str],
    n_rows_sql: str,
    null_exprs: Mapping[str, str],
) -> DataFrame:
    column_structs = ", ".join(
        f"struct({string_literal(name)} AS name, {string_literal(dtype)} AS kind,"
        f" ifnull({null_exprs[name]}, 0) AS n_null)"
        for name, dtype in dtypes.items()
    )
    return (
        df.selectExpr(
            f"ifnull({n_rows_sql}, 0) AS n_rows", f"array({column_structs}) AS columns"
        )
        .selectExpr("n_rows", "inline(columns) AS (column_name, data_type, n_null)")
        .selectExpr(
            "column_name",
            "data_type",
            "n_rows",
            f"{len(dtypes)}L AS n_columns",
            "n_null",
        )
    )


def _build_duplicate_report(
    df: DataFrame, n_rows_sql: str, n_distinct_sql: str
) -> DataFrame:
    return df.selectExpr(
        f"ifnull({n_rows_sql}, 0) AS n_rows",
        f"ifnull({n_rows_sql} - {n_distinct_sql}, 0) AS n_duplicates",
    )
