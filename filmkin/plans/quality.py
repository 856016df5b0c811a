"""Data profiling and data quality jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr

from filmkin.operators import estimates, profiling
from filmkin.operators.catalog import NAME_LIST_COLUMNS, normalize_columns
from filmkin.operators.features import HashedTfIdf, term_totals
from filmkin.operators.reshaping import union_with_label
from filmkin.recipes import COMBINED, PLOT_HASHED, RECIPES, Recipe
from filmkin.workspace import Workspace


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile size, types and null counts for the inputs, their join, and its null-free rows."""
    movies, credits = _inputs(spark, data_dir)
    stages = {
        "movies": profiling.profile_columns(movies),
        "credits": profiling.profile_columns(credits),
        "joined": profiling.profile_join(movies, credits, complete_only=False),
        "complete": profiling.profile_join(movies, credits, complete_only=True),
    }
    return union_with_label("stage", stages)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each input and in the null-free rows of their join."""
    movies, credits = _inputs(spark, data_dir)
    stages = {
        "movies": profiling.count_duplicates(movies),
        "credits": profiling.count_duplicates(credits),
        "complete": profiling.count_join_duplicates(movies, credits),
    }
    return union_with_label("stage", stages)


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles for which the title join matches one film's plot with another film's cast."""
    return profiling.find_title_collisions(*_inputs(spark, data_dir))


def json_validation(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find JSON cells that are not arrays or lack a name or job; if `strict`, raise on any."""
    movies, credits = _inputs(spark, data_dir)
    if strict:
        profiling.require_valid_json(movies, credits)
    return profiling.find_invalid_json_cells(movies, credits)


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct person names that normalize to the same term."""
    return profiling.find_name_collisions(Workspace(spark, data_dir).catalog)


def hash_collisions(
    spark: SparkSession, data_dir: str, *, buckets: int = HashedTfIdf.buckets
) -> DataFrame:
    """Report hash buckets where distinct plot tokens collide, to help tune the bucket count."""
    token_counts = (
        Workspace(spark, data_dir)
        .tokens(PLOT_HASHED)
        .selectExpr("explode_outer(tokens) AS token")
        .dropna()
        .groupBy("token")
        .count()
    )
    hashed_df = HashedTfIdf(buckets).count(
        token_counts.withColumn("tokens", array("token"))
    )
    return (
        hashed_df.groupBy(expr("map_keys(counts)[0] AS bucket"))
        .agg(
            expr("count(*) AS n_tokens"),
            expr("sum(count) AS n_occurrences"),
            expr("min(struct(-count, token)).token AS top_token"),
            expr("max(count) / sum(count) AS top_share"),
        )
        .where("n_tokens > 1")
    )


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, terms and nonzero entries of each recipe's document-term matrix."""
    workspace = Workspace(spark, data_dir)

    def compute_shape(recipe: Recipe) -> DataFrame:
        term_counts = workspace.counts(recipe)
        fit = recipe.weighting.fit if recipe.weighting.needs_model else term_totals
        return fit(term_counts).selectExpr(
            "count_if(df > 0) AS n_terms", "ifnull(sum(df), 0) AS n_entries"
        )

    shapes = union_with_label(
        "recipe", workspace.for_each(RECIPES.values(), compute_shape)
    )
    n_rows = workspace.catalog.agg(count("*")).scalar()
    return shapes.select("recipe", n_rows.alias("n_rows"), "n_terms", "n_entries")


def vocabulary_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms per field, to size buckets and vocabulary caps before fitting."""
    df = normalize_columns(
        Workspace(spark, data_dir).tokens(PLOT_HASHED), NAME_LIST_COLUMNS
    )
    return estimates.estimate_distinct_terms(
        df.selectExpr("tokens AS overview", *NAME_LIST_COLUMNS)
    )


def frequent_terms_estimate(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find high-frequency terms, which dominate all-pairs cost and are stop word candidates."""
    return estimates.estimate_frequent_terms(
        Workspace(spark, data_dir).counts(COMBINED), share
    )


def similarity_quantiles_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate percentiles of the combined score over all pairs, to help choose thresholds."""
    index = Workspace(spark, data_dir).index(COMBINED)
    return estimates.estimate_cosine_percentiles(index, percentiles, rank_error)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace(spark, data_dir)
    return workspace.read("movies"), workspace.read("credits")
