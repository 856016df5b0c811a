"""Jobs that return or store the texts, tokens, models and vectors used by the recommenders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, sqrt

from filmkin.functions import names
from filmkin.functions.text import split_on_whitespace
from filmkin.operators.catalog import KEY, LABEL_COLUMNS
from filmkin.operators.features import CappedCounts, HashedTfIdf, postings_of
from filmkin.operators.ranking import ranking_order, top_k_per_group
from filmkin.operators.reshaping import explode_with_index
from filmkin.recipes import (
    COMBINED,
    METADATA_CAPPED,
    METADATA_WORDS,
    PLOT_HASHED,
    PLOT_SMOOTH,
    Recipe,
)
from filmkin.workspace import Workspace


def metadata_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two tag strings from the top keywords, cast, directors and genres."""
    return Workspace(spark, data_dir).catalog.select(
        *KEY,
        names.tags_joined().alias("tags_joined"),
        names.tags_flat().alias("tags_flat"),
    )


def combined_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate plot and metadata into the input text for the combined recommender."""
    return Workspace(spark, data_dir).catalog.select(
        *KEY,
        names.first_name_or_null("directors").alias("director"),
        names.soup().alias("soup"),
    )


def plot_tokens(
    spark: SparkSession, data_dir: str, *, drop_empty: bool = False
) -> DataFrame:
    """Return one row per plot token, as tokenized for the hashed plot recommender."""
    tokenized = Workspace(spark, data_dir).tokens(
        replace(PLOT_HASHED, drop_empty_tokens=drop_empty)
    )
    return explode_with_index(tokenized.selectExpr(*KEY, "tokens AS token"), "token")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each plot on whitespace into one row per word, without normalization."""
    plots = Workspace(spark, data_dir).catalog
    return explode_with_index(
        plots.select(*KEY, split_on_whitespace("overview").alias("word")), "word"
    )


def plot_features_hashed(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = HashedTfIdf.buckets,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit hashed TF-IDF on the plots and store both the model and the weights."""
    workspace = Workspace(spark, data_dir, out_dir)
    recipe = replace(PLOT_HASHED, weighting=HashedTfIdf(buckets))
    weights = _fit_and_transform(workspace, recipe).selectExpr(
        *KEY, "term AS bucket", "tf", "weight"
    )
    return _store(workspace, recipe, weights)


def metadata_vocabulary(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = CappedCounts.size,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and store a vocabulary of the `size` most frequent metadata terms."""
    recipe = replace(METADATA_CAPPED, weighting=CappedCounts(size))
    return Workspace(spark, data_dir, out_dir).model(recipe)


def metadata_features_capped(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = CappedCounts.size,
    out_dir: str | None = None,
) -> DataFrame:
    """Count each film's in-vocabulary metadata terms and store the vocabulary and the counts."""
    workspace = Workspace(spark, data_dir, out_dir)
    recipe = replace(METADATA_CAPPED, weighting=CappedCounts(size))
    counts = _fit_and_transform(workspace, recipe).select(*KEY, "term_id", "term", "tf")
    return _store(workspace, recipe, counts)


def tfidf_smooth(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit smoothed TF-IDF on the plot words and store the model and the L2-normalized weights."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _store(
        workspace,
        PLOT_SMOOTH,
        _l2_normalize_weights(_fit_and_transform(workspace, PLOT_SMOOTH)),
    )


def metadata_word_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the word counts of each film's metadata tags."""
    return _store_counts(Workspace(spark, data_dir, out_dir), METADATA_WORDS)


def combined_word_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the word counts of each film's combined plot and metadata text."""
    return _store_counts(Workspace(spark, data_dir, out_dir), COMBINED)


def top_plot_terms(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the `count` terms with the highest TF-IDF weight in each plot."""
    weights = postings_of(Workspace(spark, data_dir).vectors(PLOT_SMOOTH))
    top_terms = top_k_per_group(
        weights, LABEL_COLUMNS, ranking_order("weight", "term"), count
    )
    return top_terms.select(*KEY, "rank", "term", "weight")


def _fit_and_transform(workspace: Workspace, recipe: Recipe) -> DataFrame:
    postings = postings_of(workspace.stored_counts(recipe), "counts", "tf")
    return recipe.weighting.weigh(postings, workspace.fitted_model(recipe)).dropna(
        subset="weight"
    )


def _l2_normalize_weights(postings: DataFrame) -> DataFrame:
    norm = sqrt(expr("sum(weight * weight)").over(Window.partitionBy(*KEY)))
    return postings.select(*KEY, "term", "tf", (col("weight") / norm).alias("weight"))


def _store_counts(workspace: Workspace, recipe: Recipe) -> DataFrame:
    return _store(
        workspace, recipe, postings_of(workspace.counts(recipe), "counts", "tf")
    )


def _store(workspace: Workspace, recipe: Recipe, features: DataFrame) -> DataFrame:
    return workspace.table(f"{recipe.name}_features").replace(features)
