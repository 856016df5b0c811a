"""Jobs that train a model and apply it to every film or film pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from filmkin.functions import json_cells
from filmkin.functions.names import first_name_or_null, distinct_normalized_names
from filmkin.functions.text import word_tokens
from filmkin.learning.clusters import assign_clusters, with_cluster_metrics
from filmkin.learning.latent import ENERGY_TOLERANCE, factorize
from filmkin.learning.naive_bayes import fit_naive_bayes, predict_labels
from filmkin.learning.relevance import with_probability
from filmkin.learning.topics import fit_topic_mixtures
from filmkin.learning.word_vectors import embed_texts
from filmkin.operators.catalog import KEY
from filmkin.operators.features import postings_of
from filmkin.operators.neighbors import (
    DEFAULT_TOP_K,
    find_dense_neighbors,
    with_catalog_keys,
)
from filmkin.operators.ranking import assign_row_ids, sort_globally
from filmkin.plans.similarity import scored_pairs
from filmkin.recipes import PLOT_SMOOTH, RECIPES
from filmkin.sources.scratch import materialize
from filmkin.workspace import Workspace

TEST_SPLIT_MODULUS = 5


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's primary genre from its plot, to impute missing genres.

    The `subset` column marks each film as train, test or unlabeled (no genre).
    """
    movies = Workspace(spark, data_dir).read("movies").where("overview IS NOT NULL")
    films = materialize(
        movies.dropDuplicates(["id"])
        .withColumn(
            "genre",
            first_name_or_null(distinct_normalized_names(json_cells.names("genres"))),
        )
        .select(
            "id",
            _assign_split("id", "genre IS NOT NULL"),
            "genre",
            word_tokens("overview"),
        )
        .toDF("id", "subset", "genre", "tokens")
    )
    model = fit_naive_bayes(
        films.where("subset = 'train'").selectExpr("tokens", "genre AS label")
    )
    return predict_labels(films, model).withColumnRenamed(
        "prediction", "predicted_genre"
    )


def pair_relevance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled pairs to combine the five recipe scores into a similarity probability."""
    pairs = materialize(
        scored_pairs(Workspace(spark, data_dir)).withColumn(
            "subset", _assign_split("pair_id", "is_similar IN (0, 1)")
        )
    ).dropna(subset=list(RECIPES))
    predictions = with_probability(
        pairs, list(RECIPES), "is_similar", expr("subset = 'train'")
    )
    return predictions.select("pair_id", "subset", "probability")


def plot_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 20
) -> DataFrame:
    """Cluster films with non-empty plot vectors, for browsing and for narrowing searches."""
    vectors = _build_plot_vectors(Workspace(spark, data_dir))
    return with_cluster_metrics(assign_clusters(vectors, clusters), clusters)


def latent_plot_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: int = 32,
    tolerance: float = ENERGY_TOLERANCE,
) -> DataFrame:
    """Reduce plot vectors to dense latent factors, so related plots match without shared terms."""
    postings = postings_of(_build_plot_vectors(Workspace(spark, data_dir)))
    return (
        factorize(postings, KEY, factors, tolerance)
        .rows.selectExpr(*KEY, "posexplode_outer(values)")
        .selectExpr(*KEY, "pos + 1L AS factor", "col AS coordinate")
    )


def plot_topics(
    spark: SparkSession, data_dir: str, *, topics: int = 20, tolerance: float = 0.002
) -> DataFrame:
    """Fit a topic model on the plots and return each film's topic mixture with top topic terms.

    Films whose plots have no tokens get no topic mixture.
    """
    workspace = Workspace(spark, data_dir)
    clusters = assign_clusters(_build_plot_vectors(workspace), topics).select(
        *KEY, "cluster_id"
    )
    term_counts = (
        workspace.stored_counts(PLOT_SMOOTH).drop("title").join(clusters, list(KEY))
    )
    return fit_topic_mixtures(
        postings_of(materialize(term_counts), "counts", "tf"), KEY, topics, tolerance
    )


def recommend_word_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = DEFAULT_TOP_K,
    dimensions: int = 32,
) -> DataFrame:
    """Train word embeddings on the plots and find each film's neighbors by mean embedding."""
    term_counts = Workspace(spark, data_dir).counts(PLOT_SMOOTH)
    films = assign_row_ids(sort_globally(term_counts, KEY)).rows
    embeddings = embed_texts(films.select("row_id", "counts"), dimensions)
    return with_catalog_keys(find_dense_neighbors(embeddings, count), films)


def _assign_split(key: str, is_labeled_expr: str) -> Column:
    split_expr = f"if({key} % {TEST_SPLIT_MODULUS} = 0, 'test', 'train')"
    return expr(f"if({is_labeled_expr}, {split_expr}, 'unlabeled')")


def _build_plot_vectors(workspace: Workspace) -> DataFrame:
    vectors = workspace.vectors(PLOT_SMOOTH).select(*KEY, "vector")
    return materialize(vectors).where("size(vector) > 0")
