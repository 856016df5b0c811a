"""K-means clustering of sparse vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from filmkin.learning.latent import factorize_blocks
from filmkin.learning.row_blocks import RowBlocks
from filmkin.operators.features import postings_of
from filmkin.operators.joins import prepare_lookup_join
from filmkin.sources.scratch import materialize_and_clean_shuffle

_NUM_FACTORS = 24
_ENERGY_TOLERANCE = 0.15
_KMEANS_ITERATIONS = 12


def assign_clusters(vectors: DataFrame, num_clusters: int) -> DataFrame:
    """Add a `cluster_id` in [0, num_clusters). All columns except `vector` form the row key.

    Most pairs of short texts share no terms, which gives k-means no signal, so it runs on their
    normalized latent factors instead. The input should be materialized.
    """
    if vectors.isEmpty():
        return vectors.withColumn("cluster_id", lit(0).cast("long"))
    row_key = [name for name in vectors.columns if name != "vector"]
    row_factors = factorize_blocks(
        RowBlocks.of_vectors(vectors), _NUM_FACTORS, _ENERGY_TOLERANCE
    ).rows
    # Round away summation-order noise so that equal vectors get equal coordinates.
    rounded = row_factors.selectExpr(
        *row_key, "transform(values, x -> round(x, 9)) AS coordinates"
    )
    embedded = materialize_and_clean_shuffle(vectors.join(rounded, row_key))
    features_df = Normalizer(inputCol="coordinates", outputCol="features").transform(
        embedded.withColumn("coordinates", array_to_vector("coordinates"))
    )
    model = KMeans(
        k=num_clusters, maxIter=_KMEANS_ITERATIONS, solver="row", seed=0
    ).fit(features_df)
    return model.transform(features_df).selectExpr(
        *vectors.columns, "bigint(prediction) AS cluster_id"
    )


def with_cluster_metrics(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Replace `vector` with `cluster_size` and its cosine similarity to the cluster centroid."""
    key_cols = [name for name in assignments.columns if name != "vector"]
    postings = postings_of(assignments)
    centers = postings.groupBy("cluster_id", "term").agg(
        F.sum("weight").alias("center")
    )
    norms = centers.groupBy("cluster_id").agg(
        expr("sqrt(sum(center * center)) AS norm")
    )
    sizes = assignments.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return (
        postings.join(prepare_lookup_join(centers), ["cluster_id", "term"])
        .groupBy(key_cols)
        .agg(expr("sum(weight * center) AS product"))
        .join(
            prepare_lookup_join(norms.join(sizes, "cluster_id"), num_clusters),
            "cluster_id",
        )
        .selectExpr(*key_cols, "cluster_size", "product / norm AS center_similarity")
    )
