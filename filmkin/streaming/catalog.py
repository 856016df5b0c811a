"""Streaming jobs that incrementally update the catalog, its features and its posters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmkin.operators.catalog import (
    ROWS_PER_TASK,
    format_name_lists,
    pair_by_title,
    parse_credits,
    parse_movies,
)
from filmkin.operators.changes import latest_versions, living
from filmkin.operators.features import postings_of
from filmkin.operators.posters import IMAGE_BASE, current_posters
from filmkin.recipes import PLOT_HASHED
from filmkin.sources.buckets import BucketedTable
from filmkin.sources.scratch import materialize
from filmkin.streaming.runner import (
    BYTES_PER_BATCH,
    append_to_parquet,
    for_each_batch,
    read_stream,
)
from filmkin.workspace import Workspace


def stream_join_credits(
    spark: SparkSession,
    data_dir: str,
    *,
    pairs_per_task: int = ROWS_PER_TASK,
    batch_bytes: int = BYTES_PER_BATCH,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the catalog by joining the movies and credits streams on title, in any arrival order.

    A matching row may arrive at any time, so every parsed row is stored once in
    `streamed_arrivals`. Each micro-batch reads only the buckets for its own titles, and a small
    batch only the matching pages. The join is salted per batch, so skew is handled whenever a
    title becomes a hot key.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    movies = parse_movies(read_stream(workspace, "movies", batch_bytes))
    credits = parse_credits(read_stream(workspace, "credits", batch_bytes))
    combined_stream = movies.unionByName(credits, allowMissingColumns=True)
    state_table = BucketedTable(
        spark, f"{workspace.out_dir}/streamed_arrivals", combined_stream.schema, "title"
    )
    catalog = workspace.table("streamed_catalog")

    def join_on_title(movies_df: DataFrame, credits_df: DataFrame) -> DataFrame:
        return pair_by_title(
            movies_df.where("id IS NOT NULL").select(movies.columns),
            credits_df.where("movie_id IS NOT NULL").select(credits.columns),
            pairs_per_task,
        )

    def join_batch(batch_df: DataFrame, label: str) -> None:
        stored_df = (
            state_table.matching(batch_df)
            if state_table.exists()
            else batch_df.limit(0)
        )
        # Commit the joined rows first: a replay that finds the batch already stored must add none.
        catalog.append(
            join_on_title(batch_df, stored_df.union(batch_df)).union(
                join_on_title(stored_df, batch_df)
            ),
            label,
        )
        state_table.append(batch_df, label)

    for_each_batch(workspace, "streamed_arrivals", combined_stream, join_batch)
    return format_name_lists(catalog.read())


def stream_catalog_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the stream of movie changes to the `live_catalog` table.

    The state store holds the latest version of each changed movie. Whenever a movie receives a
    change, all its catalog rows are replaced with rows built from that version.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    credits = materialize(parse_credits(workspace.read("credits")))
    table = workspace.table("live_catalog")

    def build_catalog_rows(movies: DataFrame) -> DataFrame:
        return pair_by_title(parse_movies(movies), credits)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(
            build_catalog_rows(living(batch_df)), ["id"], label, removed=batch_df
        )

    if not table.exists():
        table.replace(build_catalog_rows(workspace.read("movies")))
    versions = latest_versions(read_stream(workspace, "movie_changes", batch_bytes))
    for_each_batch(workspace, "live_catalog", versions, upsert_batch)
    return format_name_lists(table.read())


def stream_poster_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    image_base: str = IMAGE_BASE,
    batch_bytes: int = BYTES_PER_BATCH,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert each fetched movie's poster URL into the `posters` table, or null if it has none."""
    workspace = Workspace(spark, data_dir, out_dir)
    table = workspace.table("posters")
    posters = current_posters(
        read_stream(workspace, "poster_payloads", batch_bytes), image_base
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(batch_df, ["movie_id"], label)

    for_each_batch(workspace, "posters", posters, upsert_batch)
    return table.read()


def stream_movie_features(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute hashed TF-IDF weights for each upsert's plot, using a model fitted once and saved."""
    workspace = Workspace(spark, data_dir, out_dir)
    model_table = workspace.table("change_features_model")
    if not model_table.exists():
        model_table.replace(PLOT_HASHED.weighting.fit(workspace.counts(PLOT_HASHED)))
    plots = (
        read_stream(workspace, "movie_changes", batch_bytes)
        .where("op = 'upsert' AND overview IS NOT NULL")
        .select("change_id", "id", "overview")
        .dropDuplicates(["change_id"])
    )
    term_counts = workspace.counts(PLOT_HASHED, ["change_id", "id"], plots)
    weights = PLOT_HASHED.weighting.weigh(
        postings_of(term_counts, "counts", "tf"), model_table.read()
    )
    features = weights.selectExpr("change_id", "id", "term AS bucket", "weight")
    return append_to_parquet(workspace, "change_features", features)
