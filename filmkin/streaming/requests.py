"""Structured Streaming jobs over title requests.

Duplicate and late requests can arrive with unbounded delay, so no watermark is set: every request
id seen so far stays in the state store, hash-partitioned by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_if, struct

from filmkin.functions.instants import MINUTE_MICROS, micros_between, utc_hour_start
from filmkin.functions.names import distinct_normalized_names
from filmkin.operators.catalog import (
    KEY,
    LABEL_COLUMNS,
    QUERY_KEY,
    deduplicate_by_title,
)
from filmkin.plans.neighbors import get_serving_neighbors
from filmkin.recipes import COMBINED
from filmkin.sources.scratch import materialize
from filmkin.streaming.runner import BYTES_PER_BATCH, for_each_batch, read_stream
from filmkin.workspace import Workspace


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
    out_dir: str | None = None,
) -> DataFrame:
    """Append precomputed recommendations to the `answers` table, once per request.

    Requests with a null or unknown title are written to `unknown_requests`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    entries = collect_list(struct("rank", *KEY, "similarity")).alias("entries")
    neighbors, films = get_serving_neighbors(workspace, COMBINED)
    neighbor_lists = neighbors.groupBy(*QUERY_KEY).agg(entries)
    titles = deduplicate_by_title(films.select(*LABEL_COLUMNS)).toDF(
        *QUERY_KEY, "title"
    )
    title_lookup = materialize(
        titles.join(neighbor_lists, list(QUERY_KEY), "left").select("title", "entries")
    )
    answers_table = workspace.table("answers")
    unknown_table = workspace.table("unknown_requests")

    def write_batch(requests: DataFrame, batch_label: str) -> None:
        recommendations = requests.join(title_lookup, "title").selectExpr(
            "request_id", "inline(entries)"
        )
        answers_table.append(recommendations, batch_label)
        unknown_table.append(
            requests.join(title_lookup, "title", "left_anti"), batch_label
        )

    for_each_batch(
        workspace, "answers", _read_request_stream(workspace, batch_bytes), write_batch
    )
    return answers_table.read()


def stream_title_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    late_minutes: int = 10,
    batch_bytes: int = BYTES_PER_BATCH,
    out_dir: str | None = None,
) -> DataFrame:
    """Count requests per title and UTC hour, flagging whether each title is in the catalog."""
    workspace = Workspace(spark, data_dir, out_dir)
    catalog_titles = materialize(
        workspace.catalog.selectExpr("title", "true AS in_catalog").distinct()
    )
    table = workspace.table("title_demand")
    is_late = (
        micros_between("requested_at", "received_at") > late_minutes * MINUTE_MICROS
    )
    counts = (
        _read_request_stream(workspace, batch_bytes, needs=["title"])
        .groupBy(utc_hour_start("requested_at").alias("hour_start"), "title")
        .agg(count("*").alias("n_requests"), count_if(is_late).alias("n_late"))
    )

    def upsert_batch(updates: DataFrame, batch_label: str) -> None:
        flagged = updates.join(catalog_titles, "title", "left").fillna(
            False, "in_catalog"
        )
        table.upsert(
            flagged.select(*updates.columns, "in_catalog"),
            ["hour_start", "title"],
            batch_label,
        )

    for_each_batch(workspace, "title_demand", counts, upsert_batch)
    return table.read()


def stream_viewer_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the request count and latest request time per viewer and genre."""
    workspace = Workspace(spark, data_dir, out_dir)
    films = workspace.catalog.select(
        *LABEL_COLUMNS, distinct_normalized_names("genres").alias("genres")
    )
    genre_lookup = materialize(deduplicate_by_title(films).select("title", "genres"))
    key_columns = ["viewer_id", "genre"]
    table = workspace.table("viewer_profiles")

    def upsert_batch(requests: DataFrame, batch_label: str) -> None:
        counts = requests.join(genre_lookup, "title").selectExpr(
            "viewer_id",
            "explode(genres) AS genre",
            "1L AS n_requests",
            "requested_at AS last_requested_at",
        )
        if table.exists():
            viewers = requests.select("viewer_id").distinct()
            counts = counts.unionByName(
                table.read().join(viewers, "viewer_id", "left_semi")
            )
        totals = counts.groupBy(key_columns).agg(
            F.sum("n_requests").alias("n_requests"),
            F.max("last_requested_at").alias("last_requested_at"),
        )
        table.upsert(totals, key_columns, batch_label)

    requests = _read_request_stream(
        workspace, batch_bytes, needs=["viewer_id", "title"]
    )
    for_each_batch(workspace, "viewer_profiles", requests, upsert_batch)
    return table.read()


def _read_request_stream(
    workspace: Workspace, batch_bytes: int, needs: Sequence[str] = ()
) -> DataFrame:
    requests = read_stream(workspace, "title_requests", batch_bytes)
    return requests.dropna(subset=["request_id", *needs]).dropDuplicates(["request_id"])
