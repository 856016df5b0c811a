"""Tests that stream output is unaffected by arrival order, batch boundaries, crashes or restarts."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import input_file_name
from filmkin.sources.table import Table
from filmkin.streaming import catalog, requests
from tests.support import (
    add_parquet_file,
    write_films_with_plots,
    write_tables,
)

STREAMED_INPUTS = {
    catalog.stream_join_credits: ["movies", "credits"],
    catalog.stream_catalog_changes: ["movie_changes"],
    catalog.stream_poster_cache: ["poster_payloads"],
    catalog.stream_movie_features: ["movie_changes"],
    requests.stream_recommendations: ["title_requests"],
    requests.stream_title_demand: ["title_requests"],
    requests.stream_viewer_profiles: ["title_requests"],
}


def test_join_key_skewed_after_restart_is_split_across_tasks(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    for ids in (range(2), range(2, 300)):
        add_parquet_file(
            data_dir, "movies", [(n, "Untitled", "plot", "[]", "[]") for n in ids]
        )
        add_parquet_file(
            data_dir, "credits", [(n, "Untitled", "[]", "[]") for n in ids]
        )
        joined_df = catalog.stream_join_credits(
            spark, data_dir, pairs_per_task=2500, out_dir=tmp_path
        )
    rows_per_task = [
        row[1] for row in joined_df.groupBy(input_file_name()).count().collect()
    ]
    assert (
        sum(rows_per_task) == joined_df.distinct().count() == 300**2
        and max(rows_per_task) < 300**2 / 3
    )


def test_small_batch_reads_only_matching_title_buckets(spark, tmp_path):
    data_dir = write_films_with_plots(tmp_path, ["plot"] * 400)
    catalog.stream_join_credits(spark, data_dir, out_dir=tmp_path)
    bucket_dirs = set(tmp_path.glob("streamed_arrivals/*/_bucket=*"))
    add_parquet_file(data_dir, "credits", [(999, "Film 7", "[]", "[]")])
    with patch.object(
        catalog, "pair_by_title", wraps=catalog.pair_by_title
    ) as join_spy:
        joined_df = catalog.stream_join_credits(spark, data_dir, out_dir=tmp_path)
    join_inputs = [df for call in join_spy.call_args_list for df in call.args[:2]]
    files_read = {
        file
        for df in join_inputs
        for file in df.inputFiles()
        if "streamed_arrivals" in file
    }
    assert len(bucket_dirs) == 16 and len(files_read) == 1
    assert (
        joined_df.count() == 401 and joined_df.where("movie_id = 999").first().id == 7
    )
