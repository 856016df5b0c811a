"""Tests that shuffle-heavy steps clean up their shuffle files and restore the session config."""

from __future__ import annotations

import time
from contextlib import suppress
from pathlib import Path

from filmkin.operators.graph import connected_components
from filmkin.sources.scratch import materialize_and_clean_shuffle


def test_materialize_and_clean_shuffle_removes_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    materialized_df = materialize_and_clean_shuffle(
        spark.range(1000).repartition(3, "id")
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before and spark.conf.getAll == conf_before
    assert materialized_df.count() == 1000


def test_connected_components_cleans_up_shuffled_edges(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    def get_remaining_shuffle_bytes():
        total = 0
        for file in list_shuffle_files() - files_before:
            with suppress(FileNotFoundError):
                total += file.stat().st_size
        return total

    files_before, n_edges = list_shuffle_files(), 2000
    star_edges_df = spark.range(n_edges).selectExpr("id + 1 AS source", "0L AS target")
    components_df = connected_components(star_edges_df)
    deadline = time.monotonic() + 5
    while get_remaining_shuffle_bytes() >= n_edges and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_remaining_shuffle_bytes() < n_edges
    assert sorted(components_df.collect()) == [(node + 1, 0) for node in range(n_edges)]
