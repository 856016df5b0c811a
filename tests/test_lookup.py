"""Tests for lookup results and scan pruning on stored tables."""

from __future__ import annotations

import random
from dataclasses import replace
from unittest.mock import patch

import pytest
from filmkin.plans import neighbors, steps
from tests.awkward import START_TIME
from tests.support import write_films_with_plots, get_physical_plan, get_scan_row_counts

N_FILMS, A_FEW_PAGES = 60_000, 4 * 2000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write a large catalog where each series of 20 films shares a 30-word plot vocabulary."""
    rng = random.Random(0)
    plots = [
        " ".join(f"w{n // 20}x{word}" for word in rng.sample(range(30), 14))
        for n in range(N_FILMS)
    ]
    posters = [
        (n, n, START_TIME, f'{{"poster_path": "{n}.jpg"}}') for n in range(N_FILMS)
    ]
    return write_films_with_plots(
        tmp_path_factory.mktemp("large"), plots, poster_payloads=posters
    )


def profile_lookup(
    spark, lookup_fn, data_dir, **options
) -> tuple[list, str, dict[str, int]]:
    """Return a lookup's rows, physical plan and scan row counts by directory across all steps."""
    dataframe_cls = type(spark.range(1))
    collected_dfs = []

    def record_calls(action):
        return lambda df: collected_dfs.append(df) or action(df)

    with patch.multiple(
        dataframe_cls,
        collect=record_calls(dataframe_cls.collect),
        toArrow=record_calls(dataframe_cls.toArrow),
    ):
        result_df = lookup_fn(spark, data_dir, **options)
        rows = result_df.collect()
    scan_counts = {}
    for path, count in (
        scan for df in collected_dfs for scan in get_scan_row_counts(df)
    ):
        scan_counts[path] = scan_counts.get(path, 0) + count
    return rows, get_physical_plan(result_df), scan_counts


def assert_scans_pruned(scan_counts: dict[str, int], *tables: str) -> None:
    for table in tables:
        assert (
            0
            < sum(n for path, n in scan_counts.items() if table in path)
            <= A_FEW_PAGES
        ), table


def test_stored_recommendation_lookup_prunes_neighbor_and_title_scans(
    spark, settings, large_dir, tmp_path
):
    job = neighbors.stored_recommendations
    job(spark, large_dir, out_dir=tmp_path)
    with settings(NO_BROADCAST_CONF):
        rows, plan, scan_counts = profile_lookup(
            spark, job, large_dir, title="Film 41", out_dir=tmp_path
        )
    assert [(row.rank, row.id // 20) for row in rows] == [
        (rank, 2) for rank in range(1, 11)
    ]
    assert_scans_pruned(scan_counts, "by_title", "combined_neighbors", "by_id")
    assert "Exchange hash" not in plan
