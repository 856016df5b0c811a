"""Tests comparing title suggestions against a brute-force edit distance search."""

from __future__ import annotations

import random

import pytest

from filmkin.operators.spelling import find_closest_titles
from filmkin.plans.catalog import suggest_titles
from tests.support import assert_same_rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_corrections(query_titles, known_titles, max_distance):
    for title in set(query_titles) - set(known_titles) - {None}:
        distance, closest = min(
            (
                edit_distance(title.lower().strip(" "), candidate.lower().strip(" ")),
                candidate,
            )
            for candidate in known_titles
        )
        yield (
            (title, closest, distance)
            if distance <= max_distance
            else (title, None, None)
        )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_closest_titles_match_brute_force(spark, max_distance):
    rng = random.Random(5)
    alphabet = "abcAé 🎬"
    known_titles = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 18))) for _ in range(80)
    ]

    def add_typos(title):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(title))
            inserted = rng.choice(["", "", *alphabet])
            n_removed = rng.randint(0, 1)
            title = title[:position] + inserted + title[position + n_removed :]
        return title

    query_titles = [*map(add_typos, known_titles * 10), "", None, "a" * 2000]
    title_dfs = (
        spark.createDataFrame(zip(titles), "title string")
        for titles in (query_titles, known_titles)
    )
    assert_same_rows(
        find_closest_titles(*title_dfs, max_distance),
        brute_force_corrections(query_titles, known_titles, max_distance),
    )
