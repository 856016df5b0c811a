"""Tests that tile allocation keeps all cores busy until the end of each search round."""

from __future__ import annotations

from filmkin.operators.search.blocks import allocate_tiles


def test_avoids_straggler_when_blocks_exceed_cores_by_one():
    assert allocate_tiles(dict.fromkeys(range(9), 130), 100, 8) == [
        1,
        1,
        2,
        2,
        2,
        2,
        2,
        2,
        2,
    ]


def test_small_workloads_are_not_split_to_fill_idle_cores():
    assert allocate_tiles({0: 100, 2: 200}, 100, 8) == [1, 0, 2]
    assert allocate_tiles(dict.fromkeys(range(9), 10), 100, 8) == [1] * 9
