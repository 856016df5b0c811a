"""Queries stream through a tile, so a large query workload indexes each block only a few times."""

from __future__ import annotations

from filmkin.operators.search.blocks import BlockLimits, allocate_tiles


def test_eight_high_load_blocks_on_eight_cores_get_one_tile_each():
    block_loads = dict.fromkeys(range(8), 18_000_000)
    assert (
        allocate_tiles(
            block_loads, BlockLimits().task_load(sum(block_loads.values()), 8), 8
        )
        == [1] * 8
    )
