from __future__ import annotations

import random
from itertools import combinations, permutations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from filmkin.llm import deviations, neighborhoods
from filmkin.llm.components import components
from filmkin.llm.duckdb_sql import NEAR_DUPLICATE_DOCUMENTS
from filmkin.llm.id_filter import split_by_bloom_filter
from filmkin.llm.lsh_forest import LshForest, build_neighbor_edges
from filmkin.llm.near_duplicates import group_near_duplicates
from filmkin.llm.prefixes import find_shared_prefixes
from filmkin.llm.queries import near_duplicate_documents
from filmkin.llm.shingles import SimilarityConfig, shingle_set
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    table,
    words_of,
)
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    rows_of,
    run_sql,
)


def brute_force_clusters(
    texts, shingle_width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(1, len(words) - shingle_width + 1)) if words else ()
        shingle_sets.append({tuple(words[i : i + shingle_width]) for i in starts})
    component_ids = reference_connected_components(
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    )
    return [
        (i, len(shingles), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def build_forest_labels(spark, texts):
    forest = LshForest(0.85, 1e-4, seed=0)
    rows = [
        (i, *forest.labels(shingle_set(text.encode(), 3)))
        for i, text in enumerate(texts)
    ]
    return (
        table(spark, rows, "doc_id long, roots array<long>, branches array<int>"),
        forest.trees,
    )


def tile_assignments_per_text(spark, texts) -> float:
    """Check the clusters against brute force and return the mean tile assignments per text."""
    with patch.object(
        neighborhoods, "spread", wraps=neighborhoods.spread
    ) as spread_spy:
        clusters_df = group_near_duplicates(
            documents(spark, enumerate(texts)),
            SimilarityConfig(3, 0.85, block_documents=40),
        )
    assert rows_of(clusters_df) == brute_force_clusters(texts, 3, 85)
    return sum(call.args[0].count() for call in spread_spy.call_args_list) / len(texts)


@pytest.mark.parametrize("width, percent, block", [(3, 85, 25), (5, 80, 1024)])
def test_clusters_match_brute_force(spark, width, percent, block):
    words = [f"w{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 300),
        *[prose(1, 50)] * 100,
        *(apply_random_edits(prose(2, 120), seed, 1 + seed % 4) for seed in range(160)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 7)),
        *(f"{prose(3, 80)} {prose(100 + seed, 5 + seed)}" for seed in range(40)),
        *(" ".join(words[-length:]) for length in (18, 19, 22, 26)),
    ]
    random.Random(0).shuffle(texts)
    config = SimilarityConfig(width, percent / 100, block_documents=block)
    clusters_df = group_near_duplicates(documents(spark, enumerate(texts)), config)
    assert rows_of(clusters_df) == brute_force_clusters(texts, width, percent)


def test_texts_sharing_a_template_avoid_pairwise_comparison(spark):
    # Texts with a short suffix are near-duplicates of the template but not of each other.
    # Texts with a long suffix have no near-duplicates.
    template = prose(0, 100)
    texts = [
        f"{template} {prose(seed, 12 + 12 * (seed % 2))}" for seed in range(1, 600)
    ]
    texts.insert(300, template)
    assert tile_assignments_per_text(spark, texts) < 1.2


def test_clusters_sharing_a_template_avoid_cross_cluster_comparison(spark):
    template = prose(0, 200)
    pairs = [
        apply_random_edits(f"{template} {prose(1 + seed // 2, 60)}", seed, 1)
        for seed in range(400)
    ]
    large_clusters = [
        apply_random_edits(f"{template} {prose(999 + seed % 2, 25)}", seed, 1)
        for seed in range(400)
    ]
    assert tile_assignments_per_text(spark, pairs + large_clusters) < 1.5


def make_near_duplicates(count: int, num_edits: int) -> list[str]:
    """Return `count` variants of a 100-word text, each with `num_edits` variant-specific words."""
    rng = random.Random(0)
    edit_positions = (set(rng.sample(range(2, 98, 3), num_edits)) for _ in range(count))
    return [
        " ".join(
            f"v{variant_id}" if position in edited else f"w{position}"
            for position in range(100)
        )
        for variant_id, edited in enumerate(edit_positions)
    ]


def test_tile_assignments_scale_linearly_for_rarely_similar_variants(spark):
    # Two variants are similar only if both have an edit at the same position.
    config = SimilarityConfig(3, 0.82, block_documents=4)
    assignments_per_text = {}
    for count in (400, 1600):
        texts = make_near_duplicates(count, 2)
        with patch.object(
            neighborhoods, "spread", wraps=neighborhoods.spread
        ) as spread_spy:
            clusters_df = group_near_duplicates(
                documents(spark, enumerate(texts)), config
            )
        assert rows_of(clusters_df) == brute_force_clusters(texts, 3, 82)
        tile_inputs = [call.args[0] for call in spread_spy.call_args_list]
        assert any("deviations" in df.columns for df in tile_inputs)
        assert sum(df.count() for df in tile_inputs if "text" in df.columns) < 2 * count
        assignments_per_text[count] = sum(df.count() for df in tile_inputs) / count
    assert assignments_per_text[1600] < 1.5 * assignments_per_text[400]


def test_unmerged_variants_are_compared_with_every_candidate_block(spark):
    texts = make_near_duplicates(300, 4)
    config = SimilarityConfig(3, 0.73, block_documents=10, block_shingles=1000)
    clusters_df = group_near_duplicates(documents(spark, enumerate(texts)), config)
    expected = brute_force_clusters(texts, 3, 73)
    assert 100 < sum(row[-1] for row in expected) < 250
    assert rows_of(clusters_df) == expected


@pytest.mark.parametrize("matrix_cells", [0, 400, 1 << 23])
@pytest.mark.parametrize("template", [set(), set(range(20)), set(range(10, 50))])
def test_tile_components_match_full_set_comparison_for_any_template(
    monkeypatch, template, matrix_cells
):
    monkeypatch.setattr(deviations, "_MAX_MATRIX_CELLS", matrix_cells)
    monkeypatch.setattr(deviations, "_CELLS_PER_STRIPE", 2000)
    rng = random.Random(0)
    shingle_sets = [set(rng.sample(range(24), rng.randint(10, 20))) for _ in range(150)]
    shingle_sets += [set(range(20))] * 2
    rows = [
        {
            "n_shingles": len(shingles),
            "deviations": sorted(shingles ^ template),
            "is_left": index % 3 != 0,
            "is_right": index % 3 != 1,
        }
        for index, shingles in enumerate(shingle_sets)
    ]
    component_ids = reference_connected_components(
        (i, j)
        for (i, a), (j, b) in permutations(enumerate(shingle_sets), 2)
        if rows[i]["is_left"]
        and rows[j]["is_right"]
        and 5 * len(a & b) >= 4 * len(a | b)
    )
    tile = pa.Table.from_batches(pa.Table.from_pylist(rows).to_batches(40))
    roots = deviations.find_tile_component_roots(tile, SimilarityConfig(1, 0.8))
    assert 10 < len(component_ids) < 140
    assert roots.tolist() == [
        component_ids.get(index, index) for index in range(len(shingle_sets))
    ]


def test_similar_texts_share_a_prefix_shingle_within_size_bounds(spark):
    rng = random.Random(0)
    words = words_of(prose(0, 24))
    texts = [" ".join(rng.sample(words, rng.randint(12, 24))) for _ in range(150)]
    docs = table(spark, enumerate(texts), "doc_id long, text string").selectExpr(
        "*", "7L AS neighborhood"
    )
    size_bounds = [{} for _ in texts]
    for row in find_shared_prefixes(docs, SimilarityConfig(1, 0.8)).collect():
        size_bounds[row.doc_id][row.shingle] = row.reach
    assert max(map(len, size_bounds)) == 5
    for (a, bounds_a), (b, bounds_b) in combinations(
        zip(map(set, map(words_of, texts)), size_bounds), 2
    ):
        if 5 * len(a & b) >= 4 * len(a | b):
            assert any(
                bounds_a[s] >= len(b) and bounds_b[s] >= len(a)
                for s in bounds_a.keys() & bounds_b.keys()
            )


def test_pairs_at_threshold_share_a_full_lsh_label():
    forest = LshForest(0.85, 1e-4, seed=0)
    rng = np.random.default_rng(1)
    collision_rates = []
    for _ in range(500):
        union = rng.integers(1 << 63, size=200).astype(np.uint64)
        left = forest.labels(union[:185])
        right = forest.labels(union[15:])
        collision_rates.append(np.mean((left[0] == right[0]) & (left[1] == right[1])))
    assert min(collision_rates) > 0 and np.mean(collision_rates) == pytest.approx(
        0.85**8, abs=0.02
    )


def test_bucket_split_across_arrow_batches_stays_connected_with_few_edges(
    spark, settings
):
    labels_df, num_trees = build_forest_labels(spark, [prose(0, 30)] * 300)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = build_neighbor_edges(labels_df).collect()
    assert reference_connected_components(edges) == dict.fromkeys(range(300), 0)
    assert len(edges) < 300 * num_trees


def test_shared_passage_does_not_merge_texts_into_one_neighborhood(spark):
    labels_df, _ = build_forest_labels(
        spark, (f"{prose(0, 40)} {prose(seed, 80)}" for seed in range(1, 1500))
    )
    edges = build_neighbor_edges(labels_df).where("source != target").collect()
    assert len(reference_connected_components(edges)) < 75


@pytest.mark.parametrize("links_per_task", [40, 300])
def test_components_are_independent_of_partition_count(spark, links_per_task):
    rng = random.Random(0)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    components_df = components(
        table(spark, edges, "source long, target long"), links_per_task
    )
    assert rows_of(components_df) == sorted(
        (a, b) for a, b in reference_connected_components(edges).items() if a != b
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (None, "a b"), (3, None), (3, None)]
    clusters_df = group_near_duplicates(documents(spark, rows))
    assert rows_of(clusters_df) == [
        *[(1, 1, 1, True)] * 2,
        (2, 1, 1, False),
        *[(3, 0, 3, True)] * 2,
    ]


def test_texts_with_the_same_id_merge_their_clusters(spark):
    first, second = prose(1, 200), prose(2, 200)
    rows = [
        (1, apply_random_edits(first, 0, 1)),
        (2, first),
        (2, second),
        (3, apply_random_edits(second, 0, 1)),
        (4, "x"),
    ]
    clusters_df = group_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert rows_of(clusters_df) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-50_000, 50_000).toDF("doc_id")
    candidates_df, unmatched_df = split_by_bloom_filter(
        ids_df, ids_df.where("doc_id % 10 = 0")
    )
    assert unmatched_df.where("doc_id % 10 = 0").isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 14_000


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, NEAR_DUPLICATE_DOCUMENTS)
    assert_same_rows(near_duplicate_documents(spark, sample_dir), expected)
