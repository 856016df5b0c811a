"""Tests comparing every search strategy and code path against a dense matrix product."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmkin.operators.features import postings_of
from filmkin.operators.neighbors import (
    ExclusionMode,
    find_nearest_neighbors,
    prepare_neighbor_search,
    find_dense_neighbors,
    rank_matches,
)
from filmkin.operators.search import dense, exact, routing
from filmkin.operators.search.blocks import BlockIndex, BlockLimits
from filmkin.operators.search.dense import search_dense
from filmkin.operators.search.pieces import (
    OWN_TITLE,
    chunk_postings,
    chunk_vectors,
)
from filmkin.operators.search.threshold import (
    deduplicate_vectors,
    find_connecting_pairs,
    expand_duplicates,
    find_similar_pairs,
)
from filmkin.operators.search.tile import Tile
from filmkin.sources.scratch import materialize
from tests.support import assert_same_rows, reference_connected_components, rows_of

PIECE_COLUMNS = ["row_id", "terms", "weights", "bar"]
N_ROWS = 150
TITLES = np.array(
    ["hot" if row % 5 < 2 else f"film {row // 2}" for row in range(N_ROWS)]
)


def normalize_rows(counts):
    norms = np.linalg.norm(counts, axis=1, keepdims=True)
    return counts / np.where(norms > 0, norms, 1)


def to_vectors_df(spark, matrix):
    rows = [
        (
            row,
            str(TITLES[row]),
            {f"t{term}": float(w) for term, w in enumerate(weights) if w},
        )
        for row, weights in enumerate(matrix)
    ]
    schema = "row_id long, title string, vector map<string, double>"
    return materialize(spark.createDataFrame(rows, schema))


def to_arrow_table(matrix, threshold=0.0):
    terms = [np.flatnonzero(row)[::-1] for row in matrix]
    weights = [row[row_terms] for row, row_terms in zip(matrix, terms)]
    thresholds = np.broadcast_to(threshold, len(matrix)).copy()
    return pa.table([np.arange(len(matrix)), terms, weights, thresholds], PIECE_COLUMNS)


def brute_force_top_k(matrix, k, exclude, fill, queries=None):
    similarities = matrix @ matrix.T
    offset = int(exclude == ExclusionMode.FIRST_RANK)
    for query in queries or range(len(matrix)):
        items = [
            item
            for item in np.argsort(-similarities[query].round(6), kind="stable")
            if (fill or similarities[query, item] > 0)
            and not (exclude == ExclusionMode.ITSELF and item == query)
            and not (exclude == ExclusionMode.TITLE and TITLES[item] == TITLES[query])
        ]
        for rank, item in enumerate(items[offset : offset + k], start=1):
            yield query, rank, item, similarities[query, item]


@pytest.fixture(scope="module")
def matrix():
    """Build a sparse matrix with skewed terms, many ties, empty rows and one-third duplicates."""
    rng = np.random.default_rng(3)
    counts = rng.binomial(2, 0.3 / np.arange(1, 121) ** 0.9, (N_ROWS, 120)).astype(
        float
    )
    counts[1::3] = np.eye(120)[[0, 1, 50]].sum(axis=0)
    counts[[0, 77]] = 0
    return normalize_rows(counts)


@pytest.fixture(scope="module")
def vectors(spark, matrix):
    return to_vectors_df(spark, matrix)


@pytest.mark.parametrize(
    ("exclude", "fill"),
    [
        (ExclusionMode.FIRST_RANK, True),
        (ExclusionMode.TITLE, True),
        (ExclusionMode.ITSELF, False),
    ],
)
@pytest.mark.parametrize("harmless_copies", [10, N_ROWS])
def test_nearest_neighbors_match_brute_force(
    vectors, matrix, exclude, fill, harmless_copies
):
    with patch.object(exact, "_HARMLESS_COPIES", harmless_copies):
        neighbors_df = find_nearest_neighbors(vectors, vectors, 4, exclude, fill)
    assert_same_rows(neighbors_df, brute_force_top_k(matrix, 4, exclude, fill))


@pytest.mark.parametrize("exclude", [ExclusionMode.NOTHING, ExclusionMode.TITLE])
def test_prepared_index_is_reused_across_query_sets(vectors, matrix, exclude):
    limits = BlockLimits(postings=200, least_bounded_blocks=2)
    with patch.object(
        routing, "into_blocks", wraps=routing.into_blocks
    ) as into_blocks_spy:
        search = prepare_neighbor_search(vectors, 3, exclude, fill=True, limits=limits)
        for query_ids in (range(40), range(100, N_ROWS)):
            neighbors_df = search(
                vectors.where(f"row_id BETWEEN {query_ids[0]} AND {query_ids[-1]}")
            )
            assert_same_rows(
                neighbors_df, brute_force_top_k(matrix, 3, exclude, True, query_ids)
            )
        assert search(vectors.where("false")).isEmpty()
    assert into_blocks_spy.call_count == 1


@pytest.mark.parametrize(
    "limits", [BlockLimits(25), BlockLimits(200, query_postings=90)]
)
def test_neighbors_are_independent_of_block_size(vectors, matrix, limits):
    chunks_df = chunk_vectors(vectors)
    neighbors_df = rank_matches(
        BlockIndex(chunks_df, limits).search(chunks_df, 5), 5, ExclusionMode.NOTHING
    )
    assert_same_rows(
        neighbors_df, brute_force_top_k(matrix, 5, ExclusionMode.NOTHING, False)
    )


def test_multi_chunk_vector_search_matches_brute_force(vectors, matrix):
    postings_df = postings_of(vectors).selectExpr(
        "row_id", "term", "weight * 7 AS weight"
    )
    query_chunks_df = chunk_postings(postings_df, barred=vectors, terms_per_piece=2)
    assert not query_chunks_df.where("NOT is_whole").isEmpty()
    cases = {
        ExclusionMode.TITLE: chunk_vectors(vectors, OWN_TITLE),
        ExclusionMode.NOTHING: chunk_postings(postings_df, terms_per_piece=2),
    }
    for exclude, item_chunks_df in cases.items():
        neighbors_df = rank_matches(
            BlockIndex(item_chunks_df, BlockLimits(120)).search(query_chunks_df, 5),
            5,
            exclude,
        )
        assert_same_rows(neighbors_df, brute_force_top_k(matrix, 5, exclude, False))


def test_score_threshold_from_one_block_prunes_remaining_blocks(spark):
    """Each series of 20 films shares rare terms, and each genre covers a third of all films."""

    def measure_work_per_row(n_rows):
        terms_expr = "concat('genre', id div 20 % 3), 0.4D, 'any', 0.1D, concat('a', id div 20), 0.6D"
        vector_expr = (
            f"map({terms_expr}, concat('b', id div 20), 0.5D + id % 20 / 100) AS vector"
        )
        chunks_df = chunk_vectors(
            spark.range(n_rows).selectExpr("id AS row_id", vector_expr)
        )
        index = BlockIndex(chunks_df, BlockLimits(postings=4000))
        actual = index.search(chunks_df, 1).toArrow()
        assert sorted(actual["item"].to_pylist()) == [
            row // 20 * 20 + 19 for row in range(n_rows)
        ]
        return (
            index.blocks,
            index.visits.value / n_rows,
            index.cells_scored.value / n_rows,
        )

    (_, _, baseline_cells), (blocks, visits, cells) = measure_work_per_row(
        3000
    ), measure_work_per_row(30_000)
    assert blocks == 30 and visits == 1 and cells <= baseline_cells <= 20


def test_dense_neighbors_include_negative_and_zero_similarities(spark):
    values = np.array([[1, 0], [-2, 0], [0, 0], [0, 3], [2, 0], [-1, -1]], float)
    vectors_df = spark.createDataFrame(
        enumerate(values.tolist()), "row_id long, values array<double>"
    )
    expected = brute_force_top_k(normalize_rows(values), 10, ExclusionMode.ITSELF, True)
    assert_same_rows(find_dense_neighbors(vectors_df, 10), expected)


def test_dense_neighbors_are_independent_of_block_size(spark):
    values = np.random.default_rng(0).integers(-2, 3, (N_ROWS, 4)).astype(float)
    vectors_df = spark.createDataFrame(
        enumerate(values.tolist()), "row_id long, values array<double>"
    )
    neighbors_df = rank_matches(
        search_dense(vectors_df, 6, block_values=70), 5, ExclusionMode.ITSELF
    )
    assert_same_rows(
        neighbors_df,
        brute_force_top_k(normalize_rows(values), 5, ExclusionMode.ITSELF, True),
    )


@pytest.mark.parametrize("n_clusters", [4, 32])
def test_clustered_queries_probe_few_blocks_regardless_of_block_count(
    spark, n_clusters
):
    rng = np.random.default_rng(0)
    values = np.repeat(rng.standard_normal((n_clusters, 32)), 100, axis=0)
    values = rng.permutation(values + 0.25 * rng.standard_normal(values.shape))
    values[:8] = rng.standard_normal((8, 32))
    vectors_df = spark.createDataFrame(
        pa.table({"row_id": range(len(values)), "values": list(values)})
    )
    with patch.object(dense, "in_tiles", wraps=dense.in_tiles) as in_tiles_spy:
        neighbors_df = rank_matches(
            search_dense(vectors_df, 3, block_values=32 * 100), 3, ExclusionMode.NOTHING
        )
    similarities = normalize_rows(values) @ normalize_rows(values).T
    top_items = np.argsort(-similarities.round(6), axis=1, kind="stable")[:, :3]
    assert_same_rows(
        neighbors_df,
        [(q, r + 1, i, similarities[q, i]) for (q, r), i in np.ndenumerate(top_items)],
    )
    assert sum(
        sum(call.args[2].values()) for call in in_tiles_spy.call_args_list
    ) < 3.5 * len(values)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 1000),
    st.integers(1, 1500),
    st.integers(1, 1500),
    st.sampled_from([1, 3, 11, 80]),
    st.sampled_from([1, 1.6]),
    st.sampled_from([0.0, 0.0, 0.2101]),
)
def test_tile_top_k_matches_brute_force(
    seed, n_queries, n_items, k, skew, base_threshold
):
    rng = np.random.default_rng(seed)
    term_probabilities = 0.4 / np.arange(1, 201) ** skew + 0.002
    queries, items = (
        normalize_rows(rng.binomial(2, term_probabilities, (n, 200)))
        for n in (n_queries, n_items)
    )
    queries[0, 0] = items[0, 0] = 0.5
    queries[::7, [1, 150]] = -1000
    thresholds = base_threshold * rng.integers(0, 3, n_queries)

    scores = queries @ items.T
    top_items = np.argsort(-scores.round(6), axis=1, kind="stable")[:, :k]
    pairs = [(query, item) for query in range(n_queries) for item in top_items[query]]
    expected = [
        (*pair, scores[pair]) for pair in pairs if scores[pair] > thresholds[pair[0]]
    ]
    batches = (
        to_arrow_table(queries, thresholds)
        .take(rng.permutation(n_queries))
        .to_batches(400)
    )
    tile = Tile(to_arrow_table(items).take(rng.permutation(n_items)))
    assert_same_rows(tile.best(batches, k), expected)


@pytest.mark.parametrize("common_weight", [0, 0.3])
@pytest.mark.parametrize("n_rows", [2000, 40_000])
def test_work_per_row_is_constant_when_neighbors_share_rare_terms(
    n_rows, common_weight
):
    terms_per_row = 2 if common_weight else 1
    terms = [[row // 20, -1][:terms_per_row] for row in range(n_rows)]
    weights = [[0.9, common_weight][:terms_per_row]] * n_rows
    table = pa.table(
        [np.arange(n_rows), terms, weights, np.zeros(n_rows)], PIECE_COLUMNS
    )
    tile = Tile(table)
    assert tile.best(table.to_batches(), 10).num_rows == 10 * n_rows
    assert tile.cells_scored == 20 * n_rows


@pytest.mark.parametrize("crowd", [150, 2000])
def test_tied_near_duplicates_match_themselves_and_lowest_row_ids(crowd):
    terms = [[-1 - row, *range(30 * (row < crowd))] for row in range(6000)]
    weights = [[len(row_terms) ** -0.5] * len(row_terms) for row_terms in terms]
    table = pa.table(
        [np.arange(6000), terms, weights, np.full(6000, 0.2)], PIECE_COLUMNS
    )
    actual = Tile(table).best(table[:crowd].to_batches(), 3).select(["query", "item"])
    assert_same_rows(
        actual, [(row, item) for row in range(crowd) for item in (0, 1, max(2, row))]
    )


def test_scored_pairs_grow_subquadratically_with_skewed_terms():
    """Rows have no planted neighbors; each draws two genre terms and up to six name-like terms."""

    def count_scored_pairs(n_rows):
        rng = np.random.default_rng(0)
        genres = rng.geometric(0.2, (n_rows, 2)) % 18
        names = 18 + (3 * n_rows * rng.random((n_rows, 6)) ** 2).astype(int)
        terms = [
            np.unique(row[: rng.integers(4, 9)]) for row in np.hstack([genres, names])
        ]
        weights = [
            normalize_rows(1 + rng.random((1, len(row_terms))))[0]
            for row_terms in terms
        ]
        table = pa.table(
            [np.arange(n_rows), terms, weights, np.zeros(n_rows)], PIECE_COLUMNS
        )
        tile = Tile(table)
        tile.best(table.to_batches(), 11)
        return tile.cells_scored

    small_count = count_scored_pairs(2000)
    large_count = count_scored_pairs(20_000)
    assert large_count < 40 * small_count and large_count < 0.03 * 20_000**2


@pytest.mark.parametrize("threshold", [0, 0.3, 0.5, 1])
def test_finds_all_pairs_at_or_above_threshold(vectors, matrix, threshold):
    deduplicated = deduplicate_vectors(vectors)
    similarities = matrix @ matrix.T
    expected_pairs = np.argwhere(
        (similarities > 0) & (similarities.round(6) >= threshold)
    )
    assert_same_rows(
        expand_duplicates(
            find_similar_pairs(deduplicated.vectors, threshold), deduplicated
        ),
        [(query, item, similarities[query, item]) for query, item in expected_pairs],
    )


def test_near_duplicates_are_connected_without_enumerating_all_pairs(spark, matrix):
    unique_term_weights = np.diag([0.3 * (row % 3 == 1) for row in range(N_ROWS)])
    perturbed = normalize_rows(np.hstack([matrix, unique_term_weights]))
    similarities = perturbed @ perturbed.T
    all_edges = set(map(tuple, np.argwhere(np.triu(similarities, 1).round(6) >= 0.7)))
    edges = [
        row[:2]
        for row in rows_of(
            find_connecting_pairs(to_vectors_df(spark, perturbed), 0.7, 5)
        )
    ]
    assert set(edges) <= all_edges and len(edges) < len(all_edges) / 2
    assert reference_connected_components(edges) == reference_connected_components(
        all_edges
    )
