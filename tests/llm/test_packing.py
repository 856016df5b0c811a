from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from filmkin.llm.packing import Piece, solve_subset_sum, fill_windows, pack_documents
from filmkin.llm.queries import PACKING_TOKENIZER, packed_pieces
from filmkin.llm.token_ids import BroadcastTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    read_parquet_rows,
)
from tests.support import rows_of


def sequence_lengths(pieces) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    choices = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    best_total = max(total for total in map(sum, choices) if total <= capacity)
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert sum(length * count for length, count in selected.items()) == best_total
    assert all(count <= length_counts[length] for length, count in selected.items())


def pack_windows(lengths, window, max_slack):
    pieces = (
        Piece(i, 0, length, 0, np.arange(length)) for i, length in enumerate(lengths)
    )
    sequences = fill_windows(pieces, window, max_slack, pool_size=0)
    return [sorted(len(piece.ids) for piece in sequence) for sequence in sequences]


def test_finds_packing_missed_by_first_fit_decreasing():
    assert sorted(pack_windows([5, 4, 4, 3, 2, 2], 10, 9)) == [[2, 3, 5], [2, 4, 4]]


def test_splits_pieces_that_cannot_fill_a_window():
    lengths = list(map(sum, pack_windows([60] * 500, 100, 2)))
    assert sum(lengths) == 30_000 and min(lengths[:-1]) >= 98 and max(lengths) == 100


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (50, "unlike"),
        (None, "no id"),
    ]
    rows += [(100 + seed, prose(seed, 3 * seed)) for seed in range(60)]
    docs = documents(spark, rows)
    tokenizer = BroadcastTokenizer(spark, PACKING_TOKENIZER)
    pieces, repartitioned_pieces = (
        pack_documents(
            df, tokenizer, end_id=7, window=128, task_bytes=200_000
        ).collect()
        for df in (docs, docs.repartition(7))
    )
    assert rows_of(pieces) == rows_of(repartitioned_pieces)
    assert max(sequence_lengths(pieces)) == 128

    reassembled = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(reassembled[piece.doc_id, piece["copy"]])
        reassembled[piece.doc_id, piece["copy"]] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    encoded = reference_token_ids(PACKING_TOKENIZER, (text for _, text in rows))
    expected = Counter((doc_id, *ids, 7) for (doc_id, _), ids in zip(rows, encoded))
    assert (
        Counter((doc_id, *ids) for (doc_id, _), ids in reassembled.items()) == expected
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), BroadcastTokenizer(spark, PACKING_TOKENIZER), 0
        ).count()
        == 0
    )


def test_sample_data_packs_with_little_padding(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }
    encoded = dict(zip(texts, reference_token_ids(PACKING_TOKENIZER, texts.values())))
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        ids = np.array([*encoded[piece.doc_id], 0], "<u4")
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(len(ids) + 1 for ids in encoded.values())
    assert max(lengths) == 1024 and sum(lengths) > 0.995 * 1024 * len(lengths)


def test_length_ties_place_the_later_piece_first(spark):
    docs = documents(spark, [(1, "one two"), (2, "two one")])
    pieces_df = pack_documents(
        docs, BroadcastTokenizer(spark, PACKING_TOKENIZER), 0, window=6, max_slack=0
    )
    assert sorted(map(tuple, pieces_df.select("offset", "doc_id").collect())) == [
        (0, 2),
        (3, 1),
    ]
