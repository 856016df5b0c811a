from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from filmkin.llm import token_links
from filmkin.llm.alignment import (
    ALIGNMENT_COLUMNS,
    align_batch,
    align_tokens,
    assign_token_groups,
    pack_integers,
    unpack,
)
from filmkin.llm.byte_tokenizers import (
    ByteLevelEncoder,
    ByteTokenizer,
    SentencePieceEncoder,
)
from filmkin.llm.queries import ALIGNED_TOKENIZERS, tokenizer_alignment
from filmkin.llm.token_links import count_links
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows_of

ALIGNED_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long,
    a_ids binary, b_ids binary, a_sizes binary, b_sizes binary"""


def files() -> list[Path]:
    return [Path(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]


@cache
def plain_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(str(files()[0]))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=str(files()[1]))


def reference_token_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Scan both token sequences, closing a group wherever they end at the same byte offset."""
    tokenizer_a, tokenizer_b = plain_tokenizers()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text or "")
    pieces = [tokenizer_b.id_to_piece(n).replace("▁", " ").encode() for n in b_ids]
    piece_bytes = [
        bytes([int(p[1:-1], 16)]) if tokenizer_b.is_byte(n) else p
        for n, p in zip(b_ids, pieces)
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return []
    token_iters = [
        ((n, len(tokenizer_a.id_to_token(n))) for n in a_ids),
        zip(b_ids, map(len, piece_bytes)),
    ]
    groups = []
    offsets = [0, 0]
    n_bytes = len(text.encode()) + 1
    while min(offsets) < n_bytes:
        if offsets[0] == offsets[1]:
            groups.append(([], []))
        lagging_side = int(offsets[1] < offsets[0])
        token_id, length = next(token_iters[lagging_side])
        groups[-1][lagging_side].append(token_id)
        offsets[lagging_side] += length
    return groups


def brute_force_alignment(rows) -> tuple[list[tuple], list[tuple]]:
    aligned = [reference_token_groups(text) for _, text in rows]
    links = [Counter() for _ in rows]
    for groups, doc_links in zip(aligned, links):
        for a_ids, b_ids in groups:
            for a in set(a_ids):
                doc_links.update(
                    {(a, b): a_ids.count(a) * b_ids.count(b) for b in set(b_ids)}
                )
    counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    report = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            doc_links.total(),
            sum(
                n
                for pair, n in doc_links.items()
                if counts[pair] == max_counts[pair[0]]
            ),
            sum(n * counts[pair] for pair, n in doc_links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for (doc_id, _), groups, doc_links in zip(rows, aligned, links)
    ]
    return report, [
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    ]


@pytest.fixture(scope="module")
def encoders():
    return ByteLevelEncoder(files()[0].read_bytes()), SentencePieceEncoder(
        files()[1].read_bytes()
    )


@pytest.fixture(scope="module")
def tokenizers(spark):
    return [ByteTokenizer(spark, name) for name in ALIGNED_TOKENIZERS]


@settings(deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "ab", ""]), max_size=200))
def test_group_labels_point_to_last_token_in_group(boundaries):
    a_ends, b_ends = (
        np.flatnonzero([side in boundary for boundary in [*boundaries, "ab"]])
        for side in "ab"
    )
    shared_ends = sorted(set(a_ends) & set(b_ends))
    for ends, labels in zip((a_ends, b_ends), assign_token_groups(a_ends, b_ends)):
        assert list(a_ends[labels]) == [
            min(offset for offset in shared_ends if offset >= end) for end in ends
        ]


TEXT_FRAGMENTS = [
    *" \n\r\t\x00.'é😀語▁ \ufffd1",
    "  ",
    "the",
    "ing",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_batch_alignment_matches_per_text_reference(encoders, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts) + 1), "text": ["before", *texts]}
    )
    (aligned,) = align_batch(batch[1:], *encoders)
    for text, row in zip(texts, aligned.to_pylist(), strict=True):
        a_ids, b_ids, *sizes = (
            unpack(row[name]).tolist() for name in ALIGNMENT_COLUMNS
        )
        groups_by_side = [
            [
                ids[end - size : end]
                for size, end in zip(group_sizes, accumulate(group_sizes))
            ]
            for ids, group_sizes in zip((a_ids, b_ids), sizes)
        ]
        assert list(zip(*groups_by_side)) == reference_token_groups(text)
        assert [len(a_ids), len(b_ids)] == list(map(sum, sizes))


@pytest.mark.parametrize("max_shared_pairs", [0, 200, 10**6])
def test_edge_cases_match_brute_force_with_join_and_broadcast(
    spark, tokenizers, max_shared_pairs
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a▁b",
        "=" * 3000,
        *(prose(seed, 30) for seed in range(20)),
    ]
    rows = [*enumerate(texts), *[(90, "said twice ")] * 2, (None, "no id")]
    aligned = align_tokens(documents(spark, rows), *tokenizers, written=True)
    result = count_links(with_conflicting_columns(aligned), max_shared_pairs)
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    report = result.documents.where("row = 'other'").select(
        "doc_id", *count_columns, "groups"
    )
    assert [rows_of(report), rows_of(result.pairs)] == list(
        map(rows_of, brute_force_alignment(rows))
    )
    assert ("Exchange" in get_physical_plan(report)) == (max_shared_pairs < 10**6)


def test_joins_only_rare_pair_links(spark, monkeypatch):
    def make_one_to_one_row(doc_id, ids):
        packed = (
            pack_integers(np.array(values))
            for values in (ids, ids, [1] * len(ids), [1] * len(ids))
        )
        return doc_id, *[len(ids)] * 3, *packed

    # Every document contains ids 1 and 2; every tenth also contains a unique id three times.
    rows = [
        make_one_to_one_row(n, [1, 2, *[100 + n] * 3 * (n % 10 == 0)])
        for n in range(300)
    ]
    joined_links = []
    original_join = token_links._with_rare_pairs

    def spy_join(partial_df, rare_df):
        joined_links.extend(rows_of(partial_df.selectExpr("inline(rare)")))
        return original_join(partial_df, rare_df)

    monkeypatch.setattr(token_links, "_with_rare_pairs", spy_join)
    result = count_links(table(spark, rows, ALIGNED_SCHEMA), max_shared_pairs=5)
    link_stats = result.documents.select("doc_id", "n_links", "n_best", "count_sum")
    assert rows_of(link_stats) == [
        (n, 2, 2, 600) if n % 10 else (n, 5, 5, 603) for n in range(300)
    ]
    assert joined_links == [((n << 32) + n, 3) for n in range(100, 400, 10)]


def test_tied_pairs_are_all_best_and_large_group_is_not_expanded(spark):
    size = 300_000
    rows = [
        (1, [5] * size, [7, 8] * size, [size], [2 * size]),
        (2, [5], [7, 8, 9], [1], [3]),
    ]
    packed = [
        (
            n,
            *arrays[2],
            *arrays[3],
            1,
            *(pack_integers(np.array(ids)) for ids in arrays),
        )
        for n, *arrays in rows
    ]
    result = count_links(table(spark, packed, ALIGNED_SCHEMA))
    assert rows_of(result.pairs) == [(5, 7, 2, True), (5, 8, 2, True), (5, 9, 1, False)]
    link_stats = result.documents.select("doc_id", "n_links", "n_best", "count_sum")
    assert rows_of(link_stats) == [
        (1, 2 * size**2, 2 * size**2, 4 * size**2),
        (2, 3, 2, 5),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_tokens(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]
    assert rows_of(tokenizer_alignment(spark, str(tmp_path))) == expected


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    expected = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in brute_force_alignment(rows)[0]
    ]
    assert rows_of(tokenizer_alignment(spark, sample_dir)) == sorted(expected)
