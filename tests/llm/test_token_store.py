from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest

from filmkin.llm.perfect_hash import build_perfect_hash
from filmkin.llm.queries import STORE_TOKENIZER, stored_token_ids
from filmkin.llm.token_ids import BroadcastTokenizer
from filmkin.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    read_parquet_rows,
)
from tests.support import rows_of


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 50_000])
def test_perfect_hash_is_minimal_and_order_independent(size):
    keys = np.arange(size, dtype=np.uint64) * np.uint64(7)
    perfect_hash = build_perfect_hash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert np.array_equal(build_perfect_hash(keys[::-1]).pilots, perfect_hash.pilots)


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        build_perfect_hash(np.array([4, 4], np.uint64))


@pytest.mark.parametrize("end_id, width", [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip(spark, tmp_path, end_id, width):
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        -(2**63): "lowest",
        2**63 - 1: "highest",
        20: "twice",
    }
    texts |= {1000 * seed: prose(seed, seed) for seed in range(1, 80)}
    rows = [*texts.items(), (20, "twice"), (20, "lesser"), (None, "no id")]
    store_dir = tmp_path / "a store"
    write_token_store(
        documents(spark, rows),
        str(store_dir),
        BroadcastTokenizer(spark, STORE_TOKENIZER),
        end_id,
        shard_text_bytes=100_000,
        keys_per_part=2,
    )
    keys = sorted(texts)
    expected_ids = [
        [*ids, end_id]
        for ids in reference_token_ids(STORE_TOKENIZER, map(texts.get, keys))
    ]

    shards = sorted(store_dir.glob("shard-*.ids"))
    payload = np.concatenate([np.fromfile(shard, width) for shard in shards])
    assert len(shards) > 2 and payload.tolist() == [
        token_id for ids in expected_ids for token_id in ids
    ]

    store = TokenStore.open(str(store_dir))
    assert [store.get(key).tolist() for key in keys] == expected_ids
    assert all(store.get(key) is None for key in range(100, 400))

    offsets = accumulate(map(len, expected_ids), initial=0)
    expected_rows = [
        (key, offset, len(ids), np.array(ids, "<u4").tobytes())
        for key, offset, ids in zip(keys, offsets, expected_ids)
    ]
    assert rows_of(store.fetch(store.keys(spark))) == expected_rows
    lookup_keys_df = documents(
        spark, [(key,) for key in [*keys[::3], *keys[::3], 123, None]]
    )
    assert rows_of(store.fetch(lookup_keys_df)) == expected_rows[::3]


def test_empty_store_returns_no_rows_and_cannot_be_overwritten(spark, tmp_path):
    tokenizer = BroadcastTokenizer(spark, STORE_TOKENIZER)
    args = documents(spark, []), str(tmp_path / "store"), tokenizer, 2
    store = write_token_store(*args)
    assert store.get(1) is None
    assert (
        store.fetch(documents(spark, [(1,)])).count() == store.keys(spark).count() == 0
    )
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_sample_documents_are_stored_in_doc_id_order(spark, sample_dir):
    docs = read_parquet_rows(sample_dir, "documents")
    texts = dict(sorted((row["doc_id"], row["text"]) for row in docs))
    encoded = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(STORE_TOKENIZER, texts.values())
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = list(zip(texts, offsets, map(len, encoded), map(zlib.crc32, encoded)))
    assert rows_of(stored_token_ids(spark, sample_dir)) == expected
