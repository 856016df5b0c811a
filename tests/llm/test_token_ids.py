from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmkin.llm import token_ids
from filmkin.llm.token_ids import CachingWordEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

UNICODE_SPACES = "\x85\xa0\u1680\u2003\u2028\u205f\u3000"
TEXT_FRAGMENTS = [
    *"ab Zé.,'\n\n  \t\r01!-%\u0301\x1cΣ😀",
    *UNICODE_SPACES,
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def definition(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def pair(definition):
    return CachingWordEncoder(definition), Tokenizer.from_str(definition)


def assert_same_ids(encoder, tokenizer, texts):
    actual = encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in actual] == expected


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_splitting_preserves_token_ids(pair, texts):
    assert_same_ids(*pair, texts)


def test_edge_case_texts_match_reference_tokenizer(pair):
    assert_same_ids(*pair, [text or "" for text in EDGE_CASE_TEXTS])


def test_resetting_full_word_cache_preserves_token_ids(pair, monkeypatch):
    monkeypatch.setattr(token_ids, "_MAX_KNOWN_WORDS", 50)
    for seed in range(3):
        assert_same_ids(*pair, [prose(seed, 200), prose(9, 50)])


def test_encodes_whole_texts_when_tokenizer_merges_across_words(definition):
    config = json.loads(definition) | {
        "normalizer": {"type": "Replace", "pattern": {"String": " "}, "content": ""}
    }
    config_json = json.dumps(config)
    assert_same_ids(
        CachingWordEncoder(config_json),
        Tokenizer.from_str(config_json),
        ["in to the re, is land"],
    )
