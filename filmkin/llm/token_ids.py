"""Encode texts as token ids, using a word cache to avoid re-tokenizing repeated words."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from filmkin.llm.texts import split_batches_by_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
_BATCH_BYTES = 4 << 20
_MAX_KNOWN_WORDS = 2_000_000
_TEXTS_PER_CALL = 500
_SENTINEL = " 0"
_PLAIN_WORD_PATTERN = r"^[ \n][\pL\pP\pS]+$"
# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_PROBE_TEXT = "It's one, of the\n\n two  tests... 12 3 cafés (re-run!!) in R&D.\r\nSo,\u00a0 e.g. end "


class BroadcastTokenizer:
    """A tokenizer loaded from a `tokenizers` JSON file and broadcast to the executors.

    A relative `path` is resolved against the TOKENIZER_DIR environment variable. No special tokens
    are added, and the file's truncation and padding settings are disabled.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        self.max_id = max(
            tokenizers.Tokenizer.from_str(definition).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield (doc_id, token ids) for each row, with `end_id` appended. Runs inside a task."""
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingWordEncoder(state["definition"])
        end_token = np.array([end_id], TOKEN_ID_DTYPE)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            encoded = state["encoder"].encode(batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield doc_id, np.concatenate([ids, end_token])


class CachingWordEncoder:
    """Encodes texts word by word using a bounded cache of previously seen words.

    Texts are split only where word-level pre-tokenizers also split: before whitespace that follows
    a visible character, and between a letter and punctuation. If splitting changes the token ids
    of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str, max_cached_words: int = _MAX_KNOWN_WORDS):
        self._max_known_words = max_cached_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = [_PROBE_TEXT + " ".join(token.content for token in added_tokens)]
        self._cuts_are_safe = np.array_equal(
            *self._by_words(pa.array(probe)), *self._whole(probe)
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. `texts` must not contain nulls."""
        if self._cuts_are_safe:
            return self._by_words(texts)
        return [np.array(ids, TOKEN_ID_DTYPE) for ids in self._whole(texts.to_pylist())]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _whole(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    def _by_words(self, texts: pa.Array) -> list[np.ndarray]:
        words, first_word_indices = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices[1:]]
        )

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._words) > self._max_known_words:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.array(
            pc.match_substring_regex(distinct_words.take(misses), _PLAIN_WORD_PATTERN)
        )
        for group, encode in (
            (misses[is_plain], self._together),
            (misses[~is_plain], self._singly),
        ):
            words = distinct_words.take(group)
            cache_indices[group] = len(self._words) + np.arange(len(group))
            batch_starts = range(0, len(words), _TEXTS_PER_CALL)
            ids = (
                encode(words[start : start + _TEXTS_PER_CALL].to_pylist())
                for start in batch_starts
            )
            self._words, self._ids = (
                pa.concat_arrays([self._words, words]),
                pa.concat_arrays([self._ids, *ids]),
            )
        return cache_indices

    def _singly(self, words: list[str]) -> pa.Array:
        return pa.array(self._whole(words), self._ids.type)

    def _together(self, words: list[str]) -> pa.Array:
        """Encode words as one sentinel-delimited text to amortize the per-text overhead."""
        sentinel_ids, ids = self._whole([_SENTINEL, _SENTINEL.join([*words, ""])])
        ids = np.array(ids, TOKEN_ID_DTYPE)
        sentinel_positions = np.flatnonzero(np.isin(ids, sentinel_ids))
        if len(sentinel_ids) != 1 or len(sentinel_positions) != len(words):
            return self._singly(words)
        offsets = np.append(0, sentinel_positions - np.arange(len(sentinel_positions)))
        return pa.LargeListArray.from_arrays(
            offsets, np.delete(ids, sentinel_positions)
        )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words (with leading whitespace) and each text's first word index."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = (content or pa.py_buffer(b""))[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    data = np.frombuffer(content, np.uint8)

    # Match whitespace and punctuation bytes, except apostrophes, which can be part of a word.
    is_delimiter = (data >= ord(" ")) & (data <= ord(".")) & (data != ord("'")) | (
        data == ord("\n")
    )
    positions = np.flatnonzero(is_delimiter[2:]) + 2
    prev_bytes = data[positions - 1]
    maybe_space = (prev_bytes >= 0x80) & np.isin(
        data[positions - 2], _UNICODE_SPACE_BYTES
    )
    after_visible = (prev_bytes > 0x20) & ~maybe_space
    after_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        data[positions] <= 0x20, after_visible, after_letter
    )
    is_boundary[bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), content
    )
    return words, np.searchsorted(word_offsets, bounds[:-1])
