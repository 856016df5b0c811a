"""Tokenizers whose tokens concatenate to the bytes of the input text, prefixed with one space."""

from __future__ import annotations

import json
import os
from itertools import count
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import SparkSession

from filmkin.llm.token_ids import CachingWordEncoder

_SPACE_MARKER = "▁"
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_MAX_KNOWN_WORDS = 800_000
_WORDS_PER_LINE, _TEXTS_PER_CALL = 16, 1_000
_PROBE_TEXT = " It's one,  of the\n\n two   tests... 12 3 cafés. "


class Encoder(Protocol):
    """A loaded tokenizer. `spellings` maps each token id to its bytes."""

    spellings: pa.Array

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode each text with a prefix space and no special tokens. Texts must not be null."""


class ByteTokenizer:
    """A byte-level `tokenizers` JSON file or a SentencePiece model, broadcast to the executors.

    A relative `path` is resolved against the TOKENIZER_DIR environment variable. Special token
    strings in the input are treated as plain text.
    """

    def __init__(self, spark: SparkSession, path: str):
        model_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        self._kind = (
            ByteLevelEncoder if model_path.suffix == ".json" else SentencePieceEncoder
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": model_path.read_bytes()}
        )

    def load(self) -> Encoder:
        """Load the encoder on an executor. Each worker caches it across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = self._kind(state["definition"])
        return state["encoder"]


class ByteLevelEncoder:
    """An `Encoder` for a `tokenizers` file whose vocabulary uses one character per byte."""

    def __init__(self, definition: bytes):
        config = json.loads(definition) | {"added_tokens": []}
        self._encoder = CachingWordEncoder(json.dumps(config), _MAX_KNOWN_WORDS)
        remapped_code_points = count(0x100)
        byte_decoder = {
            byte if byte in _VISIBLE_BYTES else next(remapped_code_points): byte
            for byte in range(256)
        }
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        token_bytes = [
            token.translate(byte_decoder).encode("latin-1") for token in tokens
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        return pa.array(
            self._encoder.encode(add_prefix_space(texts)), pa.large_list(pa.uint32())
        )


class SentencePieceEncoder:
    """An `Encoder` for a SentencePiece model, which adds the prefix space itself.

    If no piece crosses a word boundary, each distinct word in a batch is encoded only once.
    """

    def __init__(self, definition: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=definition
        )
        pieces = model.id_to_piece(list(range(len(model))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ")
            )
            for token_id, piece in enumerate(pieces)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        probe = pa.array([_PROBE_TEXT])
        has_cross_word_pieces = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        self._cuts_are_safe = not has_cross_word_pieces and self._by_words(
            probe
        ) == self._whole(probe)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        return self._by_words(texts) if self._cuts_are_safe else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.LargeListArray:
        chunks = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encoded_chunks = (
            self._model.encode(chunk.to_pylist(), num_threads=1) for chunk in chunks
        )
        return pa.concat_arrays(
            [pa.array(ids, pa.large_list(pa.uint32())) for ids in encoded_chunks]
        )

    def _by_words(self, texts: pa.Array) -> pa.LargeListArray:
        buffer, text_offsets = get_buffer_and_offsets(add_prefix_space(texts))
        is_space = np.frombuffer(buffer, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        # Keep a trailing space with its word: alone, it would become an empty text and get no id.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_at_offsets(buffer, word_offsets).dictionary_encode()
        ids = self._in_lines(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def _in_lines(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each space-prefixed word.

        Words are concatenated into lines to amortize the per-text overhead. Falls back to encoding
        them individually if the tokens don't reproduce the words' bytes and boundaries.
        """
        buffer, word_offsets = get_buffer_and_offsets(words)
        follows_space = np.frombuffer(buffer, np.uint8)[word_offsets - 1] == ord(" ")
        is_line_boundary = follows_space | (
            np.arange(len(word_offsets)) % _WORDS_PER_LINE == 0
        )
        is_line_boundary[-1] = True
        ids = self._whole(
            _strip_prefix_space(
                split_at_offsets(buffer, word_offsets[is_line_boundary])
            )
        ).values
        decoded, token_offsets = get_buffer_and_offsets(self.spellings.take(ids))
        list_offsets = np.searchsorted(token_offsets, word_offsets)
        if decoded.equals(buffer) and np.array_equal(
            token_offsets[list_offsets], word_offsets
        ):
            return pa.LargeListArray.from_arrays(list_offsets, ids)
        return self._whole(_strip_prefix_space(words))


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend one space to each text."""
    return pc.binary_replace_slice(texts.cast(pa.large_string()), 0, 0, " ")


def get_buffer_and_offsets(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and offsets of a large string array, which must not be a slice."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return (data_buffer or pa.py_buffer(b""))[: offsets[-1]], offsets


def split_at_offsets(buffer: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), buffer]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _strip_prefix_space(words: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(words, 0, 1, b"")
