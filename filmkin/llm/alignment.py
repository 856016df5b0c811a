"""Align the tokens that two tokenizers produce for the same text.

Both sequences are split into groups at the byte offsets where their token boundaries coincide.
Groups are found by pointer jumping: each token points to the last token it overlaps on the other
side, and each pointer is replaced by its target's until it reaches the last A token of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filmkin.llm.byte_tokenizers import (
    ByteTokenizer,
    Encoder,
    get_buffer_and_offsets,
    split_at_offsets,
    add_prefix_space,
)
from filmkin.llm.texts import iter_run_bounds, split_batches_by_bytes, select_texts

ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
COUNT_COLUMNS = ("n_a", "n_b", "n_groups")
_BATCH_BYTES = 2 << 20
_TOKENS_PER_SLICE = 1 << 17


def align_tokens(
    docs: DataFrame,
    tokenizer_a: ByteTokenizer,
    tokenizer_b: ByteTokenizer,
    written: bool = False,
) -> DataFrame:
    """Return (doc_id, n_a, n_b, n_groups, a_ids, b_ids, a_sizes, b_sizes) for rows (doc_id, text).

    The last four columns hold each side's token ids and token count per group; decode them with
    `unpack`. If `written` is true, a `groups` column shows them as text, e.g. `a1,a2|b1;a3|b2,b3`.

    A text gets no tokens if it is null or empty, or if either side's tokens don't round-trip to its
    exact bytes. Texts are never truncated. Rows are processed independently, even with a null or
    duplicate doc_id. Other columns are ignored, and empty input produces no rows.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = tokenizer_a.load(), tokenizer_b.load()
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            for aligned in align_batch(batch, *encoders):
                yield (
                    aligned.append_column("groups", _format_groups(aligned))
                    if written
                    else aligned
                )
            pa.default_memory_pool().release_unused()

    numeric_fields = [f"{name} long" for name in ("doc_id", *COUNT_COLUMNS)]
    schema = ", ".join(
        [*numeric_fields, *(f"{name} binary" for name in ALIGNMENT_COLUMNS)]
    )
    return select_texts(docs).mapInArrow(
        align_partition, f"{schema}, groups string" if written else schema
    )


def align_batch(
    batch: pa.RecordBatch, encoder_a: Encoder, encoder_b: Encoder
) -> Iterator[pa.RecordBatch]:
    """Align a (doc_id, text) batch on an executor, yielding `align_tokens` rows in small slices."""
    a_ids = encoder_a.encode(batch["text"])
    b_ids = encoder_b.encode(batch["text"])
    for row_slice in _slice_by_token_count(a_ids.value_lengths().to_numpy()):
        columns = _align_texts(
            batch["text"][row_slice],
            [(encoder_a, a_ids[row_slice]), (encoder_b, b_ids[row_slice])],
        )
        yield pa.record_batch(
            [batch["doc_id"][row_slice], *columns],
            ["doc_id", *COUNT_COLUMNS, *ALIGNMENT_COLUMNS],
        )


def assign_token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> list[np.ndarray]:
    """Label both sides' tokens with the index of their group's last A token, given end offsets."""
    last_b = np.searchsorted(b_ends, a_ends)
    last_a = np.searchsorted(a_ends, b_ends)
    # Two tokens with the same end offset would form a cycle, so the A token points to itself.
    a_pointers = np.where(
        b_ends[last_b] == a_ends, np.arange(len(a_ends)), len(a_ends) + last_b
    )
    pointers = np.concatenate([a_pointers, last_a])
    unresolved = np.flatnonzero(pointers[pointers] != pointers)
    while len(unresolved):
        targets = pointers[unresolved] = pointers[pointers[unresolved]]
        unresolved = unresolved[pointers[targets] != targets]
    return np.split(pointers, [len(a_ends)])


def split_batches_by_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split aligned rows into batches that exceed a fixed token limit by at most one row."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in _slice_by_token_count(batch["n_a"].to_numpy())
        )


def pack_integers(values: np.ndarray) -> bytes:
    """Serialize as the narrowest unsigned little-endian integers, after a one-byte width header."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def unpack(cell: bytes) -> np.ndarray:
    """Deserialize the output of `pack_integers`."""
    return np.frombuffer(cell[1:], f"<u{cell[0]}")


def unpack_integers(column: pa.Array) -> np.ndarray:
    """Unpack and concatenate all rows of one of the `ALIGNMENT_COLUMNS`."""
    return np.concatenate(list(map(unpack, column.to_pylist())), dtype=np.int64)


def _slice_by_token_count(n_tokens: np.ndarray) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in iter_run_bounds(np.cumsum(n_tokens) // _TOKENS_PER_SLICE)
    )


def _align_texts(
    texts: pa.Array, tokenizations: list[tuple[Encoder, pa.Array]]
) -> list:
    """Align all texts as one sequence, which is safe as each ends on a shared token boundary."""
    expected = add_prefix_space(texts).cast(pa.large_binary())
    is_aligned = pc.binary_length(texts).to_numpy() > 0
    for encoder, ids in tokenizations:
        buffer, offsets = get_buffer_and_offsets(encoder.spellings.take(ids.flatten()))
        decoded = split_at_offsets(
            buffer, offsets[np.append(0, np.cumsum(ids.value_lengths()))]
        )
        is_aligned &= np.array(pc.equal(decoded, expected))

    counts, tokens, end_offsets = [], [], []
    for encoder, ids in tokenizations:
        counts.append(ids.value_lengths().to_numpy() * is_aligned)
        tokens.append(ids.filter(is_aligned).flatten().to_numpy())
        end_offsets.append(
            np.cumsum(pc.binary_length(encoder.spellings).to_numpy()[tokens[-1]])
        )

    labels = assign_token_groups(*end_offsets)
    group_ends = np.flatnonzero(labels[0] == np.arange(len(labels[0])))
    n_groups = np.diff(np.searchsorted(group_ends, np.cumsum(counts[0])), prepend=0)
    sizes = (
        _cells(np.bincount(side_labels)[group_ends], n_groups) for side_labels in labels
    )
    return [*counts, n_groups, *map(_cells, tokens, counts), *sizes]


def _format_groups(batch: pa.RecordBatch) -> pa.Array:
    a_ids, b_ids, a_sizes, b_sizes = (
        unpack_integers(batch[name]) for name in ALIGNMENT_COLUMNS
    )
    sizes = np.column_stack([a_sizes, b_sizes]).ravel()
    is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    ids = np.empty(len(is_b), np.int64)
    ids[~is_b], ids[is_b] = a_ids, b_ids

    id_strings = pa.array(ids).cast(pa.large_string())
    buffer, offsets = get_buffer_and_offsets(
        pc.binary_replace_slice(id_strings, 0, 0, ",")
    )
    text = np.frombuffer(buffer, np.uint8).copy()
    side_starts = offsets[np.append(0, np.cumsum(sizes))]
    text[side_starts[:-1:2]], text[side_starts[1::2]] = b";|"
    group_offsets = np.append(0, np.cumsum(batch["n_groups"]))
    delimited = split_at_offsets(pa.py_buffer(text), side_starts[2 * group_offsets])
    return pc.binary_replace_slice(delimited, 0, 1, b"").cast(pa.string())


def _cells(values: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [
        pack_integers(values[start:stop])
        for start, stop in pairwise([0, *np.cumsum(counts)])
    ]
