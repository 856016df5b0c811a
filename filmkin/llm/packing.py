"""Pack documents into training windows using minimum bin slack (Gupta and Ho, 1999).

Each document is split into as many full windows as possible, and the remainder is buffered in a
pool. Every other window starts with the pool's longest piece, and a subset-sum over the remaining
lengths selects the pieces that minimize slack. An additional piece is split to fill the window only
if the slack still exceeds the limit.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from filmkin.llm.texts import estimate_num_partitions, select_texts
from filmkin.llm.token_ids import BroadcastTokenizer
from filmkin.operators.joins import MAX_TASKS

_INTEGER_COLUMNS = [
    "doc_id",
    "copy",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
]
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    copy: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first `length` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    window: int = 1024,
    max_slack: int = 8,
    pool_size: int = 4096,
    task_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `window` tokens.

    Returns one row per piece: (doc_id, copy, start, length, doc_tokens, sequence_id, offset, ids).

    A document consists of its text's token ids followed by `end_id`. Each token appears in exactly
    one piece, as a little-endian 32-bit integer in `ids`. Documents are hash-partitioned into tasks
    of about `task_bytes`, and every sequence except a task's last is at most `max_slack` tokens
    short of `window`. Sequence ids are unique but not consecutive. The result is independent of
    input partitioning: among buffered pieces of equal length, the later doc_id is placed first.

    A null or empty text produces only `end_id`, and long texts are not truncated. Every row is
    packed, even with a null or duplicate doc_id; `copy` is the zero-based index among rows with the
    same doc_id. Other columns are ignored, and empty input produces no pieces.
    """
    if window < 1 or not 0 <= max_slack < window:
        raise ValueError("window must be positive and greater than max_slack")
    texts = select_texts(docs)
    n_partitions = min(estimate_num_partitions(texts, task_bytes), MAX_TASKS)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _documents_to_pieces(tokenizer.documents(batches, end_id))
        sequences = fill_windows(documents, window, max_slack, pool_size)
        rows = _iter_piece_rows(sequences, TaskContext.get().partitionId() << 32)
        while batch_rows := list(islice(rows, _TOKENS_PER_BATCH // window + 1)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_PIECE_SCHEMA)

    return (
        texts.repartitionById(
            n_partitions, pmod(xxhash64("doc_id"), lit(n_partitions)).cast("int")
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def fill_windows(
    documents: Iterable[Piece], window: int, max_slack: int, pool_size: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence, keeping the pool full until the input is exhausted."""
    pool = _PiecePool()
    for remainder in documents:
        while len(remainder.ids) >= window:
            full_window, remainder = remainder.cut(window)
            yield [full_window]
        if len(remainder.ids):
            pool.add(remainder)
        if pool.size > max(pool_size, window):
            yield pool.take_window(window, max_slack)
    while pool.size:
        yield pool.take_window(window, max_slack)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Solve bounded subset-sum, returning the {length: count} with the largest sum that fits.

    Bit s of `reachable` is set if some selection sums to s. Each count is split into chunks of 1,
    2, 4 and so on, which can form any number up to that count. Backtracking selects a chunk only if
    the sum is unreachable without it, so lengths earlier in `length_counts` are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    chunks = []
    for length, count in length_counts:
        remaining_count = min(count, capacity // length)
        chunk_size = 1
        while remaining_count:
            chunk_size = min(chunk_size, remaining_count)
            chunks.append((length, chunk_size, reachable))
            reachable |= (reachable << length * chunk_size) & capacity_mask
            remaining_count = remaining_count - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break
    remaining_sum = reachable.bit_length() - 1
    selected = {}
    for length, chunk_size, prev_reachable in reversed(chunks):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] = selected.get(length, 0) + chunk_size
            remaining_sum -= length * chunk_size
    return selected


class _PiecePool:
    """A buffer of unpacked pieces, bucketed by length."""

    def __init__(self):
        self.size = 0
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        bucket = self._pieces.setdefault(len(piece.ids), [])
        if not bucket:
            insort(self._lengths, len(piece.ids))
        bucket.append(piece)
        self.size += 1

    def take_window(self, window: int, max_slack: int) -> list[Piece]:
        pieces = [self._take(self._lengths[-1])]
        slack = window - len(pieces[0].ids)
        # Prefer long pieces, saving the short ones to fill gaps in later windows.
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, slack)]
        )
        length_counts = (
            (length, len(self._pieces[length])) for length in candidate_lengths
        )
        for length, count in solve_subset_sum(length_counts, slack).items():
            pieces += [self._take(length) for _ in range(count)]
            slack -= length * count
        if slack > max_slack and self.size:
            filler, remainder = self._take(self._lengths[-1]).cut(slack)
            pieces.append(filler)
            self.add(remainder)
        return pieces

    def _take(self, length: int) -> Piece:
        self.size -= 1
        if len(self._pieces[length]) == 1:
            del self._lengths[bisect_right(self._lengths, length) - 1]
        return self._pieces[length].pop()


def _documents_to_pieces(
    documents: Iterable[tuple[int | None, np.ndarray]],
) -> Iterator[Piece]:
    piece = None
    for doc_id, ids in documents:
        copy = piece.copy + 1 if piece and piece.doc_id == doc_id else 0
        piece = Piece(doc_id, copy, len(ids), 0, ids)
        yield piece


def _iter_piece_rows(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_id, copy, doc_tokens, start, ids in pieces:
            yield doc_id, copy, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)
