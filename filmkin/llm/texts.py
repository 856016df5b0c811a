"""Shared helpers for text operators: the word pattern, hashing, and partition and batch sizing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROW_OVERHEAD_BYTES = 32
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text), replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "ifnull(text, '') AS text")


def estimate_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of about `partition_bytes` the rows need (at least one)."""
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[
        0
    ]
    return max(1, ceil((total_bytes or 0) / partition_bytes))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `size` bytes of text plus one row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        for start, stop in iter_run_bounds(cumulative_bytes // size):
            yield batch.slice(start, stop - start)


@contextmanager
def small_transfers(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to `size` bytes, unless already configured.

    Several copies of an in-flight batch are held in memory, off-heap and in the Python worker.
    """
    was_unset = spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None
    if was_unset:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, size)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_MAX_BYTES_CONF)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def iter_run_bounds(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of each run of equal rows."""
    return pairwise(
        [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(columns[0])]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each `WORD_PATTERN` match in UTF-8 text, after ASCII lowercasing."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of each n-gram of `ngram_size` consecutive word hashes."""
    n_ngrams = max(0, len(word_hashes) - ngram_size + 1)
    hashes = word_hashes[:n_ngrams]
    for offset in range(1, ngram_size):
        hashes = splitmix64(hashes) + word_hashes[offset : offset + n_ngrams]
    return hashes
