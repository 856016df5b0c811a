"""Importance resampling towards a target distribution, on hashed n-grams (Xie et al., 2023).

The corpus and the target are each reduced to n-gram counts per hash bucket. A document's weight is
the mean target-to-corpus log ratio over its n-grams, and Gumbel noise turns the weights into a
sample without replacement. Weights and scores are integers in thousandths, so sums don't depend on
the partitioning.

Features are extracted per batch. The texts are concatenated with separators and tokenized in one
regex pass, and document offsets are used to drop n-grams that cross a document boundary.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from filmkin.llm.texts import split_batches_by_bytes, select_texts
from filmkin.operators.ranking import assign_row_ids, sort_globally
from filmkin.sources.scratch import materialize

_WORD_PATTERN = re.compile(rb"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)")
_SEPARATOR = b"\x00"
_BATCH_BYTES = 1 << 20
_MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to `max_words` words, hashed by CRC-32 modulo `buckets`.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.buckets <= _MAX_BUCKETS:
            raise ValueError(f"out of range: {self}")

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-grams' (document indices, buckets) for each order, starting with unigrams."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        text_ends = np.cumsum([len(text) + len(_SEPARATOR) for text in encoded])
        # Delimiters and words alternate, so their cumulative lengths give each word's offset.
        parts = _WORD_PATTERN.split(_SEPARATOR.join(encoded).lower())
        words = parts[1::2]
        word_starts = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))[
            :-1:2
        ]
        doc_indices = np.searchsorted(text_ends, word_starts, "right")

        checksums = list(map(zlib.crc32, words))
        for offset in range(self.max_words):
            if offset:
                prefix_checksums = map(zlib.crc32, repeat(b" "), checksums)
                checksums = list(map(zlib.crc32, words[offset:], prefix_checksums))
            in_same_doc = doc_indices[: len(checksums)] == doc_indices[offset:]
            buckets = np.array(checksums, np.int64) % self.buckets
            yield doc_indices[offset:][in_same_doc], buckets[in_same_doc]


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample `percent` of the documents with at least `min_words` words, rounded down."""

    percent: int = 25
    min_words: int = 20
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError(f"out of range: {self}")


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Score (doc_id, text) rows and return (doc_id, n_words, n_features, weight, score, rank).

    `target` must have a `text` column. Sampled documents are ranked from 1 by descending score, with
    ties broken by ascending doc_id; the rest have a null rank. Texts are read twice and never
    shuffled.

    A null or empty text has no features and a weight of 0. Texts are never truncated. Rows are not
    deduplicated, so duplicates count separately and get consecutive ranks. A row with a null doc_id
    has a null score and is never sampled. Other columns are ignored. An empty target is treated as
    a uniform distribution over the buckets, and empty input gives an empty result.
    """
    log_ratios = bucket_log_ratios(
        bucket_counts(target, features), bucket_counts(docs, features)
    )
    digest = f"sha2(concat('{int(config.seed)}:', doc_id), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {1 << 32}"
    scored = materialize(
        weigh(docs, log_ratios, features)
        .withColumn("score", expr(f"weight + floor(-1000 * ln(-ln({uniform})))"))
        .withColumn("is_out", expr(f"n_words < {config.min_words} OR doc_id IS NULL"))
    )
    sample_size = config.percent * scored.where("NOT is_out").count() // 100
    sort_keys = ["is_out", desc("score"), "doc_id", "n_features"]
    return assign_row_ids(sort_globally(scored, sort_keys)).rows.selectExpr(
        "* EXCEPT (row_id, is_out)",
        f"if(row_id < {sample_size}, row_id + 1, NULL) AS rank",
    )


def bucket_counts(df: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    """Count the features in each hash bucket across the `text` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            for _, buckets in features.of(batch["text"]):
                counts += np.bincount(buckets, minlength=len(counts))
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonempty_buckets, counts[nonempty_buckets]], ["bucket", "count"]
        )

    partial_counts = (
        df.select("text")
        .dropna()
        .mapInArrow(count_partition, "bucket long, count long")
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def bucket_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log probability ratio in thousandths, with add-one smoothing."""
    target_size, corpus_size = (
        float(counts.sum() + len(counts)) for counts in (target_counts, corpus_counts)
    )
    ratios = (target_counts + 1) * corpus_size / ((corpus_counts + 1) * target_size)
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int32)


def weigh(
    docs: DataFrame, log_ratios: np.ndarray, features: HashedNgramFeatures
) -> DataFrame:
    """Return (doc_id, n_words, n_features, weight); weight is the mean log ratio, rounded down."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            ngrams = list(features.of(batch["text"]))
            ngram_counts = [
                np.bincount(doc_indices, minlength=len(batch))
                for doc_indices, _ in ngrams
            ]
            totals = sum(
                np.bincount(doc_indices, log_ratios[buckets], len(batch))
                for doc_indices, buckets in ngrams
            )
            weights = totals.astype(np.int64) // np.maximum(sum(ngram_counts), 1)
            columns = [batch["doc_id"], ngram_counts[0], sum(ngram_counts), weights]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "n_features", "weight"]
            )

    schema = "doc_id long, n_words long, n_features long, weight long"
    return select_texts(docs).mapInArrow(compute_weights, schema)
