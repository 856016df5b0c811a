"""Character-level Markov models of random strings and ordinary identifiers, and their ratio.

Each model predicts a character from the previous two. For sparse contexts it backs off to
character classes: upper- or lowercase vowel or consonant, digit or symbol. This helps it generalize
to identifiers in languages missing from the training samples.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.llm.texts import split_batches_by_bytes

# Characters of keys and identifiers, by class. Any other character counts as a string boundary.
_CHAR_CLASSES = [
    " ",
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
]
_CHAR_CLASSES += [string.digits, "+/_-"]
_ALPHABET = "".join(_CHAR_CLASSES)
_ALPHABET_SIZE = len(_ALPHABET)
_CHAR_CLASS_INDEX = np.repeat(
    np.arange(len(_CHAR_CLASSES)), list(map(len, _CHAR_CLASSES))
)
_BYTE_TO_CHAR_INDEX = np.array(
    [max(0, _ALPHABET.find(chr(byte))) for byte in range(256)]
)
# Each context is smoothed with this many pseudocounts, plus as many as its observed count.
_PRIOR_COUNT = 100
_STEPS_PER_BIT = 256
_BATCH_BYTES = 1 << 20


class RandomnessModel(NamedTuple):
    """Quantized log-likelihood ratios (random vs. ordinary) of each trigram's last character."""

    log_ratios: np.ndarray

    def evidence(self, strings: Sequence[str]) -> np.ndarray:
        """Return the log-likelihood ratio in bits of each string's most random substring, or 0.

        Scoring substrings keeps an ordinary prefix or a surrounding path from masking a key.
        """
        if not strings:
            return np.zeros(0)
        trigrams, lengths = _extract_trigrams(strings)
        scores = self.log_ratios[trigrams].astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        # End each string with a penalty large enough that no substring extends into the next.
        scores[starts + lengths - 1] = -np.add.reduceat(np.abs(scores), starts)
        prefix_sums = np.cumsum(np.append(0, scores))
        max_suffix_sums = (prefix_sums - np.minimum.accumulate(prefix_sums))[1:]
        return np.maximum.reduceat(max_suffix_sums, starts) / _STEPS_PER_BIT


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both models on all rows (text, is_random), collecting only fixed-size trigram counts.

    Rows with nulls are dropped and duplicates are counted each time. A label with no samples gets
    a model that is uniform over the character classes.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _ALPHABET_SIZE**3, np.int64)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            trigrams, lengths = _extract_trigrams(batch["text"].to_pylist())
            labels = np.repeat(
                batch["is_random"].to_numpy(zero_copy_only=False), lengths
            )
            counts += np.bincount(
                labels * _ALPHABET_SIZE**3 + trigrams, minlength=len(counts)
            )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_indices, counts[nonzero_indices]], ["cell", "count"]
        )

    labelled = samples.select("text", "is_random").dropna()
    partial_counts = labelled.mapInArrow(count_trigrams, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(2 * _ALPHABET_SIZE**3)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    ordinary_probs, random_probs = map(
        _conditional_probabilities,
        counts.reshape(2, _ALPHABET_SIZE, _ALPHABET_SIZE, _ALPHABET_SIZE),
    )
    log_ratios = np.pad(
        np.log2(random_probs / ordinary_probs), [(0, 0), (0, 0), (1, 0)]
    )
    return RandomnessModel(
        np.rint(log_ratios * _STEPS_PER_BIT).astype(np.int16).ravel()
    )


def _extract_trigrams(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return flat trigram ids and counts per string, padding each side with two boundary markers."""
    joined = "  ".join(["", *strings, ""]).encode("ascii", "replace")
    codes = _BYTE_TO_CHAR_INDEX[np.frombuffer(joined, np.uint8)]
    lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
    return (codes[:-2] * _ALPHABET_SIZE + codes[1:-1]) * _ALPHABET_SIZE + codes[
        2:
    ], lengths


def _conditional_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | previous two) for non-boundary characters from trigram counts."""
    counts = counts[:, :, 1:]
    char_classes = _CHAR_CLASS_INDEX[1:] - 1
    one_hot = np.eye(len(_CHAR_CLASSES))[_CHAR_CLASS_INDEX]
    class_counts = np.einsum(
        "abc,ai,bj,ck->ijk", counts, one_hot, one_hot, one_hot[1:, 1:], optimize=True
    )
    class_probs = _normalize_counts(class_counts + 1)[
        np.ix_(_CHAR_CLASS_INDEX, _CHAR_CLASS_INDEX, char_classes)
    ]
    unigram_counts = counts.sum(axis=(0, 1)) + 1
    within_class_probs = (
        unigram_counts / np.bincount(char_classes, unigram_counts)[char_classes]
    )
    uniform_probs = 1 / np.bincount(char_classes)[char_classes]
    backoff_probs = class_probs * (within_class_probs + uniform_probs) / 2
    return _normalize_counts(
        counts + (_PRIOR_COUNT + counts.sum(axis=-1, keepdims=True)) * backoff_probs
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
