"""Character, word and line statistics used as features for the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from filmkin.llm.texts import run_start_mask, hash_ngrams, hash_words

_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "vowels": b"aeiouAEIOU",
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_feeds": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&^~+=_@",
    "separators": b"|/\\",
    "brackets": b"<>{}[]()",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        [byte in members for byte in range(256)]
        for members in _CHARACTER_CLASSES.values()
    ],
    float,
)

STATISTIC_NAMES = (
    *_CHARACTER_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_length",
    "word_length_spread",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "words_used_once",
    "echoed_words",
    "repeated_pairs",
    "repeated_fives",
    "lines",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
)


def text_statistics(text: Column | str) -> Column:
    """Return an array of statistics over the whole text, in `STATISTIC_NAMES` order.

    All values are 0 for null or empty text.
    """

    @arrow_udf("array<float>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        rows = (
            compute_statistics(text.as_py() or b"")
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(rows, pa.list_(pa.float32()))

    return statistics_udf(text)


def compute_statistics(text: bytes) -> np.ndarray:
    """Compute the statistics of one UTF-8 text, in `STATISTIC_NAMES` order.

    Most values are fractions of the text's byte, word or line count.
    """
    data = np.frombuffer(text, np.uint8)
    word_hashes = hash_words(text)
    values = [
        *_byte_statistics(data),
        *_word_length_statistics(data),
        *_word_repetition_statistics(word_hashes),
        *_line_statistics(text, len(word_hashes)),
    ]
    return np.array(values, np.float32)


def _byte_statistics(data: np.ndarray) -> list[float]:
    freqs = np.bincount(data, minlength=256) / max(len(data), 1)
    nonzero_freqs = freqs[freqs > 0]
    return [*_CHARACTER_CLASS_MASKS @ freqs, -nonzero_freqs @ np.log2(nonzero_freqs)]


def _word_length_statistics(data: np.ndarray) -> list[float]:
    whitespace_positions = np.flatnonzero(
        (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    )
    gaps = np.diff(whitespace_positions, prepend=-1, append=len(data)) - 1
    lengths = gaps[gaps > 0]
    n = max(len(lengths), 1)
    mean = lengths.sum() / n
    stddev = np.sqrt(np.square(lengths - mean).sum() / n)
    return [
        len(lengths),
        mean,
        stddev,
        (lengths <= 3).sum() / n,
        (lengths > 12).sum() / n,
    ]


def _word_repetition_statistics(word_hashes: np.ndarray) -> list[float]:
    n = max(len(word_hashes), 1)
    word_counts = np.diff(
        np.flatnonzero(run_start_mask(np.sort(word_hashes))), append=len(word_hashes)
    )
    hash_arrays = [
        word_hashes,
        *(np.sort(hash_ngrams(word_hashes, ngram_size)) for ngram_size in (2, 5)),
    ]
    return [
        len(word_counts) / n,
        word_counts.max(initial=0) / n,
        (word_counts == 1).sum() / n,
        *(np.count_nonzero(hashes[1:] == hashes[:-1]) / n for hashes in hash_arrays),
    ]


def _line_statistics(text: bytes, n_words: int) -> list[float]:
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    n = max(len(lines), 1)
    n_terminal_punct = sum(line[-1] in b'.!?"' for line in lines)
    return [
        len(lines),
        n_words / n,
        (len(lines) - len(set(lines))) / n,
        n_terminal_punct / n,
    ]
