"""Text quality counts computed with built-in Spark functions, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from filmkin.llm.texts import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null text.

    n_words, word_chars   number of words, and their total length in code points
    n_symbols             characters matching `SYMBOL_PATTERN`
    n_capitals            uppercase letters
    n_marks               Unicode punctuation and symbol characters
    n_lines, n_dup_lines  non-blank lines, and how many of them duplicate an earlier line
    n_repeat_words        words covered by a 5-gram that occurs more than once
    n_echo_words          words identical to the preceding word
    """
    text = coalesce(text, lit(""))

    def build_counts_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_marks": regexp_count(text, lit(r"[\p{P}\p{S}]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _evaluate_once(
                _word_ngrams(words), _count_repeated_ngram_words
            ),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            all_lines, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda variable and apply `func` to it.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return transform(array(value), func)[0]


def _word_ngrams(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return transform(
        start_words,
        lambda word, i: concat_ws(
            " ", word, *(get(words, i + offset) for offset in range(1, REPEAT_WINDOW))
        ),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_repeated_starts(sorted_entries: Column) -> Column:
        repeats = F.filter(
            sorted_entries,
            lambda entry, i: (entry["words"] == get(sorted_entries, i - 1)["words"])
            | (entry["words"] == get(sorted_entries, i + 1)["words"]),
        )
        return sort_array(repeats["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    entries = transform(
        windows, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    n_covered = _evaluate_once(
        _evaluate_once(sort_array(entries), find_repeated_starts), count_covered_words
    )
    return when(has_repeats, n_covered).otherwise(0)
