"""Tokenization, stop word removal and token counting."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    rtrim,
    split,
    when,
)

from filmkin.functions.sql_text import identifier, let_binding, format_string_literals

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def whitespace_tokens(text: Column | str) -> Column:
    """Lowercase and split on each ASCII whitespace character, matching Spark ML's Tokenizer.

    Punctuation is kept, as are non-trailing empty tokens. An empty string yields one empty token.
    """
    trimmed = rtrim(lower(text), lit(ASCII_WHITE_SPACE))
    is_blank = regexp_like(text, lit(r"\A\s++\z"))
    return when(is_blank, array()).otherwise(split(trimmed, r"\s"))


def word_tokens(text: Column | str) -> Column:
    """Lowercase and extract runs of two or more Unicode letters, numbers or underscores."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def split_on_whitespace(text: Column | str) -> Column:
    """Split on any Unicode whitespace into non-empty tokens, without normalizing them."""
    return regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)


def remove_stop_words(tokens_col: str, stop_words: Collection[str]) -> Column:
    """Remove `stop_words` from an array of lowercase tokens, preserving order and duplicates."""
    if not stop_words:
        return col(tokens_col)
    stop_words_sql = format_string_literals(
        sorted({word.lower() for word in stop_words})
    )
    return expr(
        f"filter({identifier(tokens_col)}, token -> token NOT IN ({stop_words_sql}))"
    )


def token_counts(tokens_col: str) -> Column:
    """Return a map from each token in `tokens_col` to its count, sorted by token.

    Run-length encoding the sorted tokens avoids both a shuffle and a per-task hash table.
    """
    run_ends = "filter(sequence(1, size(sorted)), i -> NOT get(sorted, i - 1) <=> get(sorted, i))"
    counts = """map_from_arrays(
        transform(ends, i -> sorted[i - 1]),
        transform(ends, (i, run) -> bigint(i - ifnull(get(ends, run - 1), 0))))"""
    return expr(
        let_binding(
            "sorted",
            f"sort_array({identifier(tokens_col)})",
            let_binding("ends", run_ends, counts),
        )
    )
