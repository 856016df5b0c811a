"""Normalize names into single terms and build text features from the catalog's name arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    ifnull,
    lit,
    lower,
    replace,
    transform,
)

DEFAULT_NAME_LIMIT = 3


def normalize_name(name: Column | str) -> Column:
    """Lowercase and remove spaces, so people with the same first name don't share a term."""
    return replace(lower(ifnull(name, lit(""))), lit(" "))


def normalize_names(names: Column | str) -> Column:
    """Apply `normalize_name` to each non-null element; a null array becomes empty."""
    return transform(array_compact(ifnull(names, array())), normalize_name)


def distinct_normalized_names(names: Column | str) -> Column:
    """Return the distinct, non-empty normalized names, preserving order."""
    return array_except(normalize_names(names), array(lit("")))


def take_names(names: Column | str, limit: int = DEFAULT_NAME_LIMIT) -> Column:
    """Return the first `limit` names, or all of them if the array is shorter."""
    return F.slice(names, 1, limit)


def first_name_or_null(names: Column | str) -> Column:
    """Return the first element of the array, or null if there is none."""
    return get(names, 0)


def wrap_in_array(name: Column | str) -> Column:
    """Wrap the name in a single-element array; a null name gives an empty array."""
    return array_compact(array(name))


def join_names(names: Column | str) -> Column:
    """Normalize the names and join them with single spaces."""
    return array_join(normalize_names(names), " ")


def tags_joined() -> Column:
    """Join the top metadata tags array by array, so an empty array leaves an extra space."""
    return concat_ws(" ", *map(join_names, _tag_columns()))


def tags_flat() -> Column:
    """Flatten the top metadata tags into one array and join it with spaces."""
    return join_names(concat(*_tag_columns()))


def soup() -> Column:
    """Concatenate the raw overview, full cast, first director, all keywords and all genres."""
    array_cols = (
        "cast_names",
        wrap_in_array(first_name_or_null("directors")),
        "keywords",
        "genres",
    )
    return concat_ws(" ", "overview", *map(join_names, array_cols))


def _tag_columns() -> list[Column]:
    return [
        take_names("keywords"),
        take_names("cast_names"),
        col("directors"),
        take_names("genres"),
    ]
