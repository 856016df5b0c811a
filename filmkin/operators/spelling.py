"""Fuzzy matching of misspelled titles to known titles, without a cross join.

Each known title is split into segments. Since d edits change at most d segments, the title with some
d segments removed equals the typed text with the corresponding substrings removed. Both sides emit
these remainders as blocking keys, and only texts that share a key are compared. No match can be
missed.
"""

from __future__ import annotations

import json
from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    length,
    levenshtein,
    lit,
)

from filmkin.operators.joins import salted_join, prepare_lookup_join, spread
from filmkin.sources.scratch import materialize

MAX_DISTANCE = 2
# Keys cover two thirds of a title, so a common prefix such as "the " is never a key by itself.
_SEGMENTS_PER_EDIT = 3


def find_closest_titles(
    requested: DataFrame, known: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (title, suggested_title, distance) for each requested `title` with no exact match.

    Titles are lowercased and trimmed before comparison. The suggestion is null if no known title
    is within `max_distance` edits. Ties go to the first title in code point order.
    """
    if max_distance < 1:
        raise ValueError("max_distance must be at least 1")
    titles = materialize(
        requested.selectExpr("title", "false AS is_known")
        .union(known.selectExpr("title", "true"))
        .where("title IS NOT NULL")
        .groupBy("title")
        .agg(F.max("is_known").alias("is_known"))
        .withColumn("text", expr("trim(lower(title))"))
    )
    unmatched = titles.where("NOT is_known").selectExpr("title", "text AS typed")
    targets = (
        titles.where("is_known")
        .groupBy(col("text").alias("known"))
        .agg(F.min("title").alias("suggested_title"))
    )

    length_deltas = [
        deltas
        for deltas in product(
            range(-max_distance, max_distance + 1), repeat=max_distance
        )
        if sum(map(abs, deltas)) <= max_distance
    ]
    probes = _with_blocking_keys(
        spread(unmatched.select("typed"), "typed").distinct(), "typed", length_deltas
    )
    index = _with_blocking_keys(
        spread(targets, "known"), "known", [(0,) * max_distance]
    )
    closest = (
        salted_join(probes, index, "key", ("typed", "known"))
        .withColumn(
            "distance", levenshtein("typed", "known", max_distance).cast("long")
        )
        .where("distance >= 0")
        .groupBy("typed")
        .agg(expr("min(struct(distance, suggested_title)) AS best"))
    )
    return unmatched.join(prepare_lookup_join(closest), "typed", "left").select(
        "title", "best.suggested_title", "best.distance"
    )


def _with_blocking_keys(
    df: DataFrame, text_col: str, length_deltas: list[tuple[int, ...]]
) -> DataFrame:
    """Explode `df` into one row per blocking key of `text_col`.

    Each tuple in `length_deltas` gives the change in length of each removed segment due to edits.
    """
    n_edits = len(length_deltas[0])
    n_segments = _SEGMENTS_PER_EDIT * n_edits
    # A variant lists its unedited spans, each with its segment boundaries and character shift.
    variants = [
        [
            {"first": before + 1, "last": after, "shift": sum(deltas[:span_index])}
            for span_index, (before, after) in enumerate(
                pairwise((-1, *removed, n_segments))
            )
        ]
        for removed in combinations(range(n_segments), n_edits)
        for deltas in length_deltas
    ]
    variants_col = from_json(
        lit(json.dumps(variants)),
        "array<array<struct<first: int, last: int, shift: int>>>",
    )

    def build_span_sql(span_index: int) -> str:
        span = f"v[{span_index}]"
        start, end = (
            f"{span}.{field} * known_length div {n_segments}"
            for field in ("first", "last")
        )
        return f"{span}.first, substr({text_col}, {start} + {span}.shift + 1, {end} - {start})"

    key_expr = (
        f"xxhash64(known_length, {', '.join(map(build_span_sql, range(n_edits + 1)))})"
    )
    return (
        df.select(
            "*", length(text_col).alias("length"), explode(variants_col).alias("v")
        )
        .withColumn("known_length", expr(f"length - v[{n_edits}].shift"))
        .selectExpr(*df.columns, f"{key_expr} AS key")
    )
