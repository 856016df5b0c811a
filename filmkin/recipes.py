"""Configurations for the five recommenders, which differ only in the settings defined here."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from filmkin.functions.names import soup, tags_flat, tags_joined
from filmkin.functions.text import whitespace_tokens, remove_stop_words, word_tokens
from filmkin.operators.features import CappedCounts, HashedTfIdf, SmoothTfIdf, Weighting
from filmkin.operators.neighbors import ExclusionMode

StopLists = Mapping[str, Collection[str]]


@dataclass(frozen=True)
class Recipe:
    """Settings for vectorizing catalog rows and generating recommendations for a title.

    A query title resolves to its first matching row. With `match_all`, it resolves to all matching
    rows, which share a single recommendation list. Use `dataclasses.replace` to override settings.
    """

    name: str
    text: Callable[[], Column]
    tokenize: Callable[[str], Column]
    stop_list: str | None
    weighting: Weighting
    exclude: ExclusionMode
    match_all: bool = False
    drop_empty_tokens: bool = False

    def tokens(self, df: DataFrame, stop_lists: StopLists) -> DataFrame:
        """Add a `tokens` column with the recipe's text tokenized in order, minus stop words."""
        stop_words = (
            set(stop_lists.get(self.stop_list, ())) if self.stop_list else set()
        )
        if self.drop_empty_tokens:
            stop_words.add("")
        return (
            df.withColumn("tokens", self.text())
            .withColumn("tokens", self.tokenize("tokens"))
            .withColumn("tokens", remove_stop_words("tokens", stop_words))
        )

    def counts(self, df: DataFrame, stop_lists: StopLists) -> DataFrame:
        """Add a `counts` column that maps each term to its frequency."""
        return self.weighting.count(self.tokens(df, stop_lists))


def _overview_column() -> Column:
    return col("overview")


PLOT_HASHED = Recipe(
    name="plot_hashed",
    text=_overview_column,
    tokenize=whitespace_tokens,
    stop_list="short",
    weighting=HashedTfIdf(),
    exclude=ExclusionMode.TITLE,
)
METADATA_CAPPED = Recipe(
    name="metadata_capped",
    text=tags_joined,
    tokenize=whitespace_tokens,
    stop_list=None,
    weighting=CappedCounts(),
    exclude=ExclusionMode.TITLE,
    match_all=True,
)
PLOT_SMOOTH = Recipe(
    name="plot_smooth",
    text=_overview_column,
    tokenize=word_tokens,
    stop_list="long",
    weighting=SmoothTfIdf(),
    exclude=ExclusionMode.FIRST_RANK,
)
METADATA_WORDS = Recipe(
    name="metadata_words",
    text=tags_flat,
    tokenize=word_tokens,
    stop_list="long",
    weighting=Weighting(),
    exclude=ExclusionMode.FIRST_RANK,
)
COMBINED = Recipe(
    name="combined",
    text=soup,
    tokenize=word_tokens,
    stop_list="long",
    weighting=Weighting(),
    exclude=ExclusionMode.FIRST_RANK,
)

RECIPES = {
    recipe.name: recipe
    for recipe in (PLOT_HASHED, METADATA_CAPPED, PLOT_SMOOTH, METADATA_WORDS, COMBINED)
}
