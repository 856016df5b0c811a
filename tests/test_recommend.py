"""Tests for the five recommenders on a catalog small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF

from filmkin.operators.features import CappedCounts, HashedTfIdf, postings_of
from filmkin.recipes import METADATA_CAPPED, PLOT_HASHED, RECIPES
from filmkin.sources.scratch import materialize
from filmkin.workspace import Workspace
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    crew_json,
    names_json,
    rows_of,
    write_tables,
)

NIGHT_HARBOR = (
    "A detective hunts a smuggler in the harbor.",
    names_json("Crime", "Drama", "Thriller", "Mystery"),
    names_json("harbor", "cold case", "smuggling", "night shift"),
)
NIGHT_HARBOR_PEOPLE = (
    names_json("Ada Stone", "Ben Cole", "Cy Park", "Di Ray"),
    crew_json(("Flo Reed", "Writer"), ("Eve Marsh", "Director")),
)
GUS = ("Gus Hale", "Director")
MOVIES = [
    (1, "Night Harbor", *NIGHT_HARBOR),
    (
        2,
        "Harbor Lights",
        "The harbor detective meets a harbor  smuggler",
        names_json("Crime", "Drama"),
        names_json("harbor", "smuggling"),
    ),
    (3, "Lost Reel", None, names_json("Drama"), "[]"),
    (
        4,
        "Star Orchard",
        "Robots tend an orchard on Mars",
        names_json("Science Fiction"),
        "[]",
    ),
    (
        5,
        "Twin",
        "A robot detective on Mars",
        names_json("Science Fiction", "Mystery"),
        names_json("robot"),
    ),
    (6, "Twin", "Sisters open a café", names_json("Comedy"), "[]"),
    (7, "Blank Slate", "the of and", "[]", "[]"),
    (8, "Harbor Copy", *NIGHT_HARBOR),
]
CREDITS = [
    (1, "Night Harbor", *NIGHT_HARBOR_PEOPLE),
    (
        2,
        "Harbor Lights",
        names_json("Ada Stone", "Jean-Luc Roy"),
        crew_json(GUS, ("Eve Marsh", "Director")),
    ),
    (3, "Lost Reel", names_json("Ben Cole"), crew_json(GUS)),
    (4, "Star Orchard", names_json("Di Ray"), crew_json(("Hal Finch", "Art Director"))),
    (5, "Twin", names_json("Di Ray", "Cy Park"), crew_json(GUS)),
    (6, "Twin", names_json("Ada Wells"), crew_json(("Ivy Lund", "Director"))),
    (7, "Blank Slate", "[]", "[]"),
    (8, "Harbor Copy", *NIGHT_HARBOR_PEOPLE),
]
STOP_WORDS = [
    (word, name)
    for word in "a an and in of on the".split()
    for name in ("short", "long")
]


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    write_tables(data_dir, movies=MOVIES, credits=CREDITS, stop_words=STOP_WORDS)
    return Workspace(spark, data_dir)


@pytest.fixture(scope="module")
def vectors(workspace):
    return workspace.for_each(
        RECIPES.values(), lambda recipe: materialize(workspace.vectors(recipe))
    )


def test_hashed_tfidf_weights_match_spark_ml(workspace):
    tokens_df = workspace.tokens(PLOT_HASHED).select("id", "movie_id", "tokens")
    tf_df = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=7).transform(
        tokens_df
    )
    tfidf_df = IDF(inputCol="tf", outputCol="weights").fit(tf_df).transform(tf_df)
    expected = [
        (row.id, row.movie_id, *entry)
        for row in tfidf_df.collect()
        for entry in zip(row.weights.indices, row.weights.values)
    ]
    weighting = HashedTfIdf(buckets=7)
    counts_df = weighting.count(tokens_df)
    weights_df = weighting.weigh(
        postings_of(counts_df, "counts", "tf"), weighting.fit(counts_df)
    )
    assert_same_rows(weights_df.select("id", "movie_id", "term", "weight"), expected)


def test_vocabulary_below_cap_matches_spark_ml(workspace):
    vectorizer_model = CountVectorizer(inputCol="tokens").fit(
        workspace.tokens(METADATA_CAPPED)
    )
    vocabulary = {row.term for row in workspace.model(METADATA_CAPPED).collect()}
    assert vocabulary == set(vectorizer_model.vocabulary)


@pytest.mark.parametrize("partitions", [1, 3])
def test_vocabulary_cap_breaks_ties_by_code_point(spark, partitions):
    tokens_df = spark.createDataFrame(
        enumerate([["a", "z", "y"], ["a", "b", "b"], ["a", "c"], ["é"]]),
        "n int, tokens array<string>",
    )
    weighting = CappedCounts(size=3)
    counts_df = weighting.count(tokens_df.repartition(partitions))
    assert rows_of(weighting.fit(counts_df)) == [
        (0, "a", 3, 3),
        (1, "b", 2, 1),
        (2, "c", 1, 1),
    ]
    terms_by_row = {
        row.n: sorted(row.vector) for row in weighting.vectors(counts_df).collect()
    }
    assert terms_by_row == {0: ["a"], 1: ["a", "b"], 2: ["a", "c"], 3: []}


def test_missing_stop_word_table_raises_unless_spark_list_is_used(spark, tmp_path):
    add_parquet_file(tmp_path, "movies", MOVIES[:1])
    add_parquet_file(tmp_path, "credits", CREDITS[:1])
    with pytest.raises(FileNotFoundError, match="no stop words"):
        Workspace(spark, tmp_path).tokens(PLOT_HASHED)
    tokens = (
        Workspace(spark, tmp_path, stop_words="english")
        .tokens(PLOT_HASHED)
        .first()
        .tokens
    )
    assert tokens == ["detective", "hunts", "smuggler", "harbor."]
