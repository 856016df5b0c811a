"""Test column functions on edge cases and for parity with Spark ML and plain Python."""

from __future__ import annotations

import re
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import lower, unix_seconds

from filmkin.functions import instants, json_cells, names, text, vectors
from filmkin.functions.sql_text import string_literal
from filmkin.operators.catalog import normalize_columns

TEXTS = st.lists(st.text("aB é_9.'-\t\n\x0b\x0c\r\xa0ЖΣİ🎬", max_size=12), min_size=30)
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate_column(spark, column, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


# The malformed JSON in these tests is synthetic.
JSON_CASES = [
    ('[{"name": "A"}, {"id": 1, "name": ""}, {"name": "A"}]', ["A", "", "A"], None),
    ('[{"name": "Zo\\u00eb", "extra": {"name": "inner"}}]', ["Zoë"], None),
    (" [ ] ", [], None),
    (None, [], None),
    (
        '[{"id": 1}, {"name": null}, {"Name": "B"}, {"name": "C"}]',
        ["C"],
        "missing_name",
    ),
    ('[1, "text", null, [{"name": "nested"}], {"name": "D"}]', ["D"], "missing_name"),
    ('{"name": "bare"}', [], "not_json_array"),
    ('[{"name": "cut"}', [], "not_json_array"),
    ('[{"name": "trailing"}] x', [], "not_json_array"),
    ('[{"name": "twice"}], []', [], "not_json_array"),
    ('[{"name": "comma"},]', [], "not_json_array"),
    ("[{'name': 'quotes'}]", [], "not_json_array"),
    ("null", [], "not_json_array"),
    ("", [], "not_json_array"),
]


def test_extracts_json_names_and_reports_errors(spark):
    json_strings, expected_names, expected_errors = map(list, zip(*JSON_CASES))
    assert evaluate_column(spark, json_cells.names("x"), json_strings) == expected_names
    assert (
        evaluate_column(spark, json_cells.json_array_error("x"), json_strings)
        == expected_errors
    )


def test_job_filter_requires_exact_match(spark):
    crew = (
        '[{"name": "A", "job": "Art Director"}, {"name": "B", "job": "Director"},'
        ' {"name": "C", "job": "director"}, {"name": "D"}, {"name": "E", "job": "Director"}]'
    )
    directors = json_cells.extract_names_by_job("x", "Director")
    assert evaluate_column(spark, directors, [crew, "[]"]) == [["B", "E"], []]
    assert evaluate_column(
        spark, names.first_name_or_null(directors), [crew, "[]"]
    ) == ["B", None]
    assert evaluate_column(
        spark, json_cells.json_array_error("x", ["name", "job"]), [crew]
    ) == ["missing_job"]


def test_name_normalization_lowercases_and_removes_only_ascii_spaces(spark):
    df = spark.createDataFrame(
        [(["Jean-Luc Roy", None, "A\xa0B"], " Di RAY "), (None, None)],
        "many array<string>, one string",
    )
    assert normalize_columns(df, ["many", "one"]).collect() == [
        (["jean-lucroy", "a\xa0b"], "diray"),
        ([], ""),
    ]
    assert evaluate_column(spark, names.wrap_in_array("x"), ["A", None]) == [["A"], []]


@few_examples
@given(texts=TEXTS)
def test_tokenization_matches_spark_ml_and_python(spark, texts):
    stop_words = ["A", "é", "'"]
    df = Tokenizer(inputCol="x", outputCol="ml").transform(
        spark.createDataFrame(
            [(value,) for value in [*texts, "", "  ", " a  b "]], "x string"
        )
    )
    df = StopWordsRemover(
        inputCol="ml", outputCol="ml_kept", stopWords=stop_words
    ).transform(df)
    for row in df.withColumns(
        {
            "tokens": text.whitespace_tokens("x"),
            "kept": text.remove_stop_words("ml", stop_words),
            "counts": text.token_counts("ml"),
            "words": text.word_tokens("x"),
            "written": text.split_on_whitespace("x"),
            "lower": lower("x"),
        }
    ).collect():
        assert (row.tokens, row.kept) == (row.ml, row.ml_kept)
        assert row.counts == Counter(row.ml)
        assert row.words == re.findall(r"\w{2,}", row.lower)
        assert row.written == row.x.split()


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "${spark.app.name}", "", "%_\n🎬"]
)
def test_string_literals_round_trip_through_sql_parser(spark, value):
    assert spark.sql(f"SELECT {string_literal(value)}").first()[0] == value


def test_zero_norm_vectors_score_zero(spark):
    df = spark.createDataFrame(
        [({"a": 3.0, "b": 4.0}, {"a": 1.0}), ({"a": 0.0}, {"a": 1.0}), ({}, {})],
        "p map<string, double>, q map<string, double>",
    )
    normalized_df = df.withColumn("p", vectors.l2_normalize("p"))
    assert [
        row[0] for row in normalized_df.select(vectors.dot("p", "q")).collect()
    ] == [0.6, 0, 0]


@pytest.mark.parametrize("length", [6, 3000])
def test_dot_and_elementwise_products_for_short_and_long_vectors(spark, length):
    left, right = ({f"t{n}": n for n in range(0, length, step)} for step in (2, 3))
    df = spark.createDataFrame(
        [(left, right)], "p map<string, long>, q map<string, long>"
    )
    dot_product, products = df.select(
        vectors.dot("p", "q"), vectors.elementwise_products("p", "q")
    ).first()
    assert dict(products) == {f"t{n}": n * n for n in range(0, length, 6)}
    assert dot_product == sum(dict(products).values())


def test_score_rounding_ignores_floating_point_error_at_midpoint(spark):
    scores = [13 / 128 - 1e-16, 13 / 128 + 1e-16, 0.1015624, -0.0000004]
    assert evaluate_column(spark, vectors.to_fixed_point("x"), scores, "double") == [
        101563,
        101563,
        101562,
        0,
    ]


def test_day_and_hour_truncation_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    days = evaluate_column(spark, instants.utc_day("x"), timestamps, "timestamp")
    hours = evaluate_column(
        spark, unix_seconds(instants.utc_hour_start("x")), timestamps, "timestamp"
    )
    assert days == [date(2025, 3, 1), date(1969, 12, 31)]
    assert hours == [timestamps[0].timestamp() - 3599, -3600]
