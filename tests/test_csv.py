"""Test CSV ingestion. The malformed records are synthetic."""

from __future__ import annotations

import csv
from datetime import date

import pandas as pd
import pytest

from filmkin.plans import ingest, steps
from filmkin.recipes import RECIPES
from filmkin.sources.csv_files import MAX_FIELDS, NULL_MARKERS, read_csv
from filmkin.sources.schemas import SchemaError
from filmkin.sources.table import Table
from tests.support import assert_same_rows, names_json, rows_of, write_tables


def write_csv(path, records):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(records)
    return str(path)


def test_every_non_header_record_is_loaded_or_quarantined(spark, tmp_path):
    long_plot = 'a "quoted",\r\nline \\ ' * 100_000
    leap_day = date(2020, 2, 29)
    valid_records = {
        '1,"' + long_plot.replace('"', '""') + '",,,,,,': (1, long_plot, *[None] * 6),
        '"-2", NA,"NA","",[],en,2020-02-29,1e1': (
            -2,
            " NA",
            None,
            None,
            "[]",
            "en",
            leap_day,
            10.0,
        ),
        "#N/A,,,,,,,": (None,) * 8,
    }
    malformed_records = {
        "": "field_count",
        " ": "field_count",
        '3,"a,b",,,,,': "field_count",
        '3,"a,""b",,,,,,,surplus': "field_count",
        "3,,,,,,,,,": "field_count",
        "3" + ",x" * 21_000: "field_count",
        "3" + "," * (MAX_FIELDS - 2): "field_count",
        "3" + "," * MAX_FIELDS: "field_count",
        '4,"never closed,,,,,,': "broken_quoting",
        '"5 ",,,,,,,': "bad_id",
        "5.0,,,,,,,": "bad_id",
        "6,,,,,,2021-02-29,": "bad_release_date",
        "6,,,,,,2021,": "bad_release_date",
        "7,,,,,,,7d": "bad_vote_average",
    }
    header = (
        "id,title,overview,genres,keywords,original_language,release_date,vote_average"
    )
    raw_records = [header, *malformed_records, *valid_records, header, *valid_records]
    data_dir = write_tables(
        tmp_path, movies_csv=[(n, "one.csv", raw) for n, raw in enumerate(raw_records)]
    )
    for _ in range(2):
        movies_df = ingest.ingest_movies_csv(spark, data_dir, out_dir=f"{data_dir}/out")
    assert_same_rows(movies_df, 2 * list(valid_records.values()))
    assert_same_rows(
        Table(spark, f"{data_dir}/out/movies").read(), 2 * list(valid_records.values())
    )
    assert_same_rows(
        Table(spark, f"{data_dir}/out/movies_malformed").read(),
        malformed_records.items(),
    )


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    drama = names_json("Drama")
    movies_path = write_csv(
        tmp_path / "movies.csv",
        [
            ["budget", "genres", "id", "keywords", "original_language", "overview"]
            + ["release_date", "title", "vote_average"],
            [10, drama, 1, "[]", "en", "harbor\nnight", "2001-01-01", "First", 6.5],
            [20, drama, 2, "[]", "en", "harbor, harbor", "", "Second", ""],
            [30, "[]", 3, "[]", "en", "orbit", "", "Third", ""],
            [40, drama, 4, "[]", "en", "harbor", "", "Disputed", ""],
            [40, drama, 4, "[]", "en", "night", "", "Disputed", ""],
            [50, drama, "", "[]", "en", "harbor", "", "Second", ""],
        ],
    )
    titles = enumerate(["First", "Second", "Third", "Disputed"], start=1)
    credits_path = write_csv(
        tmp_path / "credits.csv",
        [
            ["movie_id", "title", "cast", "crew"],
            *([*film, "[]", "[]"] for film in titles),
        ],
    )
    data_dir = write_tables(tmp_path)
    out_dir = tmp_path / "out"
    recommendations_df = ingest.recommend_from_csv(
        spark,
        data_dir,
        title="First",
        movies_dir=movies_path,
        credits_dir=credits_path,
        out_dir=out_dir,
    )
    assert rows_of(
        recommendations_df.selectExpr("recipe", "rank", "title", "similarity > 0")
    ) == [
        (recipe, *entry)
        for recipe in ("metadata_capped", "plot_hashed")
        for entry in ((1, "Second", True), (2, "Third", False))
    ]
    quarantined_df = (
        Table(spark, f"{out_dir}/movies_bad_ids").read().select("id", "reason")
    )
    assert rows_of(quarantined_df) == [
        (4, "conflicting_id"),
        (4, "conflicting_id"),
        (None, "null_id"),
    ]
    with pytest.raises(SchemaError, match="overview"):
        ingest.ingest_movies_csv(spark, data_dir, csv_dir=credits_path)


def test_type_and_null_inference_matches_pandas(spark, tmp_path):
    records = [
        ["whole", "decimal", "odd name"],
        [1, 2, 'say "hi",\nthen'],
        [-3, 0.5, "7"],
    ]
    path = write_csv(tmp_path / "any.csv", records + [[5, m, m] for m in NULL_MARKERS])
    df = read_csv(spark, path)
    assert df.dtypes == [
        ("whole", "bigint"),
        ("decimal", "double"),
        ("odd name", "string"),
    ]
    pandas_df = pd.read_csv(path).astype(object)
    assert_same_rows(df, pandas_df.where(pandas_df.notna(), None).values.tolist())
    assert_same_rows(
        steps.null_counts(spark, tmp_path, table="any.csv"),
        pandas_df.isna().sum().items(),
    )


def test_files_with_different_headers_load_together(spark, tmp_path):
    csv_dir = tmp_path / "files"
    csv_dir.mkdir()
    wide_row = [9, *"x" * 21_000]
    write_csv(
        csv_dir / "a.csv",
        [["movie_id", "title", "cast", "crew"], wide_row, [1, "A", "ca", "cr"]],
    )
    other_header = ["crew", "a,b", "cast", "title", "movie_id"]
    write_csv(csv_dir / "b.csv", [other_header, ["CR", 0, "CA", "B", 2]])
    credits_df = ingest.ingest_credits_csv(
        spark, tmp_path, csv_dir=str(csv_dir), out_dir=tmp_path
    )
    assert rows_of(credits_df) == [(1, "A", "ca", "cr"), (2, "B", "CA", "CR")]
    assert Table(spark, f"{tmp_path}/credits_malformed").read().count() == 1


def test_all_recipes_run_with_only_required_columns(spark, tmp_path):
    plots = {
        1: ("the harbor", "Crime"),
        2: ("the orbit", "Drama"),
        3: ("a harbor", "Crime"),
    }
    movies = [
        [n, f"Film {n}", plot, names_json(genre), "[]"]
        for n, (plot, genre) in plots.items()
    ]
    credits = [[n, f"Film {n}", "[]", "[]"] for n in plots]
    input_paths = {
        "movies_dir": write_csv(
            tmp_path / "m.csv",
            [["id", "title", "overview", "genres", "keywords"], *movies],
        ),
        "credits_dir": write_csv(
            tmp_path / "c.csv", [["movie_id", "title", "cast", "crew"], *credits]
        ),
    }
    options = {"title": "Film 1", "count": 1, "recipes": list(RECIPES), **input_paths}
    with pytest.raises(FileNotFoundError, match="no stop words"):
        ingest.recommend_from_csv(spark, tmp_path, **options)
    recommendations_df = ingest.recommend_from_csv(
        spark, tmp_path, stop_words="english", **options
    )
    assert rows_of(recommendations_df.select("recipe", "id")) == [
        (name, 3) for name in sorted(RECIPES)
    ]


def test_raw_records_are_parsed_with_their_source_file_header(spark, tmp_path):
    movie_files = {
        "a": [
            "title,id,genres,keywords,overview",
            "A,1,[],[],red sky",
            "C,3,[],[],one",
            "D,x,,,",
        ],
        "b": [
            'id,"title",overview,genres,keywords,release_date',
            "2,B,red,[],[],soon",
            "4,short",
        ],
        "c": [
            "id,title,overview,genres,keywords,note",
            "2,B,red,[],[],again",
            "3,C,two,[],[],",
        ],
        "d": ["id,title,title,overview,genres,keywords", "5,A,A,red,[],[]"],
        "e": ['id,"title', "6,A"],
    }
    movies = [(name, line) for name, lines in movie_files.items() for line in lines]
    credits = ["crew,cast_list,title,movie_id", "[],[],A,1", "[],[],B,2", "[],[],C,3"]
    data_dir = write_tables(
        tmp_path,
        movies_csv=[(n, *record) for n, record in enumerate(movies)][::-1],
        credits_csv=[(n, "a", line) for n, line in enumerate(credits)],
    )
    neighbors_df = ingest.neighbors_from_csv(
        spark, data_dir, recipes=["combined"], out_dir=tmp_path
    )
    expected = [("A", 1, 2, 2, "B", 0.5**0.5), ("B", 1, 1, 1, "A", 0.5**0.5)]
    assert_same_rows(neighbors_df.drop("recipe"), expected)
    assert rows_of(Table(spark, f"{tmp_path}/movies_malformed").read()) == [
        ("4,short", "field_count"),
        ("5,A,A,red,[],[]", "bad_header"),
        ("6,A", "bad_header"),
        ("D,x,,,", "bad_id"),
        (movie_files["d"][0], "bad_header"),
    ]
