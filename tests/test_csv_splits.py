"""Test reading a single CSV file in parallel splits. The malformed records are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException

from filmkin.sources.csv_files import read_csv, read_csv_files
from filmkin.sources.csv_records import read_records
from filmkin.sources.schemas import CREDITS_SCHEMA, SchemaError
from tests.support import get_physical_plan, rows_of

HEADER = "movie_id,title,cast,crew"
# Record-like text in quoted fields and quotes in unquoted fields both break naive quote counting.
QUOTED_FRAGMENTS = [
    "é",
    "😀",
    ",",
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "7,a,b,c\n",
    '"",""',
    "plot " * 9,
]
UNQUOTED_CELLS = ["x", "y z", '5" nail', 'say "hi"', 'odd""']


def split_size_conf(split_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }


def random_csv_records(
    seed: int, count: int, fragments: list[str] = QUOTED_FRAGMENTS
) -> list[str]:
    rng = random.Random(seed)

    def make_field() -> str:
        if rng.random() < 0.4:
            return rng.choice(UNQUOTED_CELLS)
        return '"%s"' % "".join(rng.choices(fragments, k=rng.randint(1, 6)))

    return [
        f"{record_id},{make_field()},{make_field()},{make_field()}"
        for record_id in range(count)
    ]


def reference_parse(text: str) -> list[tuple]:
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return sorted((int(record_id), *fields) for record_id, *fields in records)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_split_read_matches_sequential_parser(spark, settings, tmp_path, line_end):
    multi_split_record = '900,"%s",x,"%s"' % ("line\n" * 2000, "no break " * 900)
    records = [
        "",
        HEADER,
        *random_csv_records(1, 200),
        "",
        multi_split_record,
        *random_csv_records(2, 99),
    ]
    text = line_end.join(records)
    (tmp_path / "one.csv").write_text(text, "utf-8-sig", newline="")
    with settings(
        split_size_conf(2500) | {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        result = read_csv_files(spark, str(tmp_path), CREDITS_SCHEMA)
    assert rows_of(result.rows) == reference_parse(text) and result.malformed.isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("last", ['901,"one line",x,y', '901,5" nail,"two\nlines",y'])
def test_single_line_records_are_read_without_staging(
    spark, settings, tmp_path, line_end, last
):
    single_line_records = random_csv_records(
        4, 400, [part for part in QUOTED_FRAGMENTS if "\n" not in part]
    )
    long_record = '900,"%s",x,y' % ('{""name"": ""x""}, ' * 5000)
    text = line_end.join(["", HEADER, *single_line_records, "", long_record, last])
    (tmp_path / "one.csv").write_text(text, "utf-8-sig", newline="")
    with settings(split_size_conf(9000)):
        result = read_csv_files(spark, str(tmp_path), CREDITS_SCHEMA)
    assert rows_of(result.rows) == reference_parse(text) and result.malformed.isEmpty()
    is_direct_read = any(file.endswith("one.csv") for file in result.rows.inputFiles())
    assert is_direct_read == (line_end != "\r" and "\n" not in last)


def test_tracks_quote_state_across_splits_when_every_line_toggles_it(
    spark, settings, tmp_path
):
    text = "n,text\n" + "".join(f'{record_id},"a\n"\n' for record_id in range(1500))
    (tmp_path / "one.csv").write_text(text)
    with settings(split_size_conf(1013)):
        df = read_csv(spark, str(tmp_path))
    assert rows_of(df) == reference_parse(text)


def test_large_file_is_read_in_parallel_without_shuffle(spark, settings, tmp_path):
    records = [HEADER, *random_csv_records(3, 30_000)]
    (tmp_path / "large.csv").write_text("\n".join(records), "utf-8", newline="")
    with settings(split_size_conf(150_000)):
        result = read_records(spark, str(tmp_path))
    assert len(
        result.rows.inputFiles()
    ) > 10 and "Exchange hash" not in get_physical_plan(result.rows)
    assert [row._raw for row in sorted(result.rows.collect())] == records
    assert [row._raw for row in result.firsts.collect()] == [HEADER]


def test_handles_compressed_empty_and_invalid_utf8_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'n,,text,text\n1,a,"b\nc",d\n'))
    (tmp_path / "b.csv").write_bytes(b"n,,text,text\n2,caf\xe9\n")
    (tmp_path / "c.csv").write_bytes(b"")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["n", "_c1", "text2", "text3"]
    assert rows_of(df) == [(1, "a", "b\nc", "d"), (2, "caf\ufffd", None, None)]
    with pytest.raises(SchemaError, match="no header"):
        read_csv(spark, str(tmp_path / "c.csv"))


def test_unterminated_quote_is_quarantined_or_raises(spark, tmp_path):
    malformed_tail = '2,"open,x,y' + "\n3,a,b,c" * 50
    (tmp_path / "cut.csv").write_text(f"{HEADER}\n1,a,b,c\n{malformed_tail}")
    result = read_csv_files(spark, str(tmp_path), CREDITS_SCHEMA)
    assert list(map(rows_of, result)) == [
        [(1, "a", "b", "c")],
        [(malformed_tail, "field_count")],
    ]
    with pytest.raises(PySparkException, match="cut.csv: a quote stays open"):
        read_records(spark, str(tmp_path), max_bytes=100)
