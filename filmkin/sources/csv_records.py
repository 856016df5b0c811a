"""Split CSV files into records in parallel, even when quoted cells contain line breaks.

Each input split is scanned as lines. A line ends a record unless it ends inside quotes, which is
tracked with a running count of the lines that open or close a quoted cell. A task can't know
whether its split starts outside quotes (state 0) or inside them (state 1), so it computes both.
One row per split then resolves the actual state, and only fragmented records are shuffled for
reassembly.

This requires materializing the records, which can be skipped if no cell contains a line break.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
)

from filmkin.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_RECORD_BYTES = 256 << 20

# A quote is only special at the start of a cell. Anywhere else, as in 5" nail, it is a literal.
_QUOTED_TEXT = r'(?:[^"]|"")*'
_UNQUOTED_TEXT = r'(?:[^",][^,]*)?'
_UNCLOSED_QUOTE = rf'(?:(?:"{_QUOTED_TEXT}")?{_UNQUOTED_TEXT},)*"{_QUOTED_TEXT}'
# Match a line that ends inside quotes, given that it starts outside or inside them, respectively.
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_UNCLOSED_QUOTE}$",
    f'^{_QUOTED_TEXT}(?:"{_UNQUOTED_TEXT},{_UNCLOSED_QUOTE})?$',
)
# Match a line that starts and ends outside quotes, written to avoid recursion in JVM regexes.
_COMPLETE_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+'
_COMPLETE_RECORD = rf"\A{_COMPLETE_CELL}(?:,{_COMPLETE_CELL})*+\z"
_STRIP_TRAILING_CR_SQL = r"if(endswith(_raw, '\r'), left(_raw, length(_raw) - 1), _raw)"
_UNQUOTED_CR = r'\A(?:[^"\r]++|"[^"]*+")*+\r'

# For each initial quote state, `start_*` is the line where the run's record starts (-1 if it
# starts in an earlier split) and `closes_*` is whether the run ends that record.
_LINE_RUN_COLUMNS = {
    "_file": "string",
    "split": "long",
    "line": "long",
    "text": "binary",
    "leads": "boolean",
    "trails": "boolean",
    "start_0": "long",
    "closes_0": "boolean",
    "start_1": "long",
    "closes_1": "boolean",
}
_OPEN_RECORDS_SCHEMA = "_file string, split long, open_split long, open_line long"


class CsvRecords(NamedTuple):
    """All non-blank records, and the first record of each file, as (_file, _place, _raw)."""

    rows: DataFrame
    firsts: DataFrame


def read_records(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    max_bytes: int = MAX_RECORD_BYTES,
) -> CsvRecords:
    """Return the raw records under `path`, without line terminators. The files are read once.

    Unless `line_end` is given, lines end in LF or CRLF, or in a bare CR if the file's first line
    does. A quote left open for more than `max_bytes` raises an error, since it would consume the
    rest of the file.
    """
    if line_end:
        return _extract_first_records(
            _assemble_records(spark, path, line_end, max_bytes)
        )
    without_cr = expr(_STRIP_TRAILING_CR_SQL)
    lf_records = _extract_first_records(
        _assemble_records(spark, path, "\n", max_bytes).withColumn("_raw", without_cr)
    )
    cr_files = lf_records.firsts.where(col("_raw").rlike(_UNQUOTED_CR))
    if cr_files.isEmpty():
        return lf_records
    return CsvRecords._make(
        lf_df.join(cr_files, "_file", "left_anti").union(
            cr_df.join(cr_files, "_file", "left_semi")
        )
        for lf_df, cr_df in zip(lf_records, read_records(spark, path, "\r", max_bytes))
    )


def read_records_unordered(
    spark: SparkSession, path: str, line_end: str | None = None
) -> CsvRecords:
    """Like `read_records`, but omit the `_place` column from `rows`.

    If every line is a complete record, `rows` is a plain file scan with no Python UDF or
    materialization. The check short-circuits at the first incomplete line.
    """
    lines = _lines(spark, path, line_end or "\n").selectExpr(
        "_file", "split", "make_valid_utf8(value) AS _raw"
    )
    if not line_end:
        lines = lines.withColumn("_raw", expr(_STRIP_TRAILING_CR_SQL))
    is_complete = col("_raw").rlike(_COMPLETE_RECORD) & ~col("_raw").contains("\r")
    if lines.where(~is_complete).isEmpty():
        # The IDs increase within a split, which is enough to find each file's first line.
        position_sql = "array(split, monotonically_increasing_id()) AS _place"
        records = _extract_first_records(
            lines.selectExpr("_file", position_sql, "_raw", "true AS leads")
        )
    else:
        records = read_records(spark, path, line_end)
    return records._replace(rows=records.rows.drop("_place"))


def _lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    return spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS _file", "_metadata.file_block_start AS split", "value"
    )


def _extract_first_records(records: DataFrame) -> CsvRecords:
    non_blank_df = records.where("_raw != ''")
    first_record = F.min(struct("_place", "_raw")).alias("first")
    first_records = (
        non_blank_df.where("leads")
        .groupBy("_file")
        .agg(first_record)
        .select("_file", "first.*")
    )
    return CsvRecords(non_blank_df.drop("leads"), materialize(first_records))


def _assemble_records(
    spark: SparkSession, path: str, line_end: str, max_bytes: int
) -> DataFrame:
    """Return (_file, _place, _raw, leads), where `leads` flags candidates for a file's first record."""
    lines = _lines(spark, path, line_end).selectExpr(
        "_file", "split", "binary(value) AS text"
    )
    schema = ", ".join(map(" ".join, _LINE_RUN_COLUMNS.items()))
    runs = materialize(
        lines.mapInArrow(
            lambda batches: _build_line_runs(batches, line_end.encode()), schema
        ).selectExpr("* EXCEPT (text)", "make_valid_utf8(string(text)) AS _raw")
    )
    last_runs = runs.where("trails").drop("_raw").groupBy("_file")
    open_records = materialize(
        last_runs.applyInArrow(_find_open_records, _OPEN_RECORDS_SCHEMA)
    )

    resolved_runs = runs.join(open_records, ["_file", "split"], "left").selectExpr(
        "*",
        "if(open_split IS NULL, start_0, start_1) AS start",
        "start = line AND if(open_split IS NULL, closes_0, closes_1) AS is_whole",
        "if(start < 0, array(open_split, open_line), array(split, start)) AS _place",
    )
    record_bytes = F.sum(octet_length("_raw")).over(
        Window.partitionBy("_file", "_place")
    )
    error_message = concat(
        "_file", lit(f": a quote stays open for over {max_bytes} bytes")
    )
    fragments = sort_array(collect_list(struct("split", "line", "_raw")))["_raw"]
    reassembled_df = materialize(
        resolved_runs.where("NOT is_whole")
        .withColumn("size", record_bytes)
        .where(assert_true(col("size") <= max_bytes, error_message).isNull())
        .groupBy("_file", "_place")
        .agg(
            array_join(fragments, line_end).alias("_raw"), F.max("leads").alias("leads")
        )
    )
    return (
        resolved_runs.where("is_whole")
        .select(reassembled_df.columns)
        .union(reassembled_df)
    )


def _build_line_runs(
    batches: Iterator[pa.RecordBatch], line_end: bytes
) -> Iterator[pa.RecordBatch]:
    """Group consecutive lines into runs that contain no record boundary in either quote state.

    The output batches have the columns in `_LINE_RUN_COLUMNS`.
    """
    for _, split_batches in groupby(
        _slice_batches_by_split(batches), lambda b: (b["_file"][0], b["split"][0])
    ):
        n_lines = 0
        initial_starts = [0, -1]
        n_non_blank = 0
        for batch in split_batches:
            lines = batch["text"]
            line_numbers = n_lines + np.arange(len(batch) + 1)
            starts_by_state = list(
                _find_record_starts(lines, line_numbers, initial_starts)
            )
            is_boundary = (starts_by_state[0] == line_numbers) | (
                starts_by_state[1] == line_numbers
            )
            is_boundary[[0, -1]] = True
            offsets = np.flatnonzero(is_boundary).astype(np.int32)
            run_starts, run_ends = offsets[:-1], offsets[1:]

            is_non_blank = ~np.array(pc.is_in(lines, pa.array([b"", b"\r"])))
            non_blank_before = n_non_blank + np.cumsum(np.append(0, is_non_blank))
            columns = [
                *batch.select(["_file", "split"]).take(run_starts).columns,
                line_numbers[run_starts],
                pc.binary_join(pa.ListArray.from_arrays(offsets, lines), line_end),
                non_blank_before[run_starts] == 0,
                run_ends == len(batch),
            ]
            for record_starts in starts_by_state:
                columns += [
                    record_starts[run_starts],
                    record_starts[run_ends] == line_numbers[run_ends],
                ]
            yield pa.record_batch(columns, list(_LINE_RUN_COLUMNS))
            n_lines = line_numbers[-1]
            initial_starts = [s[-1] for s in starts_by_state]
            n_non_blank = non_blank_before[-1]


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        change_masks = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("_file", "split")
        )
        offsets = [0, *np.flatnonzero(pc.or_(*change_masks)) + 1, len(batch)]
        yield from (batch[start:stop] for start, stop in pairwise(offsets))


def _find_record_starts(
    lines: pa.Array, line_numbers: np.ndarray, initial_starts: list[int]
) -> Iterator[np.ndarray]:
    """For each initial quote state, yield the line number at which each line's record starts.

    Each array has one extra entry for the line after the last. Most lines end in the same quote
    state however they start, and the running count resets at each of those lines.
    """
    opens_quote, stays_quoted = (
        np.array(pc.match_substring_regex(lines, p)) for p in _ENDS_IN_QUOTES_PATTERNS
    )
    running_counts = np.cumsum(opens_quote)
    for start in initial_starts:
        starts_in_quotes = int(start < line_numbers[0])
        baselines = np.maximum.accumulate(
            np.where(
                opens_quote == stays_quoted,
                running_counts - opens_quote,
                -starts_in_quotes,
            )
        )
        next_starts = np.where(
            (running_counts - baselines) % 2 == 0, line_numbers[1:], start
        )
        yield np.maximum.accumulate(np.append(start, next_starts))


def _find_open_records(last_runs: pa.Table) -> pa.Table:
    """Return one file's splits that start inside quotes, with the open record's start position."""
    last_run_by_split = {
        run["split"]: run for run in last_runs.sort_by("line").to_pylist()
    }
    open_records, open_position = [], None
    for split, run in sorted(last_run_by_split.items()):
        quote_state = int(open_position is not None)
        if open_position:
            open_records.append((split, *open_position))
        if run[f"closes_{quote_state}"]:
            open_position = None
        elif run[f"start_{quote_state}"] >= 0:
            open_position = split, run[f"start_{quote_state}"]
    columns = np.array(open_records, np.int64).reshape(-1, 3).T
    names = ["_file", "split", "open_split", "open_line"]
    return pa.table([last_runs["_file"][: len(open_records)], *columns], names)
