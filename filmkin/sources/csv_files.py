"""Read and write CSV files, handling quoted commas, line breaks, escaped quotes and null markers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from filmkin.functions.sql_text import (
    identifier,
    format_string_literals,
    string_literal,
)
from filmkin.operators.joins import prepare_lookup_join
from filmkin.sources.csv_records import read_records, read_records_unordered
from filmkin.sources.schemas import SchemaError
from filmkin.sources.scratch import materialize

# Cell values that are read as null, in addition to the empty string.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maps CSV header names to table column names where they differ.
FIELD_ALIASES = {"cast": "cast_list"}
MAX_FIELDS = 1 << 20

# Patterns a cell must match to be cast; a cast alone would also accept padding and partial dates.
_CELL_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

_QUOTED_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_VALID_CELL_PATTERN = rf'(?:{_QUOTED_CELL_PATTERN}|(?!")[^,\n]*+)'
_RECORD_PATTERN = rf"{_VALID_CELL_PATTERN}(?:,{_VALID_CELL_PATTERN})*+"
_LENIENT_CELL_PATTERN = rf"(?:{_QUOTED_CELL_PATTERN})?+[^,]*+"


class CsvReadResult(NamedTuple):
    """Typed rows, plus the malformed records as (raw_text, reason)."""

    rows: DataFrame
    malformed: DataFrame


def write_csv_records(
    records: DataFrame, output_dir: str, records_per_file: int = 100_000
) -> DataFrame:
    """Write the `csv_text` of `records` as CSV files and return the rejected records.

    Output files are split by record count, regardless of source file. A record with broken quoting
    would absorb the records after it, and an empty one would be lost on read. These, and records
    with `MAX_FIELDS` fields or more, are returned as (raw_text, reason) instead of being written.
    """
    validated_df = _with_parse_errors(records).select("raw_text", "reason")
    valid_df = validated_df.where("reason IS NULL").select("raw_text")
    valid_df.write.option("maxRecordsPerFile", records_per_file).text(output_dir)
    return validated_df.where("reason IS NOT NULL")


def write_csv_with_headers(
    records: DataFrame, output_dir: str, records_per_file: int = 100_000
) -> DataFrame:
    """Like `write_csv_records`, but treat each source file's lowest `record_id` as its header.

    Records are grouped by header, and every output file starts with its group's header.
    """
    headers = _with_parse_errors(
        records.groupBy("file_name").agg(
            F.min("record_id").alias("header_id"),
            expr("min_by(csv_text, record_id) AS csv_text"),
        )
    ).selectExpr(
        "file_name", "header_id", "if(reason IS NULL, raw_text, NULL) AS header"
    )
    data_records = materialize(
        _with_parse_errors(records)
        .join(prepare_lookup_join(headers), "file_name")
        .where("record_id != header_id")
        .selectExpr(
            "record_id",
            "raw_text",
            "header",
            "if(header IS NULL, 'bad_header', reason) AS reason",
        )
    )
    valid_df = data_records.where("reason IS NULL")
    file_counts = valid_df.groupBy("header").agg(
        expr(f"ceil(count(*) / {records_per_file}) AS n_files")
    )
    header_lines = file_counts.selectExpr(
        "header",
        "explode(sequence(0L, n_files - 1)) AS number",
        "0 AS place",
        "header AS raw_text",
    )
    data_lines = valid_df.join(prepare_lookup_join(file_counts), "header").selectExpr(
        "header", "pmod(xxhash64(record_id), n_files)", "1", "raw_text"
    )
    lines = header_lines.union(data_lines).withColumn(
        "file", xxhash64("header", "number")
    )
    sorted_lines = lines.repartition("file").sortWithinPartitions("file", "place")
    sorted_lines.select("file", "raw_text").write.partitionBy("file").text(output_dir)
    return data_records.where("reason IS NOT NULL").select("raw_text", "reason")


def read_csv_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: Sequence[str] | None = None,
    line_end: str | None = None,
    strict: bool = True,
) -> CsvReadResult:
    """Read the columns of `schema` from CSV files, returning malformed records separately.

    Each file's first record is its header, unless `header` is given for all files. Extra fields
    are ignored, and repeated header records are skipped. If a header doesn't contain each column
    exactly once, `SchemaError` is raised when `strict`; otherwise that file's records are marked
    malformed. `line_end` is detected unless given. Large files are read in parallel.
    """
    records, first_records = read_records_unordered(spark, path, line_end)
    if header:
        records = records.withColumn("_header", lit(list(header)))
    else:
        headers = _parse_headers(first_records).withColumn(
            "_header", expr(_apply_aliases_sql("_header"))
        )
        if strict:
            _require_columns(headers, schema.names)
        records = records.join(headers, "_file")

    is_well_formed = (
        rf"_raw RLIKE r'\A{_RECORD_PATTERN}\z' AND size(_cells) = size(_header)"
    )
    aliased_cells = _apply_aliases_sql(
        f"array({', '.join(map(identifier, schema.names))})"
    )
    # Check one cell first, so that most records short-circuit before the other cells are unquoted.
    first_column = schema.names[0]
    may_be_header = f"{identifier(first_column)} IN ({format_string_literals([first_column, *FIELD_ALIASES])})"
    error_exprs = [
        f"if(size({_invalid_columns_sql(schema.names)}) > 0, 'bad_header', NULL)",
        f"if({is_well_formed}, NULL, 'field_count')",
        f"if({may_be_header} AND {aliased_cells} <=> array({format_string_literals(schema.names)}), 'header', NULL)",
        *(
            f"if({_nullable_text_sql(f.name)} IS NOT NULL AND {_safe_cast_sql(f)} IS NULL, 'bad_{f.name}', NULL)"
            for f in schema
            if f.dataType != StringType()
        ),
    ]
    cells = _with_cells(records, schema.names)
    validated_df = cells.withColumn("_fault", coalesce(*map(expr, error_exprs)))
    malformed_df = validated_df.where("_fault != 'header'").selectExpr("_raw", "_fault")
    return CsvReadResult(
        _cast_to_schema(validated_df.where("_fault IS NULL"), schema),
        malformed_df.toDF("raw_text", "reason"),
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files by header name; cells that can't be cast to their column's type become null.

    If `schema` is given, its columns are selected by name, in any file order. Otherwise each
    column is inferred as the narrowest of bigint, double and string that fits all its values.
    Large files are read in parallel.
    """
    records, first_records = read_records(spark, path)
    unique_names_sql = """transform(_header, (name, place) -> CASE
        WHEN name = '' THEN concat('_c', place)
        WHEN size(filter(_header, other -> other = name)) > 1 THEN concat(name, place)
        ELSE name END)"""
    headers = _parse_headers(first_records).withColumn(
        "_header", expr(unique_names_sql)
    )
    header_rows = [] if schema else headers.orderBy("_file").take(1)
    if not (schema or header_rows):
        raise SchemaError(f"{path}: there is no header")
    columns = schema.names if schema else header_rows[0]._header
    _require_columns(headers, columns)
    data_records = records.join(headers, "_file").where("_place != _header_place")
    cells = _with_cells(data_records, columns).select(*map(identifier, columns))
    return _cast_to_schema(cells, schema or _infer_schema(cells))


def _with_parse_errors(records: DataFrame) -> DataFrame:
    reason_sql = rf"""CASE
        WHEN raw_text = '' THEN 'field_count'
        WHEN raw_text NOT RLIKE r'\A{_RECORD_PATTERN}\z' THEN 'broken_quoting'
        WHEN length(raw_text) >= {MAX_FIELDS - 1} AND {_field_count_sql("raw_text")} >= {MAX_FIELDS}
            THEN 'field_count' END"""
    return records.withColumnRenamed("csv_text", "raw_text").withColumn(
        "reason", expr(reason_sql)
    )


def _parse_headers(first_records: DataFrame) -> DataFrame:
    """Parse each file's first record into (_file, _header_place, _header)."""
    names_sql = f"transform({_split_cells_sql('_raw')}, cell -> {_unquote_sql('cell')})"
    return first_records.selectExpr(
        "_file", "_place AS _header_place", f"{names_sql} AS _header"
    )


def _require_columns(headers: DataFrame, columns: Sequence[str]) -> None:
    invalid_df = headers.selectExpr(
        "_file", f"{_invalid_columns_sql(columns)} AS names"
    ).where("size(names) > 0")
    if invalid_row := invalid_df.first():
        raise SchemaError(
            f"{invalid_row._file}: the header must name {', '.join(invalid_row.names)} once"
        )


def _with_cells(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the raw `_cells` array and the unquoted value of each of `columns`, located by `_header`."""
    # Wrap the split in a generator so it is evaluated once, not again by every filter on a cell.
    split_df = records.withColumn(
        "_cells", expr(f"explode(array({_split_cells_sql('_raw')}))")
    )
    cell_exprs = (
        _unquote_sql(f"get(_cells, int({_header_position_sql(name)}) - 1)")
        for name in columns
    )
    return split_df.withColumns(dict(zip(columns, map(expr, cell_exprs))))


def _split_cells_sql(record: str) -> str:
    return f"regexp_extract_all(concat(',', {record}), r',({_LENIENT_CELL_PATTERN})')"


def _unquote_sql(cell: str) -> str:
    unquoted = f"""replace(substr({cell}, 2, length({cell}) - 2), '""', '"')"""
    return f"""if({cell} LIKE '"%"', {unquoted}, {cell})"""


def _field_count_sql(record: str) -> str:
    return f"regexp_count(concat(',', {record}), r',{_VALID_CELL_PATTERN}')"


def _apply_aliases_sql(names_sql: str) -> str:
    when_clauses = " ".join(
        f"WHEN n = '{alias}' AND NOT array_contains({names_sql}, '{name}') THEN '{name}'"
        for alias, name in FIELD_ALIASES.items()
    )
    return f"transform({names_sql}, n -> CASE {when_clauses} ELSE n END)"


def _header_position_sql(name: str) -> str:
    return f"array_position(_header, {string_literal(name)})"


def _invalid_columns_sql(columns: Sequence[str]) -> str:
    """Return SQL for the `columns` that are missing from or duplicated in `_header`."""
    names_sql = f"array({format_string_literals(columns)})"
    return f"filter({names_sql}, n -> size(filter(_header, h -> h = n)) != 1)"


def _infer_schema(cells: DataFrame) -> StructType:
    numeric_types = ("bigint", "double")
    type_matches = cells.selectExpr(
        *(
            f"array({', '.join(f'every({_matches_type_sql(name, dtype)})' for dtype in numeric_types)})"
            for name in cells.columns
        )
    ).first()
    inferred_types = (
        numeric_types[matches.index(True)] if True in matches else "string"
        for matches in type_matches
    )
    return StructType.fromDDL(
        ", ".join(
            f"{identifier(name)} {dtype}"
            for name, dtype in zip(cells.columns, inferred_types)
        )
    )


def _cast_to_schema(cells: DataFrame, schema: StructType) -> DataFrame:
    return cells.selectExpr(
        *(f"{_safe_cast_sql(f)} AS {identifier(f.name)}" for f in schema)
    )


def _nullable_text_sql(name: str) -> str:
    return f"if({identifier(name)} IN ('', {format_string_literals(NULL_MARKERS)}), NULL, {identifier(name)})"


def _matches_type_sql(name: str, dtype: str) -> str:
    return rf"{_nullable_text_sql(name)} RLIKE r'\A(?:{_CELL_PATTERNS[dtype]})\z'"


def _safe_cast_sql(field: StructField) -> str:
    dtype = field.dataType.simpleString()
    cast_sql = f"try_cast({_nullable_text_sql(field.name)} AS {dtype})"
    return (
        f"if({_matches_type_sql(field.name, dtype)}, {cast_sql}, NULL)"
        if dtype in _CELL_PATTERNS
        else cast_sql
    )
