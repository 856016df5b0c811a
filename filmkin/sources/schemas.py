"""Schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_TEXT = StringType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_FILM_DETAIL_COLUMNS = {
    "title": _TEXT,
    "overview": _TEXT,
    "genres": _TEXT,
    "keywords": _TEXT,
    "original_language": _TEXT,
    "release_date": DateType(),
    "vote_average": DoubleType(),
}
_CSV_RECORDS_SCHEMA = _build_schema(record_id=_LONG, file_name=_TEXT, csv_text=_TEXT)

MOVIES_SCHEMA = _build_schema(id=_LONG, **_FILM_DETAIL_COLUMNS)
CREDITS_SCHEMA = _build_schema(movie_id=_LONG, title=_TEXT, cast_list=_TEXT, crew=_TEXT)

INPUT_SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "credits": CREDITS_SCHEMA,
    "movies_csv": _CSV_RECORDS_SCHEMA,
    "credits_csv": _CSV_RECORDS_SCHEMA,
    "movie_changes": _build_schema(
        change_id=_LONG, id=_LONG, op=_TEXT, changed_at=_INSTANT, **_FILM_DETAIL_COLUMNS
    ),
    "poster_payloads": _build_schema(
        fetch_id=_LONG, movie_id=_LONG, fetched_at=_INSTANT, payload=_TEXT
    ),
    "title_requests": _build_schema(
        request_id=_LONG,
        viewer_id=_LONG,
        title=_TEXT,
        requested_at=_INSTANT,
        received_at=_INSTANT,
    ),
    "movie_pairs": _build_schema(
        pair_id=_LONG, left_id=_LONG, right_id=_LONG, is_similar=IntegerType()
    ),
    "stop_words": _build_schema(word=_TEXT, list_name=_TEXT),
    "documents": _build_schema(doc_id=_LONG, text=_TEXT),
    "embeddings": _build_schema(vec_id=_LONG, embedding=ArrayType(FloatType())),
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of `schema`, or raise `SchemaError` listing every missing or mistyped one."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(*schema.names)
