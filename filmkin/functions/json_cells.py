"""JSON column parsing. Malformed JSON never fails a job; `json_array_error` reports it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from filmkin.functions.sql_text import identifier, let_binding, string_literal

_STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def names(column: str) -> Column:
    """Extract each entry's `name` from a JSON array, in order; empty if it is not an array."""
    return expr(_filter_names_sql(_parse_entries_sql(column, ["name"]), "true"))


def extract_names_by_job(column: str, job: str) -> Column:
    """Like `names`, but only for entries whose `job` field matches exactly."""
    return expr(
        _filter_names_sql(
            _parse_entries_sql(column, ["name", "job"]),
            f"e.job = {string_literal(job)}",
        )
    )


def json_array_error(column: str, required_fields: Sequence[str] = ("name",)) -> Column:
    """Return 'not_json_array', 'missing_<field>' for the first field any entry lacks, or null."""
    missing_field_cases = " ".join(
        f"WHEN exists(entries, e -> e.{field} IS NULL) THEN 'missing_{field}'"
        for field in required_fields
    )
    error_sql = f"""CASE
        WHEN {identifier(column)} IS NULL THEN NULL
        WHEN entries IS NULL THEN 'not_json_array'
        {missing_field_cases} END"""
    return expr(
        let_binding("entries", _parse_entries_sql(column, required_fields), error_sql)
    )


def extract_string_field(column: str, field: str) -> Column:
    """Extract a top-level field; null if the JSON is invalid or the field is not a string."""
    value_sql = f"{_strict_from_json_sql(column, f'struct<{field}: variant>')}.{field}"
    return expr(
        let_binding(
            "v", value_sql, "if(schema_of_variant(v) = 'STRING', string(v), NULL)"
        )
    )


def _filter_names_sql(entries_sql: str, condition: str) -> str:
    return f"coalesce(filter({entries_sql}, e -> e.name IS NOT NULL AND {condition}).name, array())"


def _parse_entries_sql(column: str, fields: Sequence[str]) -> str:
    """Build SQL that parses a JSON array into structs, or null if parsing fails.

    Only arrays that contain non-objects fall back to the slower variant type.
    """
    entry_schema = ", ".join(f"{field}: string" for field in fields)
    field_exprs = ", ".join(
        f"try_variant_get(v, '$.{field}', 'string') AS {field}" for field in fields
    )
    return f"""coalesce(
        {_strict_from_json_sql(column, f"array<struct<{entry_schema}>>")},
        transform({_strict_from_json_sql(column, "array<variant>")}, v -> struct({field_exprs})))"""


def _strict_from_json_sql(column: str, schema: str) -> str:
    """Build SQL that parses the column as exactly one JSON value of `schema`, or null.

    At the top level, from_json ignores trailing text and accepts a bare object as an array. It
    does neither for nested values, so the text is parsed as the first element of `[text, null]`.
    """
    wrapped = f"concat('[', {identifier(column)}, ',null]')"
    parsed = f"from_json({wrapped}, 'array<{schema}>', {_STANDARD_JSON})"
    return let_binding(
        "pair",
        parsed,
        "if(size(pair) = 2 AND get(pair, 1) IS NULL, get(pair, 0), NULL)",
    )
