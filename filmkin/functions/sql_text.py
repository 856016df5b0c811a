"""Helpers for building SQL expressions: quoted identifiers, literals and let bindings."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def let_binding(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so the value is evaluated only once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def string_literal(value: str) -> str:
    """Build a SQL string literal with all non-alphanumeric characters Unicode-escaped."""
    return "'" + "".join(c if c.isalnum() else f"\\U{ord(c):08x}" for c in value) + "'"


def format_string_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals, e.g. for an IN clause."""
    return ", ".join(map(string_literal, values))
