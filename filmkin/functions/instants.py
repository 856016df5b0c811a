"""UTC timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    timestamp_micros,
    unix_micros,
)

from filmkin.functions.sql_text import identifier

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def epoch_period_index(timestamp_col: str, period_micros: int) -> Column:
    """Return the number of periods from the Unix epoch to the timestamp, rounded down."""
    micros = f"unix_micros({identifier(timestamp_col)})"
    return expr(f"({micros} - pmod({micros}, {period_micros})) div {period_micros}")


def utc_hour_start(timestamp_col: str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_micros(
        epoch_period_index(timestamp_col, HOUR_MICROS) * HOUR_MICROS
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(
        epoch_period_index(timestamp_col, DAY_MICROS).cast("int")
    )


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time from `start_col` to `end_col` in microseconds."""
    return unix_micros(end_col) - unix_micros(start_col)
