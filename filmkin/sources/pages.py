"""Write options and filters that let key lookups on sorted Parquet tables skip most pages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

SMALL_PAGE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 2_000,
}
MAX_PUSHDOWN_VALUES = 2_000
# Parquet skips pages per value for IN lists up to this size, and only by min/max for longer ones.
_VALUES_PER_IN_CLAUSE = 10


def isin_with_pushdown(column: str, values: Iterable) -> Column:
    """Build a `column IN values` predicate that enables page skipping on a sorted Parquet table."""

    def build_predicate(chunk: list) -> Column:
        if not _VALUES_PER_IN_CLAUSE < len(chunk) <= MAX_PUSHDOWN_VALUES:
            return col(column).isin(chunk)
        return build_predicate(chunk[: len(chunk) // 2]) | build_predicate(
            chunk[len(chunk) // 2 :]
        )

    return build_predicate(sorted(set(values)))
