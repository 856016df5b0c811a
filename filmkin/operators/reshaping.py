"""Helpers for exploding array columns and unioning labeled DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from filmkin.functions.sql_text import string_literal


def explode_with_index(df: DataFrame, column: str) -> DataFrame:
    """Explode an array column into one row per element, with its position in `<column>_index`."""
    other_cols = [name for name in df.columns if name != column]
    return (
        df.selectExpr(*other_cols, f"posexplode_outer({column})")
        .where("pos IS NOT NULL")
        .selectExpr(*other_cols, f"bigint(pos) AS {column}_index", f"col AS {column}")
    )


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames by column name, adding each one's label as the first column."""
    return reduce(
        DataFrame.unionByName,
        (
            df.selectExpr(f"{string_literal(label)} AS {label_col}", "*")
            for label, df in dfs_by_label.items()
        ),
    )
