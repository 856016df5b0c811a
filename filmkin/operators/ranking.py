"""Top-k selection and row numbering without an unpartitioned window over the full table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from filmkin.functions.vectors import SCORE_DECIMALS, to_fixed_point
from filmkin.sources.scratch import materialize

Order = Sequence[Column | str]


class NumberedRows(NamedTuple):
    """Materialized rows with a consecutive `row_id` from 0 to `size` - 1."""

    rows: DataFrame
    size: int


def ranking_order(
    score_col: str, *tiebreakers: str, decimals: int = SCORE_DECIMALS
) -> Order:
    """Return the standard sort order: rounded score descending, then `tiebreakers` ascending."""
    return [to_fixed_point(score_col, decimals).desc(), *tiebreakers]


def top_k_rows(df: DataFrame, order_by: Order, k: int, skip: int = 0) -> DataFrame:
    """Return the top `k` rows after the first `skip`, with a 1-based `rank`."""
    top_df = df.orderBy(*order_by).offset(skip).limit(k)
    return top_df.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int, skip: int = 0
) -> DataFrame:
    """Return each group's top `k` rows after the first `skip`, with a 1-based `rank`.

    For limits up to 1,000, Spark truncates each group before the shuffle, so skew is safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("rank", row_number)
        .where(f"rank <= {k + skip} AND rank > {skip}")
        .withColumn("rank", expr(f"bigint(rank - {skip})"))
    )


def sort_globally(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort rows within and across partitions, as required by `assign_row_ids`."""
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def assign_row_ids(sorted_df: DataFrame) -> NumberedRows:
    """Materialize the rows and assign consecutive row IDs.

    The input must come from `sort_globally` on a unique key, optionally followed by row-wise
    transformations. Each task numbers its own rows in an order that is deterministic across
    retries. Only the partition sizes are collected, to compute each partition's ID offset.
    """
    materialized = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS _place",
        )
    )
    partition_sizes = dict(materialized.groupBy("_range").count().collect())
    *offsets, n_rows = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0) + 1)
        ),
        initial=0,
    )
    row_id_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _place"
    )
    return NumberedRows(
        materialized.selectExpr(f"{row_id_sql} AS row_id", "* EXCEPT (_range, _place)"),
        n_rows,
    )
