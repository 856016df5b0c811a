"""Join and repartitioning helpers that handle skewed keys."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr, struct

from filmkin.sources.scratch import materialize

MAX_BROADCAST_ROWS = 250_000
PAIRS_PER_TASK = 4_000_000
MAX_TASKS = 100_000
_SALT_COLUMNS = ("_left_salt", "_right_salt")


def prepare_lookup_join(lookup_df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Prepare an aggregate with one row per key for a join back to a skewed DataFrame.

    Broadcasts it if `max_rows` is within the broadcast limit. Otherwise adds a rebalance shuffle,
    because adaptive query execution (AQE) splits a skewed key only if both sides come directly
    from a shuffle. AQE can still broadcast a side that turns out to be small.
    """
    if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS:
        return broadcast(lookup_df)
    return lookup_df.hint("rebalance")


def spread(rows: DataFrame, *key: str, min_tasks: int = 1) -> DataFrame:
    """Repartition by `key` ahead of compute-heavy work; AQE won't coalesce the partitions."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(shuffle_partitions, min(min_tasks, MAX_TASKS)), *key)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key`, unless it already has more partitions than there are cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores, key)


def broadcast_cross_join(rows: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join `rows` with `small_df`, whose size the caller must bound."""
    small_array = small_df.agg(collect_list(struct(*small_df.columns))).scalar()
    return rows.withColumn("_few", small_array).selectExpr(
        "* EXCEPT (_few)", "inline(_few)"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_by: tuple[str, str],
    pairs_per_task: int = PAIRS_PER_TASK,
    sizing_dfs: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join on `key`, salting both sides of any key that produces too many pairs.

    AQE measures skew in input bytes, so it misses a key whose few thousand rows produce millions
    of pairs. `salt_by` names the columns to hash on each side, which must vary within a key. Keys
    are counted first, on the inputs or on `sizing_dfs`, cheaper supersets of their rows.
    """
    skewed_keys = _find_skewed_keys(*(sizing_dfs or (left, right)), key, pairs_per_task)
    n_buckets = skewed_keys.selectExpr(
        "sum(_left_salt_count * _right_salt_count)"
    ).first()[0]
    if not n_buckets:
        return left.join(right.hint("merge"), key)
    skewed_keys = materialize(skewed_keys)

    def add_salt(
        rows: DataFrame, hash_cols: str, own_salt: str, other_salt: str
    ) -> DataFrame:
        """Hash each row to one salt on its own side and replicate it for each salt of the other."""
        replicated = rows.join(skewed_keys, key, "left").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({hash_cols}), ifnull({own_salt}_count, 1)) AS {own_salt}",
            f"explode(sequence(0L, ifnull({other_salt}_count, 1) - 1)) AS {other_salt}",
        )
        return spread(replicated, key, *_SALT_COLUMNS, min_tasks=n_buckets)

    left = add_salt(left, salt_by[0], *_SALT_COLUMNS)
    right = add_salt(right, salt_by[1], *_SALT_COLUMNS[::-1])
    return left.join(right.hint("merge"), [key, *_SALT_COLUMNS]).drop(*_SALT_COLUMNS)


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, key: str, pairs_per_task: int
) -> DataFrame:
    """Return the keys that exceed `pairs_per_task`, with the number of salts for each side."""
    rows_per_salt = isqrt(pairs_per_task)
    return (
        left.selectExpr(key, "true AS is_left")
        .union(right.selectExpr(key, "false"))
        .where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            expr("count_if(is_left) AS n_left"),
            expr("count_if(NOT is_left) AS n_right"),
        )
        .where(f"double(n_left) * n_right > {pairs_per_task}")
        .selectExpr(
            key, f"ceil(n_left / {rows_per_salt})", f"ceil(n_right / {rows_per_salt})"
        )
        .toDF(key, *(f"{salt}_count" for salt in _SALT_COLUMNS))
    )
