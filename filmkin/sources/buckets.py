"""An append-only, hash-bucketed table that supports key lookups without a full scan."""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from filmkin.sources import filesystem
from filmkin.sources.pages import (
    MAX_PUSHDOWN_VALUES,
    SMALL_PAGE_OPTIONS,
    isin_with_pushdown,
)
from filmkin.sources.table import Table, Commit

ROWS_PER_BUCKET = 250_000
_MIN_BITS, _MAX_BITS, _HASH_BITS = 4, 16, 64
# Keep Parquet pages small: a batch looks up hundreds of keys, and each key reads a page.
_PARQUET_PAGE_OPTIONS = SMALL_PAGE_OPTIONS | {"parquet.page.row.count.limit": 200}
_BUCKET_DIR_PATTERN = re.compile(r"/_bucket=(\d+)of(\d+)$")


class BucketedTable(Table):
    """A `Table` that partitions each commit into one directory per hash bucket of column `key`.

    The bucket count is a power of two that scales with the commit's size, so buckets stay small as
    appends are compacted and a single hash locates a key in every commit. The hash's leading bits
    select the bucket and files are sorted by hash, so page min/max ranges in other buckets never
    match it. Writing evaluates the input twice: once to count it and once to write it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
        **limits: int,
    ):
        super().__init__(spark, path, **limits)
        self._columns = schema.names
        self._key = key
        self._rows_per_bucket = rows_per_bucket
        self._stored_schema = StructType([*schema, StructField("_hash", LongType())])

    def matching(
        self, keys_df: DataFrame, max_pushdown: int = MAX_PUSHDOWN_VALUES
    ) -> DataFrame:
        """Return the stored rows whose key appears in `keys_df`, scanning only matching buckets.

        A few dozen keys already hit most buckets, so with at most `max_pushdown` keys their hashes
        are also pushed down to the scan to skip unrelated Parquet pages. Null keys never match.
        """
        hashes_df = keys_df.select(xxhash64(self._key).alias("hash")).distinct()
        hashes = [key_hash for (key_hash,) in hashes_df.take(max_pushdown + 1)]
        if len(hashes) <= max_pushdown:
            candidates_df = self._buckets_of(hashes).where(
                isin_with_pushdown("_hash", hashes)
            )
        else:
            prefixes_df = hashes_df.selectExpr(
                f"hash & {-1 << _HASH_BITS - _MAX_BITS}L"
            ).distinct()
            candidates_df = self._buckets_of(
                [prefix for (prefix,) in prefixes_df.collect()]
            )
        return candidates_df.join(keys_df, self._key, "left_semi").select(self._columns)

    def _buckets_of(self, hashes: list[int]) -> DataFrame:
        target_buckets = {
            ((key_hash >> _HASH_BITS - bits) % (1 << bits), 1 << bits)
            for key_hash in hashes
            for bits in range(_MIN_BITS, _MAX_BITS + 1)
        }
        base_commits, delta_commits = self._live()
        paths = [
            path
            for path in self._bucket_folders(base_commits + delta_commits)
            if tuple(map(int, _BUCKET_DIR_PATTERN.search(path).groups()))
            in target_buckets
        ]
        return self._read(paths)

    def _store(self, df: DataFrame, path: str) -> None:
        required_buckets = ceil(df.count() / self._rows_per_bucket)
        bits = min(max((required_buckets - 1).bit_length(), _MIN_BITS), _MAX_BITS)
        hashed_df = df.withColumn("_hash", xxhash64(self._key))
        bucket = concat(
            shiftrightunsigned("_hash", _HASH_BITS - bits), lit(f"of{1 << bits}")
        )
        # Rebalancing assigns each bucket to one task, but splits buckets skewed by a hot key.
        rebalanced_df = hashed_df.withColumn("_bucket", bucket).hint(
            "rebalance", "_bucket"
        )
        sorted_df = rebalanced_df.sortWithinPartitions("_bucket", "_hash")
        sorted_df.write.options(**_PARQUET_PAGE_OPTIONS).partitionBy("_bucket").parquet(
            path
        )

    def _scan(self, commits: list[Commit]) -> DataFrame:
        return self._read(self._bucket_folders(commits)).select(self._columns)

    def _bucket_folders(self, commits: list[Commit]) -> list[str]:
        patterns = (f"{self._folder(commit)}/_bucket=*" for commit in commits)
        return [
            path
            for pattern in patterns
            for path in filesystem.glob(self.spark, pattern)
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(*paths)
