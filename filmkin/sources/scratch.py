"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from filmkin.session import is_local
from filmkin.sources.filesystem import make_transient_folder

_get_scratch_dir = cache(make_transient_folder)
_SCRATCH_DIR_LOCK = threading.Lock()

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = threading.Lock()
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_MAX_CHUNKS = 16
PAIRS_PER_CHUNK = 2_500_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    with _SCRATCH_DIR_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmkin-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate files, which are deleted when the application exits."""
    return f"{_get_scratch_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed only once.

    Parquet on shared storage survives executor loss, allows column pruning, and gives the planner
    accurate size statistics, so a join broadcasts the result only if it really is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and have Spark delete the resulting shuffle files.

    Otherwise they remain until garbage collection, and accumulate on disk in iterative jobs.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def process_in_chunks(
    rows: DataFrame,
    key: str,
    num_chunks: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to `rows` in chunks hash-partitioned by `key`, and union the results.

    Only one chunk's shuffle files are on disk at a time. Each chunk rereads the transform's other
    inputs, so `num_chunks` is capped at `_MAX_CHUNKS`.
    """
    num_chunks = min(num_chunks, _MAX_CHUNKS)
    if num_chunks <= 1:
        return transform(rows)
    chunk_id = pmod(xxhash64(key, lit("part")), num_chunks)
    results = [
        materialize_and_clean_shuffle(transform(rows.where(chunk_id == i)))
        for i in range(num_chunks)
    ]
    return reduce(DataFrame.union, results)


def process_pairs_in_chunks(
    pairs: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `process_in_chunks`, sized for a transform that shuffles a full vector with each pair."""
    pairs = materialize(pairs)
    return process_in_chunks(
        pairs, key, ceil(pairs.count() / PAIRS_PER_CHUNK), transform
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread needs it, unless the user has set the option."""
    with _SHUFFLE_CLEANUP_LOCK:
        manages_conf = (
            spark in _shuffle_cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if manages_conf:
            _shuffle_cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if manages_conf:
            with _SHUFFLE_CLEANUP_LOCK:
                _shuffle_cleanup_ref_counts[spark] -= 1
                if not _shuffle_cleanup_ref_counts[spark]:
                    del _shuffle_cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
