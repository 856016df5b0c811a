"""File system helpers that work on any Hadoop-compatible storage Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as the fully qualified URI Spark would resolve, for use by other libraries."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_transient_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent`; only that directory is deleted on JVM exit."""
    path = f"{parent}/filmkin-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named directory under `parent`; only that directory is deleted afterwards."""
    path = f"{parent}/filmkin-batch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match `pattern`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_dirs_containing(spark: SparkSession, path: str, file_name: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `path` that contain `file_name`."""
    return [file.split("/")[-2] for file in glob(spark, f"{path}/*/{file_name}")]


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash the path, size and modification time of all files under `paths` without opening them."""
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
