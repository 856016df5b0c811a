"""Helpers for reading input tables as streams and running queries over all available files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from filmkin.session import borrowed_defaults
from filmkin.sources import filesystem
from filmkin.sources.schemas import INPUT_SCHEMAS
from filmkin.sources.scratch import get_checkpoint_dir
from filmkin.workspace import Workspace

BYTES_PER_BATCH = 64 << 30


def read_stream(
    workspace: Workspace, name: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read an input table as a file stream, with about `batch_bytes` per micro-batch."""
    # Validate the table first: with an explicit schema, a missing column would be read as nulls.
    workspace.read(name)
    path = workspace.input_path(name)
    if not filesystem.is_directory(workspace.spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        parent_dir, file_name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    reader = workspace.spark.readStream.schema(INPUT_SCHEMAS[name])
    # The default maxFileAge skips files a week older than the newest; late files must be included.
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d").parquet(
        path
    )


def append_to_parquet(workspace: Workspace, name: str, stream: DataFrame) -> DataFrame:
    """Append the stream exactly once to the Parquet directory `name` and return its contents."""
    path = f"{workspace.out_dir}/{name}"
    _run_to_completion(
        workspace, name, stream.writeStream.format("parquet").option("path", path)
    )
    return workspace.spark.read.schema(stream.schema).parquet(path)


def for_each_batch(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call `write_batch` with each micro-batch's new or updated rows and an idempotency label.

    The label is stable across replays. The batch is staged as Parquet until `write_batch` returns
    and is read back in the workspace's session, so it can be scanned several times and its joins
    get the skew handling that stateful streaming queries lack.
    """
    spark = workspace.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with filesystem.temporary_folder(
            spark, get_checkpoint_dir(spark)
        ) as staging_dir:
            batch_df.write.parquet(f"{staging_dir}/rows")
            write_batch(
                spark.read.schema(batch_df.schema).parquet(f"{staging_dir}/rows"),
                f"batch-{batch_id}",
            )

    _run_to_completion(
        workspace,
        name,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
    )


def _run_to_completion(
    workspace: Workspace, name: str, writer: DataStreamWriter
) -> None:
    checkpoint_dir = f"{workspace.out_dir}/checkpoints/{name}"
    # A streaming query copies the session config when it starts.
    with borrowed_defaults(workspace.spark):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
