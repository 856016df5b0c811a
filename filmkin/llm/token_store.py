"""Store token ids in raw binary shards, with a minimal perfect hash index from doc_id to location.

All numbers are little-endian. A store directory contains:

    shard-N.ids     raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise; documents
                    are sorted by ascending doc_id within and across shards
    index-N.mph     index partition N: the key count (64-bit), the perfect hash's pilot and
                    redirect tables, then one `SLOT_DTYPE` record per key
    keys/           the doc_ids, as Parquet
    manifest.json   the token id width, index partition count and start offset of each shard

Tasks write to a unique temporary file and rename it, and every attempt writes the same bytes, so
retries are idempotent. The manifest is written last: a store without one is incomplete.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate, islice
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from filmkin.llm.perfect_hash import (
    ENTRY_TYPE,
    PerfectHash,
    build_perfect_hash,
    table_lengths,
)
from filmkin.llm.texts import (
    estimate_num_partitions,
    iter_run_bounds,
    splitmix64,
    select_texts,
)
from filmkin.llm.token_ids import TOKEN_ID_DTYPE, BroadcastTokenizer
from filmkin.operators.joins import MAX_TASKS
from filmkin.sources import filesystem
from filmkin.sources.scratch import materialize

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ["shard", "offset", "n_tokens"]
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_IDS_PER_READ = 1 << 21
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store."""

    folder: str
    id_bytes: int
    index_parts: int
    shard_starts: list[int]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store in `folder`, which may be a local path or a URI."""
        with _open_input_file(folder, "manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the stored doc_ids."""
        return spark.read.parquet(f"{self.folder}/keys")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return one document's token ids, or None if absent. Uses at most five reads and no Spark."""
        key = np.array([doc_id], "<i8")
        digest = xxhash.xxh64_digest(key.tobytes(), _SPARK_HASH_SEED)
        partition_id = int.from_bytes(digest, signed=True) % self.index_parts
        with _open_input_file(
            self.folder, _index_file_name(partition_id)
        ) as index_file:
            _, slots = _lookup_slots(index_file, key)
        if not len(slots):
            return None
        return self._read(*(int(slots[name][0]) for name in _LOCATION_COLUMNS))

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return one (doc_id, start, n_tokens, ids) row per distinct stored doc_id in `keys`.

        `start` is the document's token offset across all shards, and `ids` holds little-endian
        32-bit integers. Unknown and null keys are dropped.
        """

        def lookup_locations(group_key: tuple, requested_keys: pa.Table) -> pa.Table:
            with _open_input_file(
                self.folder, _index_file_name(group_key[0].as_py())
            ) as index_file:
                found_ids, slots = _lookup_slots(
                    index_file, requested_keys["doc_id"].to_numpy()
                )
            locations = [slots[name].astype(np.int64) for name in _LOCATION_COLUMNS]
            return pa.table([found_ids, *locations], ["doc_id", *_LOCATION_COLUMNS])

        return (
            keys.selectExpr("bigint(doc_id) AS doc_id")
            .dropna()
            .distinct()
            .groupBy(_index_partition_id(self.index_parts))
            .applyInArrow(lookup_locations, _LOCATION_SCHEMA)
            .repartitionById(len(self.shard_starts), col("shard").cast("int"))
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._read_places, "doc_id long, start long, n_tokens long, ids binary"
            )
        )

    def _read_places(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read the token ids at each location, coalescing reads of contiguous documents."""
        for batch in batches:
            doc_ids, shards, offsets, lengths = (
                column.to_numpy() for column in batch.columns
            )
            cumulative_gaps = offsets - (np.cumsum(lengths) - lengths)
            for start, stop in iter_run_bounds(
                shards, cumulative_gaps, offsets // _IDS_PER_READ
            ):
                run, shard = slice(start, stop), shards[start]
                ends = np.cumsum(lengths[run])
                token_arrays = np.split(
                    self._read(shard, offsets[start], ends[-1]), ends[:-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[run],
                        "start": self.shard_starts[shard] + offsets[run],
                        "n_tokens": lengths[run],
                        "ids": [ids.tobytes() for ids in token_arrays],
                    }
                )

    def _read(self, shard: int, offset: int, count: int) -> np.ndarray:
        with _open_input_file(self.folder, _shard_file_name(shard)) as shard_file:
            stored_ids = _FileBackedArray(shard_file, 0, np.dtype(f"<u{self.id_bytes}"))
            return stored_ids.read(offset, count).astype(TOKEN_ID_DTYPE)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    shard_text_bytes: int = 16 << 20,
    keys_per_part: int = 100_000,
) -> TokenStore:
    """Tokenize each text, append `end_id`, and write the ids to a new directory on shared storage.

    Null or empty text is stored as just `end_id`, and a document never spans shards. Rows are
    deduplicated by doc_id, keeping the lexicographically largest text, and rows with a null doc_id
    are dropped. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    folder = filesystem.qualify_path(spark, folder)
    id_bytes = 2 if max(tokenizer.max_id, end_id) < 1 << 16 else 4

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        rows = _write_shard(
            folder, shard, id_bytes, tokenizer.documents(batches, end_id)
        )
        while chunk := list(islice(rows, 10_000)):
            yield pa.record_batch(list(zip(*chunk)), ["doc_id", *_LOCATION_COLUMNS])

    def write_index(group_key: tuple, locations: pa.Table) -> pa.Table:
        _write_index(folder, group_key[0].as_py(), locations)
        return pa.table({"part": [group_key[0].as_py()]})

    texts = select_texts(docs).dropna()
    n_shards = min(estimate_num_partitions(texts, shard_text_bytes), MAX_TASKS)
    locations = materialize(
        texts.repartitionByRange(n_shards, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .sortWithinPartitions("doc_id")
        .mapInArrow(write_shard, _LOCATION_SCHEMA)
    )
    locations.select("doc_id").hint("rebalance").write.parquet(f"{folder}/keys")

    n_partitions = min(max(1, ceil(locations.count() / keys_per_part)), MAX_TASKS)
    written = (
        locations.groupBy(_index_partition_id(n_partitions))
        .applyInArrow(write_index, "part long")
        .collect()
    )
    for partition_id in set(range(n_partitions)) - {row.part for row in written}:
        _write_index(folder, partition_id, locations.limit(0).toArrow())

    shard_sizes = dict(locations.groupBy("shard").sum("n_tokens").collect())
    shard_starts = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
        initial=0,
    )
    metadata = {
        "id_bytes": id_bytes,
        "index_parts": n_partitions,
        "shard_starts": list(shard_starts),
    }
    with _atomic_write(folder, "manifest.json") as manifest:
        manifest.write(json.dumps(metadata).encode())
    return TokenStore.open(folder)


def _write_shard(
    folder: str, shard: int, id_bytes: int, documents: Iterable[tuple[int, np.ndarray]]
) -> Iterator[tuple[int, int, int, int]]:
    offset = 0
    with _atomic_write(folder, _shard_file_name(shard)) as shard_file:
        for doc_id, ids in documents:
            shard_file.write(ids.astype(f"<u{id_bytes}").tobytes())
            yield doc_id, shard, offset, len(ids)
            offset += len(ids)


def _write_index(folder: str, partition_id: int, locations: pa.Table) -> None:
    keys = locations["doc_id"].to_numpy().view(np.uint64)
    perfect_hash = build_perfect_hash(keys)
    slot_indices = perfect_hash.slots(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slots["fingerprint"][slot_indices] = _fingerprints(keys)
    for name in _LOCATION_COLUMNS:
        slots[name][slot_indices] = locations[name].to_numpy()
    with _atomic_write(folder, _index_file_name(partition_id)) as index_file:
        for section in (
            np.array([len(keys)], "<u8"),
            perfect_hash.pilots,
            perfect_hash.redirects,
            slots,
        ):
            index_file.write(section.tobytes())


def _lookup_slots(
    index_file: pa.NativeFile, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `doc_ids` found in an index partition, along with their slot records."""
    n_keys = int.from_bytes(index_file.read_at(8, 0), "little")
    if not n_keys:
        return doc_ids[:0], np.zeros(0, SLOT_DTYPE)
    section_offsets = accumulate(
        (n * ENTRY_TYPE.itemsize for n in table_lengths(n_keys)), initial=8
    )
    pilots, redirects, stored_slots = (
        _FileBackedArray(index_file, offset, dtype)
        for offset, dtype in zip(section_offsets, (ENTRY_TYPE, ENTRY_TYPE, SLOT_DTYPE))
    )
    keys = doc_ids.view(np.uint64)
    slots = stored_slots[PerfectHash(n_keys, pilots, redirects).slots(keys)]
    is_match = slots["fingerprint"] == _fingerprints(keys)
    return doc_ids[is_match], slots[is_match]


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return collision-free fingerprints, so looking up an unknown key never gives a false match."""
    return splitmix64(~keys)


@dataclass(frozen=True)
class _FileBackedArray:
    """An array stored in a file. Only the requested range is read."""

    file: pa.NativeFile
    start: int
    kind: np.dtype

    def read(self, offset: int, count: int) -> np.ndarray:
        itemsize = self.kind.itemsize
        content = self.file.read_at(count * itemsize, self.start + offset * itemsize)
        return np.frombuffer(content, self.kind, count)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        if not len(indices):
            return np.zeros(0, self.kind)
        min_index = indices.min()
        return self.read(min_index, indices.max() + 1 - min_index)[indices - min_index]


def _index_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(n_partitions))


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:06d}.ids"


def _index_file_name(partition_id: int) -> str:
    return f"index-{partition_id:06d}.mph"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    local_path = folder.removeprefix("file://").removeprefix("file:")
    if "://" not in local_path:
        return FileSystem.from_uri(os.path.abspath(local_path))
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")
