"""Tree aggregation of corpus-wide key counts across many batches, shuffled as packed arrays.

Each batch sends requests with its distinct keys and local counts. A node receives one key range
from a bounded number of senders, sums their counts and forwards them to the next level in the same
way. The last level holds the global totals, which are sent back along the same paths. Each node
therefore handles about one batch's worth of keys regardless of skew, and messages remain large
arrays regardless of the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from filmkin.llm.texts import iter_run_bounds
from filmkin.operators.joins import MAX_TASKS

MAX_FAN_OUT = 2048
_HEADER_FIELDS = {"sender": pa.int32(), "node": pa.int32(), "size": pa.int64()}
_REQUEST_SCHEMA = pa.schema(
    {**_HEADER_FIELDS, "keys": pa.binary(), "counts": pa.binary()}
)
_RESPONSE_SCHEMA = pa.schema({**_HEADER_FIELDS, "counts": pa.binary()})


class AggregationTree:
    """Sums counts over batches 0 to `n_batches` - 1. Each 64-bit hash key has `width` counts."""

    def __init__(self, n_batches: int, width: int, max_fan_out: int = MAX_FAN_OUT):
        self._width = width
        self._tasks = min(n_batches, MAX_TASKS)
        self._levels = max(1, ceil(log(n_batches, max_fan_out)))
        self._fan_out = int(n_batches ** (1 / self._levels))
        while self._fan_out**self._levels < n_batches:
            self._fan_out += 1

    def deal(self, df: DataFrame, id_col: str) -> DataFrame:
        """Repartition rows evenly across tasks by the integer batch or node id in `id_col`."""
        return df.repartitionById(self._tasks, id_col)

    def ask(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, level: int = 1
    ) -> pa.Table:
        """Build requests on an executor for sorted, distinct `keys`, one `counts` column per key."""
        n_ranges = self._fan_out**level
        range_ids = (keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
        rows = [
            (
                sender,
                sender - sender % n_ranges + int(range_ids[start]),
                stop - start,
                _pack_integers(np.diff(keys[start:stop], prepend=np.uint64(0))),
                _pack_integers(counts[:, start:stop]),
            )
            for start, stop in iter_run_bounds(range_ids)
        ]
        return pa.table(list(zip(*rows)), schema=_REQUEST_SCHEMA)

    def answers(
        self,
        senders: GroupedData,
        build_requests: Callable[[pa.Table], pa.Table],
        level: int = 1,
    ) -> GroupedData:
        """Apply `build_requests` to each group and return the responses, grouped by sender."""

        def forward_requests(requests: pa.Table) -> pa.Table:
            keys, key_indices = _distinct_keys(requests)
            return self.ask(
                requests["node"][0].as_py(),
                keys,
                self._sum(requests, key_indices),
                level + 1,
            )

        def relay_responses(requests: pa.Table, parent_responses: pa.Table) -> pa.Table:
            return _build_responses(
                requests,
                self.counts_in(parent_responses)[:, _distinct_keys(requests)[1]],
            )

        def respond_with_totals(requests: pa.Table) -> pa.Table:
            _, key_indices = _distinct_keys(requests)
            return _build_responses(
                requests, self._sum(requests, key_indices)[:, key_indices]
            )

        requests_df = senders.applyInArrow(
            build_requests, from_arrow_schema(_REQUEST_SCHEMA)
        )
        nodes = self.deal(requests_df, "node").groupBy("node")
        if level == self._levels:
            responses_df = nodes.applyInArrow(
                respond_with_totals, from_arrow_schema(_RESPONSE_SCHEMA)
            )
        else:
            cogrouped = nodes.cogroup(self.answers(nodes, forward_requests, level + 1))
            responses_df = cogrouped.applyInArrow(
                relay_responses, from_arrow_schema(_RESPONSE_SCHEMA)
            )
        return self.deal(responses_df, "sender").groupBy("sender")

    def counts_in(self, responses: pa.Table) -> np.ndarray:
        """Unpack the totals from one sender's responses on an executor, in key order."""
        return self._counts(responses.sort_by("node"))

    def _counts(self, messages: pa.Table) -> np.ndarray:
        payloads = zip(messages["counts"].to_pylist(), messages["size"].to_pylist())
        parts = [
            _unpack_integers(packed, self._width * size).reshape(-1, size)
            for packed, size in payloads
        ]
        return np.hstack(parts).view(np.int64)

    def _sum(self, requests: pa.Table, numbers: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(numbers, counts) for counts in self._counts(requests)]
        )


def _distinct_keys(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    deltas = map(
        _unpack_integers, requests["keys"].to_pylist(), requests["size"].to_pylist()
    )
    return np.unique(np.concatenate(list(map(np.cumsum, deltas))), return_inverse=True)


def _build_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    totals_per_request = np.split(
        totals, np.cumsum(requests["size"].to_numpy())[:-1], axis=1
    )
    columns = [
        *requests.select(list(_HEADER_FIELDS)).columns,
        list(map(_pack_integers, totals_per_request)),
    ]
    return pa.table(columns, schema=_RESPONSE_SCHEMA)


def _pack_integers(numbers: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling first so that mostly zero planes compress well."""
    byte_planes = numbers.astype("<u8").ravel().view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _unpack_integers(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 8 * count, "zstd"), np.uint8
    ).reshape(8, count)
    return np.ascontiguousarray(byte_planes.T).view("<u8").ravel()
