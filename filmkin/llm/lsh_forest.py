"""Candidate neighbours from an LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

In each tree, a set has a signature (label) of `DEPTH` MinHash digits. A tree is stored as its sorted
signatures, so those with the longest common prefix are adjacent. The required prefix length adapts
to the local density. In sparse regions, `ROOT_DEPTH` digits are enough. In large buckets, such as
documents that share a passage, neighbours must match beyond the bucket's common prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from filmkin.llm.texts import run_start_mask, splitmix64
from filmkin.sources.scratch import materialize

DEPTH, ROOT_DEPTH = 8, 4
_LARGE_BUCKET_SIZE = 16
_SHALLOW_VOTES = 3
_MAX_HASHES_PER_CHUNK = 1 << 17
_CANDIDATE_EDGE_SCHEMA = "source long, target long, depth long, root long, branch int"


class LshForest:
    """An LSH forest sized for a similarity threshold and a false negative rate.

    Sets at `threshold` share a full signature in at least one tree, except with probability
    `false_negative_rate`.
    """

    def __init__(self, threshold: float, false_negative_rate: float, seed: int):
        collision_prob = min(threshold**DEPTH, 0.5)
        self.trees = max(1, ceil(log(false_negative_rate) / log1p(-collision_prob)))
        random_ints = np.random.default_rng(seed).integers(
            1 << 32, size=self.trees * DEPTH
        )
        self._factors = random_ints.astype(np.uint32) | 1

    def labels(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signature per tree: a hash of the root digits and one byte per other digit."""
        values = (splitmix64(hashes) >> np.uint64(32)).astype(np.uint32) | 1
        minhashes = np.full(len(self._factors), 0xFFFFFFFF, np.uint32)
        chunk_size = max(1, _MAX_HASHES_PER_CHUNK // len(minhashes))
        for start in range(0, len(values), chunk_size):
            permuted = values[start : start + chunk_size, None] * self._factors
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        salted = minhashes | (
            np.arange(len(minhashes), dtype=np.uint64) << np.uint64(32)
        )
        hashed = splitmix64(salted).reshape(self.trees, DEPTH)
        roots = hashed[:, :ROOT_DEPTH].sum(axis=1).view(np.int64)
        return roots, hashed[:, ROOT_DEPTH:].astype(np.uint8).view(np.int32).ravel()


def build_neighbor_edges(signatures: DataFrame) -> DataFrame:
    """Return (source, target) neighbour edges for (doc_id, roots, branches) rows from `labels`.

    There is at most one edge per document and tree. Documents that share a full signature are
    always connected; a shorter prefix match counts only if it occurs in several trees.
    """
    sort_keys = ["root", "branch", "doc_id"]
    candidates = materialize(
        signatures.selectExpr(
            "doc_id", "inline(arrays_zip(roots, branches)) AS (root, branch)"
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(_scan_sorted_neighbors, _CANDIDATE_EDGE_SCHEMA)
    )
    accepted_edges = (
        candidates.where("target IS NOT NULL")
        .groupBy("source", "target")
        .agg(expr(f"max(depth) = {DEPTH} OR count(*) >= {_SHALLOW_VOTES} AS counts"))
        .where("counts")
    )
    # The sort can split a frequent signature across batches, so reconnect their boundary rows.
    boundary_rows = candidates.where("target IS NULL").select(
        "root", "branch", "source"
    )
    split_signatures = materialize(
        boundary_rows.groupBy("root", "branch")
        .agg(F.min("source").alias("target"), F.max("source").alias("last"))
        .where("target < last")
    )
    boundary_edges = boundary_rows.join(split_signatures, ["root", "branch"])
    return accepted_edges.select("source", "target").union(
        boundary_edges.select("source", "target")
    )


def _scan_sorted_neighbors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each sorted batch's edges, plus its two boundary rows with a signature but no target."""
    for batch in batches:
        ids, roots, branches = (
            batch[name].to_numpy() for name in ("doc_id", "root", "branch")
        )
        if not len(ids):
            continue
        indices = np.arange(len(ids))
        depth = _common_prefix_length(roots, branches, indices - 1, indices)
        bucket_depth = _common_prefix_length(
            roots,
            branches,
            indices - _LARGE_BUCKET_SIZE // 2,
            indices + _LARGE_BUCKET_SIZE // 2,
        )
        run_starts = np.maximum.accumulate(
            np.where(run_start_mask(roots, branches), indices, 0)
        )
        target_indices = np.where(depth == DEPTH, run_starts, indices - 1)
        source_indices = indices[(depth == DEPTH) | (depth > bucket_depth)]
        rows = np.append(source_indices, [0, len(ids) - 1])
        is_boundary = np.arange(len(rows)) >= len(source_indices)
        yield pa.record_batch(
            {
                "source": ids[rows],
                "target": pa.array(ids[target_indices[rows]], mask=is_boundary),
                "depth": depth[rows],
                "root": pa.array(roots[rows], mask=~is_boundary),
                "branch": pa.array(branches[rows], mask=~is_boundary),
            }
        )


def _common_prefix_length(
    roots: np.ndarray, branches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count each index pair's shared leading digits; 0 if roots differ or an index is out of bounds."""
    in_bounds = (left >= 0) & (right < len(roots))
    left = np.maximum(left, 0)
    right = np.minimum(right, len(roots) - 1)
    differing_bits = (branches[left] ^ branches[right]).view(np.uint32)
    branch_depth = sum(
        (differing_bits >> shift == 0).astype(np.int64) for shift in (24, 16, 8, 0)
    )
    return np.where(
        in_bounds & (roots[left] == roots[right]), ROOT_DEPTH + branch_depth, 0
    )
