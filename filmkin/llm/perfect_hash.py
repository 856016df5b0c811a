"""Minimal perfect hashing using hash-and-displace (Pibiri and Trani, 2021).

Keys are hashed into small buckets. Each bucket is assigned a pilot: the first integer that maps all
its keys to free positions in a table slightly larger than the key set. Positions past the number of
keys are remapped to the unused lower positions, so n keys map exactly to slots 0 to n - 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from filmkin.llm.texts import splitmix64

ENTRY_TYPE = np.dtype("<u4")
_KEYS_PER_BUCKET = 3
_KEYS_PER_SPARE_POSITION = 10


class PerfectHash(NamedTuple):
    """A minimal perfect hash for `size` keys. Both tables only need to support array indexing."""

    size: int
    pilots: np.ndarray
    redirects: np.ndarray

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each uint64 key's slot in at most two reads; unknown keys get arbitrary slots."""
        n_buckets, n_spare = table_lengths(self.size)
        hashes = splitmix64(keys)
        slots = _compute_positions(
            hashes,
            self.pilots[_reduce_to_range(hashes, n_buckets)],
            self.size + n_spare,
        )
        is_overflow = slots >= self.size
        slots[is_overflow] = self.redirects[slots[is_overflow] - self.size]
        return slots


def table_lengths(size: int) -> tuple[int, int]:
    """Return the lengths of the pilot and redirect tables for `size` keys."""
    return size // _KEYS_PER_BUCKET + 1, size // _KEYS_PER_SPARE_POSITION + 8


def build_perfect_hash(keys: np.ndarray) -> PerfectHash:
    """Build a minimal perfect hash for distinct uint64 keys, independent of their order."""
    hashes = np.unique(splitmix64(keys))
    if len(hashes) < len(keys):
        raise ValueError("the keys of a perfect hash must be distinct")
    n_buckets, n_spare = table_lengths(len(keys))
    buckets = _reduce_to_range(hashes, n_buckets)
    bucket_sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(n_buckets, ENTRY_TYPE)
    occupied = np.zeros(len(keys) + n_spare, bool)
    for size in np.unique(bucket_sizes)[::-1]:
        key_indices = np.flatnonzero(bucket_sizes == size)
        key_indices = key_indices[
            np.argsort(buckets[key_indices], kind="stable")
        ].reshape(-1, size)
        pilots[buckets[key_indices[:, 0]]] = _find_pilots(hashes[key_indices], occupied)
    redirects = np.zeros(n_spare, ENTRY_TYPE)
    redirects[occupied[len(keys) :]] = np.flatnonzero(~occupied[: len(keys)])
    return PerfectHash(len(keys), pilots, redirects)


def _find_pilots(buckets: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    """Find pilots for equal-sized buckets (one row of hashes each), updating `occupied` in place.

    All pending buckets try the same pilot in each iteration.
    """
    pilots = np.zeros(len(buckets), ENTRY_TYPE)
    pending = np.arange(len(buckets))
    while len(pending):
        positions = _compute_positions(
            buckets[pending], pilots[pending, None], len(occupied)
        )
        is_first_occurrence = np.zeros(positions.size, bool)
        is_first_occurrence[np.unique(positions, return_index=True)[1]] = True
        fits = (
            is_first_occurrence.reshape(positions.shape) & ~occupied[positions]
        ).all(axis=1)
        occupied[positions[fits]] = True
        pending = pending[~fits]
        pilots[pending] += 1
    return pilots


def _compute_positions(
    hashes: np.ndarray, pilots: np.ndarray, table_size: int
) -> np.ndarray:
    return _reduce_to_range(
        splitmix64(hashes ^ splitmix64(pilots.astype(np.uint64))), table_size
    )


def _reduce_to_range(hashes: np.ndarray, modulus: int) -> np.ndarray:
    return (hashes % np.uint64(modulus)).astype(np.int64)
