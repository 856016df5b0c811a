"""Word shingle sets, and exact Jaccard similarity clustering for a bounded number of sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from filmkin.llm.components import merge
from filmkin.llm.texts import run_start_mask, hash_ngrams, hash_words

_RARE_SHINGLE_MAX_DOCS = 24
_MAX_CELLS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching criteria and size limits for each block of comparisons."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-4
    seed: int = 0
    block_documents: int = 1024
    block_shingles: int = 500_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold still match."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of `width`-word shingles; a shorter text is one shingle."""
    word_hashes = hash_words(text)
    hashes = np.sort(hash_ngrams(word_hashes, max(1, min(width, len(word_hashes)))))
    return hashes[run_start_mask(hashes)]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the `shingle_set` of each text."""
    return [
        shingle_set(text, width) for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def cluster_similar_sets(
    sets: Sequence[np.ndarray], config: SimilarityConfig
) -> np.ndarray:
    """Label each set with the lowest index in its connected component of the similarity graph."""
    numerator, denominator = config.ratio
    sizes = np.array([len(hashes) for hashes in sets])
    overlaps = _intersection_sizes(sets, sizes)
    roots = np.arange(len(sets))
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // len(sets))
    for start in range(0, len(sets), chunk_size):
        intersection = overlaps[start : start + chunk_size].astype(np.int64)
        union = sizes[start : start + chunk_size, None] + sizes - intersection
        rows, columns = np.nonzero(intersection * denominator >= union * numerator)
        merge(roots, rows + start, columns)
    return roots


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes, exact above the diagonal; other cells may undercount.

    Rare shingles are counted by enumerating the pairs of sets that contain them. Common shingles
    are counted by multiplying a set-by-shingle incidence matrix with its transpose.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    doc_indices = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    shingle_ids = np.cumsum(run_start_mask(shingles[order]), dtype=np.int32)
    doc_freqs = np.bincount(shingle_ids).astype(np.int32)[shingle_ids]
    overlaps = np.zeros((len(sets), len(sets)), np.int32)

    positions = np.flatnonzero(doc_freqs <= _RARE_SHINGLE_MAX_DOCS)
    padded_ids = np.append(shingle_ids, 0)
    for offset in range(1, min(_RARE_SHINGLE_MAX_DOCS, len(sets))):
        positions = positions[padded_ids[positions + offset] == shingle_ids[positions]]
        np.add.at(
            overlaps.reshape(-1),
            doc_indices[positions] * len(sets) + doc_indices[positions + offset],
            1,
        )

    is_common = doc_freqs > _RARE_SHINGLE_MAX_DOCS
    doc_indices = doc_indices[is_common]
    columns = np.cumsum(run_start_mask(shingle_ids[is_common])) - 1
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // len(sets))
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), columns[chunk.stop - 1] + 1 - start), np.float32
        )
        incidence[doc_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
