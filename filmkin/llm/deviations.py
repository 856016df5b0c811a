"""Delta-encode a neighborhood's documents against a template and link them by exact Jaccard.

A document's deviations are the symmetric difference between its shingles and the template's. Two
documents differ in exactly the deviations they don't share, so any template yields the same edges.
A representative one leaves only a few hashes per document, so far more documents fit in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from filmkin.llm.components import merge
from filmkin.llm.shingles import SimilarityConfig, shingle_sets
from filmkin.llm.texts import split_batches_by_bytes
from filmkin.operators.ranking import top_k_per_group
from filmkin.operators.search.sparse_rows import (
    SparseRows,
    concat_ranges,
    split_into_stripes,
)
from filmkin.sources.scratch import materialize

_TEMPLATE_SAMPLE_SIZE = 15
_BATCH_BYTES = 4 << 20
_CELLS_PER_STRIPE = 1 << 20
_MAX_MATRIX_CELLS = 1 << 23
# A deviation shared by more than this fraction of pairs is cheaper in a dense matrix product.
_DENSE_SHARE_THRESHOLD = 1 / 2000


def compute_template_deviations(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (doc_id, n_shingles, deviations) for materialized rows (neighborhood, doc_id, text).

    A neighborhood's template contains the shingles found in the majority of a small sample of its
    documents.
    """
    shingle_size = similarity.shingle_words

    def build_template(sample: pa.Table) -> pa.Table:
        all_shingles = np.concatenate(shingle_sets(sample["text"], shingle_size))
        shingles, doc_freqs = np.unique(all_shingles, return_counts=True)
        template = shingles[2 * doc_freqs > len(sample)].tobytes()
        return pa.table(
            {"neighborhood": sample["neighborhood"][:1], "template": [template]}
        )

    def diff_against_template(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            doc_shingles = shingle_sets(batch["text"], shingle_size)
            deviations = [
                np.setxor1d(
                    shingles, np.frombuffer(template.as_py(), np.uint64), True
                ).view(np.int64)
                for shingles, template in zip(doc_shingles, batch["template"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, doc_shingles), pa.int64()),
                    "deviations": pa.array(deviations, pa.list_(pa.int64())),
                }
            )

    samples = top_k_per_group(
        members, ["neighborhood"], [xxhash64("doc_id")], _TEMPLATE_SAMPLE_SIZE
    )
    templates = samples.groupBy("neighborhood").applyInArrow(
        build_template, "neighborhood long, template binary"
    )
    with_templates = members.join(materialize(templates), "neighborhood")
    return with_templates.mapInArrow(
        diff_against_template, "doc_id long, n_shingles long, deviations array<long>"
    )


def find_tile_component_roots(
    tile: pa.Table, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    `tile` has columns (n_shingles, deviations, is_left, is_right). An edge connects a left row to
    a similar right row. A row may be on both sides.
    """
    numerator, denominator = similarity.ratio
    n_deviations = pc.list_value_length(tile["deviations"]).to_numpy().astype(np.int64)
    n_shingles = tile["n_shingles"].to_numpy()
    # A pair meets the Jaccard threshold if its weighted overlap is at least its summed penalties.
    penalties = n_deviations * (denominator + numerator) - n_shingles * (
        denominator - numerator
    )
    overlap_weight = 2 * (denominator + numerator)

    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    roots = np.arange(len(tile))
    for stripe, overlaps in _iter_intersection_sizes(
        tile["deviations"].take(left), tile["deviations"].take(right)
    ):
        is_similar = (
            overlaps * overlap_weight - penalties[right]
            >= penalties[left[stripe], None]
        )
        rows, columns = np.nonzero(
            is_similar & (roots[left[stripe], None] != roots[right])
        )
        merge(roots, left[stripe[rows]], right[columns])
    return roots


def _iter_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each stripe of left set indices and its intersection sizes with every right set."""
    hashes = np.concatenate(
        [pc.list_flatten(side).to_numpy() for side in (left, right)]
    )
    distinct_hashes, term_ids = np.unique(hashes, return_inverse=True)
    left_rows, right_rows = (
        pc.list_parent_indices(side).to_numpy() for side in (left, right)
    )
    left_terms, right_terms = np.split(term_ids, [len(left_rows)])
    left_freqs, right_freqs = (
        np.bincount(side, minlength=len(distinct_hashes))
        for side in (left_terms, right_terms)
    )
    inverted_index = right_rows[np.argsort(right_terms, kind="stable")]
    offsets = np.cumsum(right_freqs) - right_freqs

    n_right = len(right)
    pair_counts = left_freqs * right_freqs
    n_dense = np.count_nonzero(
        pair_counts > _DENSE_SHARE_THRESHOLD * len(left) * n_right
    )
    n_dense = min(n_dense, _MAX_MATRIX_CELLS // max(n_right, 1))
    dense_index = np.full(len(distinct_hashes), n_dense)
    dense_index[np.argsort(-pair_counts)[:n_dense]] = np.arange(n_dense)
    right_matrix = np.zeros((n_dense + 1, n_right), np.float32)
    right_matrix[dense_index[right_terms], right_rows] = 1

    # A posting's weight is the number of inverted index entries to scan for it (0 for dense terms).
    left_sets = SparseRows(
        len(left),
        left_rows,
        left_terms,
        right_freqs[left_terms] * (dense_index[left_terms] == n_dense),
    )
    for stripe in split_into_stripes(
        (left_sets.totals(left_sets.weights) + n_right + n_dense) / _CELLS_PER_STRIPE
    ):
        stripe_rows, postings = left_sets.postings_of(stripe)
        left_matrix = np.zeros((len(stripe), n_dense + 1), np.float32)
        left_matrix[stripe_rows, dense_index[left_sets.terms[postings]]] = 1
        overlaps = (left_matrix[:, :-1] @ right_matrix[:-1]).astype(np.int64)
        matched_rows = inverted_index[
            concat_ranges(
                offsets[left_sets.terms[postings]], left_sets.weights[postings]
            )
        ]
        np.add.at(
            overlaps.reshape(-1),
            np.repeat(stripe_rows * n_right, left_sets.weights[postings])
            + matched_rows,
            1,
        )
        yield stripe, overlaps
