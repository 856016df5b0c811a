"""Prefix filtering for set similarity joins on document shingles (Xiao et al., 2008).

Within a neighborhood, shingles are sorted by ascending document frequency. No shingle before the
first one that two documents share can be in their intersection. This bounds the size of a matching
document (the `reach` at that shingle), and beyond a short prefix no size can meet the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from filmkin.llm.counting_tree import AggregationTree
from filmkin.llm.shingles import SimilarityConfig, shingle_sets
from filmkin.llm.texts import estimate_num_partitions, splitmix64

_BATCH_BYTES = 4 << 20
_PREFIX_SCHEMA = (
    "neighborhood long, doc_id long, n_shingles long, shingle long, reach long"
)


def find_shared_prefixes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return prefix shingles as rows (neighborhood, doc_id, n_shingles, shingle, reach).

    `docs` has columns (neighborhood, doc_id, text), and every text must contain at least one word.
    Any two similar documents in a neighborhood share an output shingle at which neither's size
    exceeds the other's reach. Shingles that occur in only one document are dropped, so a text with
    many unique shingles, such as one that only shares a template, produces no rows.
    """
    num_partitions = estimate_num_partitions(docs, _BATCH_BYTES)
    tree = AggregationTree(num_partitions, width=1)
    batched = docs.select("neighborhood", "doc_id", "text").withColumn(
        "batch", pmod(xxhash64("doc_id"), lit(num_partitions)).cast("int")
    )
    batches = tree.deal(batched, "batch").groupBy("batch")

    def request_counts(batch: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            _flatten_shingle_sets(batch, config)[0], return_counts=True
        )
        return tree.ask(batch["batch"][0].as_py(), shingles, counts[None])

    def select_prefixes(batch: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_prefix_table(batch, tree.counts_in(responses)[0], config)

    return batches.cogroup(tree.answers(batches, request_counts)).applyInArrow(
        select_prefixes, _PREFIX_SCHEMA
    )


def _flatten_shingle_sets(
    batch: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes, salted by neighborhood, and the size of each set."""
    sets = shingle_sets(batch["text"], config.shingle_words)
    sizes = np.array([len(hashes) for hashes in sets])
    salts = splitmix64(batch["neighborhood"].to_numpy().view(np.uint64))
    return np.concatenate(sets) ^ np.repeat(salts, sizes), sizes


def _build_prefix_table(
    batch: pa.Table, doc_freqs: np.ndarray, config: SimilarityConfig
) -> pa.Table:
    shingles, sizes = _flatten_shingle_sets(batch, config)
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)
    shingle_ids = shingle_ids[
        np.lexsort((shingle_ids, doc_freqs[shingle_ids], doc_indices))
    ]

    suffix_sizes = np.cumsum(sizes)[doc_indices] - np.arange(len(doc_indices))
    numerator, denominator = config.ratio
    max_match_sizes = (
        suffix_sizes * (numerator + denominator) // numerator - sizes[doc_indices]
    )
    is_shared_prefix = (max_match_sizes >= suffix_sizes) & (doc_freqs[shingle_ids] > 1)
    return pa.table(
        {
            "neighborhood": batch["neighborhood"].take(doc_indices[is_shared_prefix]),
            "doc_id": batch["doc_id"].take(doc_indices[is_shared_prefix]),
            "n_shingles": sizes[doc_indices[is_shared_prefix]],
            "shingle": unique_shingles[shingle_ids[is_shared_prefix]].view(np.int64),
            "reach": max_match_sizes[is_shared_prefix],
        }
    )
