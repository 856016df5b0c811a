"""Group near-duplicate texts using LSH forest candidates verified on full shingle sets.

Documents with identical shingle sets are deduplicated first. The forest's candidate edges connect
the rest into neighborhoods, and every similar pair within a neighborhood ends up in the same group,
even if the two were never adjacent in a tree. Only documents that have a neighbor are shuffled and
shingled again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_count
from pyspark.sql.pandas.types import from_arrow_schema

from filmkin.llm.components import components, with_component
from filmkin.llm.id_filter import split_by_bloom_filter
from filmkin.llm.lsh_forest import LshForest, build_neighbor_edges
from filmkin.llm.neighborhoods import find_verified_edges
from filmkin.llm.shingles import SimilarityConfig, shingle_sets
from filmkin.llm.texts import WORD_PATTERN, split_batches_by_bytes, select_texts
from filmkin.operators.ranking import top_k_per_group
from filmkin.sources.scratch import materialize

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "roots": pa.list_(pa.int64()),
        "branches": pa.list_(pa.int32()),
    }
)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates and return (doc_id, n_shingles, component_id, kept) per document.

    Two texts match if the Jaccard similarity of their shingle sets is at least `threshold`. The
    forest misses a pair exactly at the threshold with probability at most `miss_chance`.
    `component_id` is the lowest doc_id in the connected component, and that document is kept.

    A null text, or one without words, has no shingles and matches nothing. Long texts are not
    truncated. Rows with a duplicate doc_id each produce an output row; if their texts differ, near
    duplicates of any of them match that doc_id. Rows with a null doc_id are dropped. Other columns
    are ignored, and empty input produces an empty result.
    """
    texts = select_texts(docs).dropna()
    sketches = materialize(_compute_sketches(texts, similarity))
    non_empty_sketches = sketches.where("n_shingles > 0")
    unique_sketches = materialize(
        top_k_per_group(non_empty_sketches, ["digest"], ["doc_id"], 1)
    )
    neighborhoods = components(build_neighbor_edges(unique_sketches))
    doc_components = components(
        find_verified_edges(_get_neighborhood_members(neighborhoods, texts), similarity)
    )

    # Documents without shingles have no canonical document, so they fall back to their own doc_id.
    canonical_ids = unique_sketches.selectExpr("digest", "doc_id AS original")
    docs_with_canonical_id = sketches.join(canonical_ids, "digest", "left").selectExpr(
        "doc_id", "n_shingles", "ifnull(original, doc_id) AS original"
    )
    return with_component(
        docs_with_canonical_id, "original", doc_components, "component_id"
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    forest = LshForest(similarity.threshold, similarity.miss_chance, similarity.seed)

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, 4 << 20):
            rows = (
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    *forest.labels(shingles),
                )
                for shingles in shingle_sets(batch["text"], similarity.shingle_words)
            )
            yield pa.record_batch([batch["doc_id"], *zip(*rows)], schema=_SKETCH_SCHEMA)

    return texts.mapInArrow(sketch_batches, from_arrow_schema(_SKETCH_SCHEMA))


def _get_neighborhood_members(neighborhoods: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize (doc_id, neighborhood, text, n_shingles) for every document with a neighbor.

    `n_shingles` is only used to size work blocks here, so the word count (an upper bound) suffices.
    """
    roots = (
        neighborhoods.select("component", "component")
        .toDF("node", "component")
        .distinct()
    )
    members = neighborhoods.union(roots).toDF("doc_id", "neighborhood")
    member_ids = neighborhoods.selectExpr("explode(array(node, component)) AS doc_id")
    candidate_texts, _ = split_by_bloom_filter(texts, member_ids)
    # Members grow with the corpus, so never broadcast them: a sort-merge join works at any scale.
    member_texts = members.hint("merge").join(
        candidate_texts.where(col("text").rlike(WORD_PATTERN)), "doc_id"
    )
    return materialize(
        member_texts.withColumn("n_shingles", regexp_count("text", lit(WORD_PATTERN)))
    )
