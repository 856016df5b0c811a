"""Count links between the token ids of two tokenizers and measure their support per document.

A link pairs an A token with a B token from the same alignment group. Links are never enumerated
individually: each side of a group is first reduced to its distinct ids. This keeps a long run of
one character cheap even when the two tokenizations share no token boundary within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    monotonically_increasing_id,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from filmkin.llm.alignment import (
    ALIGNMENT_COLUMNS,
    COUNT_COLUMNS,
    split_batches_by_tokens,
    unpack_integers,
)
from filmkin.llm.texts import run_start_mask, small_transfers
from filmkin.sources.scratch import materialize

MAX_BROADCAST_PAIRS = 2_000_000
_SUPPORT_COLUMNS = ("n_links", "n_best", "count_sum")
_RARE_LINKS_SCHEMA = "rare array<struct<pair: long, n: long>>"
_PAIRS_PER_FLUSH = 1 << 19
_BATCH_BYTES = 2 << 20


class LinkReport(NamedTuple):
    """Link statistics for a corpus, per id pair and per document.

    pairs       (a_id, b_id, n_documents, is_best): the pair's document frequency, and whether it is
                the highest for this A id; all tied pairs are marked as best
    documents   the input rows with `ALIGNMENT_COLUMNS` replaced by three counts: `n_links`,
                `n_best` (links whose pair is best) and `count_sum` (the sum of `n_documents` over
                all links)
    """

    pairs: DataFrame
    documents: DataFrame


def count_links(
    aligned: DataFrame, max_shared_pairs: int = MAX_BROADCAST_PAIRS
) -> LinkReport:
    """Count the links in the output of `align_tokens`, which is materialized once.

    Up to `max_shared_pairs` of the most frequent pairs are broadcast. Only the remaining rare pairs
    go through a shuffle join, so that join has no hot keys. The limit does not affect the result.

    Every row counts as a document, including duplicates. Rows without tokens get zero counts, and
    empty input gives empty results. Other columns are passed through unless their names collide
    with one of the three count columns.
    """
    passthrough = struct(*aligned.drop(*ALIGNMENT_COLUMNS, *_SUPPORT_COLUMNS)).alias(
        "others"
    )
    row_id = monotonically_increasing_id().alias("row")
    with small_transfers(aligned.sparkSession, _BATCH_BYTES):
        alignments = materialize(
            aligned.select(passthrough, row_id, *COUNT_COLUMNS, *ALIGNMENT_COLUMNS)
        )
        counts = materialize(_count_pair_documents(alignments))
        min_count = _min_broadcast_count(counts, max_shared_pairs)
        is_common = col("n_documents") >= min_count
        support = materialize(
            _add_common_pair_support(alignments, counts.where(is_common))
        )
    if min_count > 1:
        support = _with_rare_pairs(support, counts.where(~is_common))
    id_exprs = ["int(shiftright(pair, 32)) AS a_id", f"int(pair % {1 << 32}) AS b_id"]
    pairs = counts.selectExpr(*id_exprs, "n_documents", "is_best")
    return LinkReport(pairs, support.select("others.*", *_SUPPORT_COLUMNS))


def _count_pair_documents(alignments: DataFrame) -> DataFrame:
    # Each window partition holds one A id, so its size is bounded by B's vocabulary size.
    max_count = F.max("n_documents").over(Window.partitionBy(shiftright("pair", 32)))
    return (
        alignments.select(*COUNT_COLUMNS, *ALIGNMENT_COLUMNS)
        .mapInArrow(_partial_document_counts, "pair long, n_documents long")
        .groupBy("pair")
        .agg(F.sum("n_documents").alias("n_documents"))
        .withColumn("is_best", col("n_documents") == max_count)
    )


def _min_broadcast_count(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold that at most `max_pairs` pairs meet."""
    histogram = counts.groupBy(length(F.bin("n_documents"))).count().collect()
    for bit_length, n_pairs in sorted(histogram, reverse=True):
        max_pairs -= n_pairs
        if max_pairs < 0:
            return 1 << bit_length
    return 1


def _add_common_pair_support(
    alignments: DataFrame, common_pairs: DataFrame
) -> DataFrame:
    """Compute each row's support from `common_pairs` and collect its other links in `rare`."""
    columns = common_pairs.toArrow().sort_by("pair").columns
    # Append a sentinel that sorts after every pair. Rare pairs map to it and get zero support.
    with_sentinel = map(np.append, columns, (np.iinfo(np.int64).max, 0, False))
    broadcast_lookup = alignments.sparkSession.sparkContext.broadcast(
        list(with_sentinel)
    )

    def add_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_keys, n_documents, is_best = broadcast_lookup.value
        for batch in split_batches_by_tokens(batches):
            row_indices, pairs, n_links = _extract_links(batch)
            positions = np.searchsorted(pair_keys, pairs.dictionary)
            positions = np.where(
                pair_keys[positions] == pairs.dictionary, positions, -1
            )[pairs.indices]
            rows = batch.select(["others", "row"])
            for name, weights in zip(
                _SUPPORT_COLUMNS, (1, is_best[positions], n_documents[positions])
            ):
                totals = np.zeros(len(rows), np.int64)
                np.add.at(totals, row_indices, n_links * weights)
                rows = rows.append_column(name, pa.array(totals))
            rare_indices = np.flatnonzero(positions < 0)
            rare_links = _group_links_by_row(
                row_indices[rare_indices],
                pairs.take(rare_indices),
                n_links[rare_indices],
                len(rows),
            )
            yield rows.append_column("rare", rare_links)

    support_schema = StructType.fromDDL(
        ", ".join([*(f"{name} long" for name in _SUPPORT_COLUMNS), _RARE_LINKS_SCHEMA])
    )
    passthrough_schema = alignments.select("others", "row").schema
    return alignments.mapInArrow(
        add_support, StructType([*passthrough_schema, *support_schema])
    )


def _group_links_by_row(
    row_indices: np.ndarray, pairs: pa.DictionaryArray, n_links: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Return each row's distinct pairs with their link counts."""
    links = pa.table(
        {"owner": row_indices, "pair": pairs.cast(pa.int64()), "n": n_links}
    )
    sums = (
        links.group_by(["owner", "pair"], False)
        .aggregate([("n", "sum")])
        .sort_by("owner")
    )
    field_arrays = [sums[name].combine_chunks() for name in ("pair", "n_sum")]
    offsets = np.searchsorted(sums["owner"], np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(field_arrays, ["pair", "n"])
    )


def _with_rare_pairs(partial: DataFrame, rare: DataFrame) -> DataFrame:
    """Add the support from `rare` pairs. Rows with none are already complete and skip the shuffle."""
    rare_support = (
        partial.selectExpr("row", "inline(rare)")
        .join(rare, "pair")
        .groupBy("row")
        .agg(
            expr("sum(if(is_best, n, 0)) AS best"),
            expr("sum(n * n_documents) AS total"),
        )
    )
    completed = (
        partial.where("size(rare) > 0")
        .join(rare_support, "row")
        .selectExpr("others", "n_links", "n_best + best", "count_sum + total")
    )
    return (
        partial.where("size(rare) = 0")
        .select("others", *_SUPPORT_COLUMNS)
        .union(completed)
    )


def _partial_document_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts per pair, pre-aggregated in a bounded buffer."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(partial_counts)
            .group_by("pair", False)
            .aggregate([("n", "sum")])
        )
        return pa.table(
            {"pair": sums["pair"], "n_documents": sums["n_sum"]}
        ).to_batches()

    buffer = []
    for batch in split_batches_by_tokens(batches):
        row_indices, pairs, _ = _extract_links(batch)
        pair_row_keys = np.sort(
            pairs.indices.to_numpy().astype(np.int64) * len(batch) + row_indices
        )
        doc_counts = np.bincount(
            pair_row_keys[run_start_mask(pair_row_keys)] // len(batch)
        )
        buffer.append(pa.record_batch({"pair": pairs.dictionary, "n": doc_counts}))
        if sum(map(len, buffer)) > _PAIRS_PER_FLUSH:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _extract_links(
    rows: pa.RecordBatch,
) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Return the row index, packed id pair and link count for each distinct pair in each group."""
    a_ids, b_ids, a_sizes, b_sizes = (
        unpack_integers(rows[name]) for name in ALIGNMENT_COLUMNS
    )
    a_groups, a_ids, a_counts = _count_ids_per_group(a_ids, a_sizes)
    b_groups, b_ids, b_counts = _count_ids_per_group(b_ids, b_sizes)
    b_ids_per_group = np.bincount(b_groups)
    fanout = b_ids_per_group[a_groups]
    a_indices = np.repeat(np.arange(len(a_ids)), fanout)
    b_indices = (
        np.arange(len(a_indices))
        + (np.cumsum(b_ids_per_group)[a_groups] - np.cumsum(fanout))[a_indices]
    )
    group_to_row = np.repeat(np.arange(len(rows)), rows["n_groups"])
    pairs = pa.array((a_ids[a_indices] << 32) + b_ids[b_indices]).dictionary_encode()
    return (
        group_to_row[a_groups[a_indices]],
        pairs,
        a_counts[a_indices] * b_counts[b_indices],
    )


def _count_ids_per_group(
    ids: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (group index, token id, occurrence count) arrays for one side of the alignment."""
    keys = np.sort(
        np.repeat(np.arange(len(group_sizes)) << 32, group_sizes) + ids, kind="stable"
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    return (
        keys[run_starts] >> 32,
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )
