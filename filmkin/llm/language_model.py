"""Cross-entropy difference between a target and a background n-gram model (Moore and Lewis, 2010).

The two models share the full corpus vocabulary and back off to the same distribution over it. They
use the same order and interpolated smoothing, and the background counts are scaled to the size of
the target. As a result, they differ only in their training text.

Neither model is ever held on a single machine. Each batch of documents counts its own n-grams, looks
up their global counts through an `AggregationTree`, and uses those to score its tokens.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from filmkin.llm.counting_tree import MAX_FAN_OUT, AggregationTree
from filmkin.llm.texts import (
    estimate_num_partitions,
    run_start_mask,
    splitmix64,
    select_texts,
)

_LOSS_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"
_TOKEN_PATTERN = re.compile(rb"[^\s!-/:-@\[-`{-~]+|\S")
_BOUNDARY_HASH = np.array([1], np.uint64)


@dataclass(frozen=True)
class SmoothingConfig:
    """Settings for smoothing with pseudo-counts distributed according to the next lower order.

    Each context gets pseudo-counts equal to `prior` plus its own count, so the lower order always
    contributes. Unigrams get `vocabulary_share` of the target size, distributed as in the full corpus.
    """

    order: int = 2
    prior: float = 1000.0
    vocabulary_share: float = 0.02

    def __post_init__(self):
        if self.order < 1 or self.prior <= 0 or self.vocabulary_share <= 0:
            raise ValueError(f"out of range: {self}")


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    batch_bytes: int = 4 << 20,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return (doc_id, n_tokens, target_loss, background_loss, score), in bits per token.

    The background model is trained on all documents, and the target model on those whose doc_id is
    in `target_ids`. `score` is the mean per-token target loss minus background loss, so lower means
    more similar to the target. Scoring is leave-one-out, so a document gains nothing from being in a
    model's training set, and using the whole corpus as the target gives 0. Duplicates bias the score
    towards the model that contains them; deduplicate first if that matters. Tokens are words with A
    to Z lowercased, ASCII punctuation marks, and a boundary token that wraps from last to first.

    A null or empty text has only the boundary token. Texts are never truncated. Rows are
    deduplicated by doc_id, keeping the greatest text, and rows with a null doc_id are dropped. Other
    columns are ignored. With no target documents all scores are 0; empty input gives an empty result.
    """
    texts = select_texts(docs)
    n_partitions = estimate_num_partitions(texts, batch_bytes)
    target_flags = target_ids.selectExpr("bigint(doc_id)", "string(NULL)", "true")
    combined = (
        texts.withColumn("is_target", lit(False))
        .union(target_flags)
        .where("doc_id IS NOT NULL")
    )
    batched = combined.withColumn(
        "batch", pmod(xxhash64("doc_id"), lit(n_partitions)).cast("int")
    )
    tree = AggregationTree(n_partitions, width=2, max_fan_out=max_fan_out)
    batches = (
        tree.deal(batched, "batch")
        .groupBy("batch", "doc_id")
        .agg(F.max("text").alias("text"), F.max("is_target").alias("is_target"))
        .where("text IS NOT NULL")
        .groupBy("batch")
    )

    def request_counts(batch: pa.Table) -> pa.Table:
        return tree.ask(
            batch["batch"][0].as_py(), *_NgramBatch(batch, smoothing.order).counted()
        )

    def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = _NgramBatch(batch, smoothing.order)
        global_counts = tree.counts_in(responses)
        columns = [
            batch["doc_id"],
            ngrams.lengths,
            *ngrams.losses(global_counts, smoothing),
        ]
        return pa.table(
            columns, ["doc_id", "n_tokens", "target_loss", "background_loss"]
        )

    losses = batches.cogroup(tree.answers(batches, request_counts)).applyInArrow(
        score_batch, _LOSS_SCHEMA
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _hash_tokens(text: bytes) -> np.ndarray:
    tokens = _TOKEN_PATTERN.findall(text.lower())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    return np.append(hashes, _BOUNDARY_HASH)


class _NgramBatch:
    """The n-grams of a batch: one empty n-gram per document, then one per token for each order."""

    def __init__(self, batch: pa.Table, order: int):
        texts = batch["text"].cast(pa.large_binary())
        documents = [_hash_tokens(text.as_py()) for text in texts]
        self.lengths = np.array([len(tokens) for tokens in documents])
        self._is_target = batch["is_target"].to_numpy()
        self._starts = np.cumsum(self.lengths) - self.lengths
        tokens = np.concatenate(documents)
        self._previous = np.arange(-1, len(tokens) - 1)
        self._previous[self._starts] += self.lengths

        keys = [np.zeros(len(documents), np.uint64), tokens]
        for _ in range(1, order):
            keys.append(splitmix64(keys[-1][self._previous]) + tokens)
        doc_indices = np.arange(len(documents), dtype=np.int32)
        keys = np.concatenate(keys)
        self._sorting = np.argsort(keys, kind="stable")
        keys = keys[self._sorting]
        ngram_doc_indices = np.concatenate(
            [doc_indices, *[np.repeat(doc_indices, self.lengths)] * order]
        )
        self._owners = ngram_doc_indices[self._sorting]
        # The empty n-gram is counted once per token, so its global count is the corpus size.
        self._weights = np.where(
            self._sorting < len(documents), self.lengths[self._owners], 1
        )
        self._is_new_key = run_start_mask(keys)
        self._keys = keys[self._is_new_key]

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys with their target and background counts."""
        key_starts = np.flatnonzero(self._is_new_key)
        target_weights = self._weights * self._is_target[self._owners]
        return self._keys, np.add.reduceat(
            np.stack([target_weights, self._weights]), key_starts, axis=1
        )

    def losses(
        self, global_counts: np.ndarray, smoothing: SmoothingConfig
    ) -> list[np.ndarray]:
        """Return each document's mean leave-one-out loss under the target and background models."""
        key_indices = np.cumsum(self._is_new_key) - 1
        is_group_start = self._is_new_key | run_start_mask(self._owners)
        in_doc_counts = np.add.reduceat(self._weights, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        target, background = global_counts.view(np.int64)
        corpus_size, unigram_counts, *_ = self._by_order(background[key_indices])
        base_probs = unigram_counts / corpus_size[0]
        target = self._by_order(
            target[key_indices] - in_doc_counts * self._is_target[self._owners]
        )
        background = self._by_order(background[key_indices] - in_doc_counts)
        scale = target[0] / np.maximum(background[0], 1)
        return [
            self._mean_loss(target, np.ones(len(scale)), base_probs, smoothing),
            self._mean_loss(background, scale, base_probs, smoothing),
        ]

    def _by_order(self, sorted_values: np.ndarray) -> list[np.ndarray]:
        values = np.empty(len(sorted_values))
        values[self._sorting] = sorted_values
        n_documents = len(self.lengths)
        return [
            values[:n_documents],
            *values[n_documents:].reshape(-1, len(self._previous)),
        ]

    def _mean_loss(
        self,
        counts: list[np.ndarray],
        scale: np.ndarray,
        base_probs: np.ndarray,
        smoothing: SmoothingConfig,
    ) -> np.ndarray:
        context_counts = np.repeat(counts[0] * scale, self.lengths)
        scale = np.repeat(scale, self.lengths)
        probs = base_probs
        prior = 1 + smoothing.vocabulary_share * context_counts
        for ngram_counts in counts[1:]:
            ngram_counts = ngram_counts * scale
            probs = (ngram_counts + prior * probs) / (context_counts + prior)
            context_counts = ngram_counts[self._previous]
            prior = smoothing.prior + context_counts
        return np.add.reduceat(-np.log2(probs), self._starts) / self.lengths
