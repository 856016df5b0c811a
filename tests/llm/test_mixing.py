from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import when

from filmkin.llm.mixing import MixSizeConfig, cyclic_weights, mix_sources
from filmkin.llm.queries import MIX_SIZE, source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_parquet_rows,
    words_of,
)
from tests.support import rows_of

SIZE = MixSizeConfig(block_words=12, blocks_per_shard=500)
WEIGHTS = cyclic_weights([1, 2, 3])


def totals(pairs) -> Counter:
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + index % 3 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            targets |= {
                source: weight * words_per_weight for source, weight in weights.items()
            }
            return {source: targets[source] for source in sorted_sources}
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_near_targets(mixed_rows, sizes: Counter, block_words: int):
    targets = reference_targets(sizes)
    sampled_words = totals((row.source, row.taken) for row in mixed_rows)
    for row in mixed_rows:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= block_words / 2 + 1e-6
    truncated_counts = Counter(
        row.source for row in mixed_rows if row.size and row.taken % row.size
    )
    assert max(truncated_counts.values(), default=0) <= 1


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 12 + ["Zed", "Zed", "é", "😀", "\uffff", "", None, None]
    return [
        *((i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
        *((100 + i, prose(i, 20 + i % 200), None, sources[i % 20]) for i in range(600)),
        *[(50, "the same row", None, "tiny")] * 2,
        (None, "no id", None, "tiny"),
        (51, None, None, "wordless"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), WEIGHTS, SIZE)


@pytest.fixture(scope="module")
def sizes(rows):
    return totals((source, len(words_of(text))) for _, text, _, source in rows)


def test_source_word_counts_are_near_targets(mix, rows, sizes):
    mixed_rows = mix.documents.collect()
    assert len(mixed_rows) == len(rows)
    assert_near_targets(mixed_rows, sizes, SIZE.block_words)


def test_quotas_match_sequential_block_allocation(mix, sizes):
    quotas = {(shard, source): count for shard, source, count in mix.quotas.collect()}
    last_shard = max(shard for shard, _ in quotas)
    targets = dict(mix.documents.select("source", "target").collect())
    sorted_sources = list(reference_targets(sizes))
    allocated = Counter()
    expected = Counter()
    for block_index in range(500 * last_shard):
        next_source = max(
            sorted_sources,
            key=lambda source: targets[source] / (2 * allocated[source] + 1),
        )
        allocated[next_source] += 1
        expected[block_index // 500, next_source] += 1
    assert {
        key: count for key, count in quotas.items() if key[0] < last_shard
    } == expected


def test_pieces_fill_blocks_with_sampled_words(mix):
    pieces = mix.pieces.collect()
    sampled_words = totals(mix.documents.select("doc_id", "taken").collect())
    assert totals((piece.doc_id, piece.n_words) for piece in pieces) == +sampled_words
    block_sizes = totals(
        ((piece.shard, piece.source, piece.block), piece.n_words) for piece in pieces
    )
    quotas = {(shard, source): count for shard, source, count in mix.quotas.collect()}
    assert Counter(key[:2] for key in block_sizes) == quotas
    partial_blocks = Counter(
        source
        for (_, source, _), n_words in block_sizes.items()
        if n_words != SIZE.block_words
    )
    assert (
        max(block_sizes.values()) == SIZE.block_words
        and max(partial_blocks.values()) == 1
    )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, rows, mix):
    def run_mix(seed):
        docs = documents(spark, rows[::-1]).repartition(7)
        return rows_of(mix_sources(docs, WEIGHTS, SIZE, seed).documents)

    assert run_mix(0) == rows_of(mix.documents) != run_mix(1)


def test_uses_configured_block_size_and_breaks_ties_by_source_order(spark):
    docs = documents(
        spark, [(n, "word " * 10, None, source) for n, source in enumerate("ba")]
    )
    result = mix_sources(
        docs, cyclic_weights([1]), MixSizeConfig(block_words=5, blocks_per_shard=1)
    )
    assert rows_of(result.quotas) == [
        (0, "a", 1),
        (1, "b", 1),
        (2, "a", 1),
        (3, "b", 1),
    ]


def test_sources_without_a_weight_are_excluded(spark):
    docs = documents(
        spark, [(1, "a b c d", None, "books"), (2, "e f g h", None, "spam")]
    )
    size_config = MixSizeConfig(block_words=4)
    mixed_df = mix_sources(
        docs, lambda source, _: when(source == "books", 1), size_config
    ).documents
    assert rows_of(mixed_df.select("doc_id", "target", "taken")) == [
        (1, 8.0, 8),
        (2, 0.0, 0),
    ]


@pytest.mark.parametrize(
    "given, wanted", [([], []), ([(1,)], [(1, None, 0, 0, 0.0, 0)])]
)
def test_handles_input_without_words(spark, given, wanted):
    result = mix_sources(documents(spark, given), WEIGHTS)
    assert rows_of(result.documents) == wanted and result.pieces.isEmpty()


def test_sample_data_word_counts_are_near_targets(spark, sample_dir):
    docs = read_parquet_rows(sample_dir, "documents")
    sample_sizes = totals((row["source"], len(words_of(row["text"]))) for row in docs)
    assert_near_targets(
        source_mix(spark, sample_dir).collect(), sample_sizes, MIX_SIZE.block_words
    )
