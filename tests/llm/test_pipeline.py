from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from filmkin.llm.queries import PACKING_TOKENIZER
from filmkin.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_token_ids,
    prose,
    table,
    words_of,
)

CLEAN_TEXTS = {100 + i: prose(100 + i, 120) for i in range(150)}
MIXED, LONG = 9, len(EDGE_CASE_TEXTS) - 1


def write_inputs(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    low_quality_texts = {
        300 + i: " | ".join(words_of(prose(300 + i, 60))) for i in range(20)
    }
    # The email address is synthetic.
    duplicate_and_pii_texts = {
        400: CLEAN_TEXTS[100],
        401: apply_random_edits(CLEAN_TEXTS[101], 0, 1),
        402: f"{prose(7, 30)} jo [at] ex.org",
    }
    rows = [
        *(
            (i, text, "en", "ab"[i % 2], len(text))
            for i, text in (
                CLEAN_TEXTS | low_quality_texts | duplicate_and_pii_texts
            ).items()
        ),
        *enumerate(EDGE_CASE_TEXTS),
        (102, CLEAN_TEXTS[102], "en", "a", len(CLEAN_TEXTS[102])),
        (None, prose(8, 30)),
    ]
    labels = [*((i, 1) for i in CLEAN_TEXTS), *((i, 0) for i in range(300, 310))]
    return write_inputs(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


@pytest.fixture(scope="module")
def results(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return sorted(row.doc_id for row in rows)


def test_removes_low_quality_documents_then_duplicates(results):
    assert ids(results["quality_rules"]) == sorted(
        [MIXED, LONG, *CLEAN_TEXTS, 102, 400, 401, 402]
    )
    assert ids(results["near_duplicates"]) == [MIXED, LONG, *CLEAN_TEXTS, 402]


def test_masks_only_pii(results):
    before = {row.doc_id: row.text for row in results["near_duplicates"]}
    after = {row.doc_id: row.text for row in results["personal_data"]}
    assert after == before | {402: f"{prose(7, 30)} [EMAIL]"}
    assert all(row.n_chars == len(row.text) for row in results["personal_data"])


def test_sources_are_resampled_to_match_weights(results):
    total_words = sum(len(words_of(row.text)) for row in results["personal_data"])
    for source, weight in (("a", 1), ("b", 2)):
        source_words = sum(
            len(words_of(r.text)) for r in results["source_mix"] if r.source == source
        )
        assert source_words == pytest.approx(total_words * weight / 6, abs=100)


def test_packed_sequences_decode_to_mixed_texts(results):
    reassembled = defaultdict(list)
    for piece in sorted(results["packing"], key=lambda piece: piece.start):
        reassembled[piece.doc_id, piece["copy"]] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    )
    decoded = [
        (doc_id, tokenizer.decode(token_ids[:-1]))
        for (doc_id, _), token_ids in reassembled.items()
    ]
    assert sorted(decoded) == sorted(
        (row.doc_id, row.text) for row in results["source_mix"]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_raw_edge_case_rows_and_preserves_schema(
    spark, folder, name, stage
):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    output_df = stage(spark, docs, folder)
    assert output_df.dtypes == docs.dtypes
    rows = output_df.collect()
    assert {(row.kept, row.copies, row.place) for row in rows} == {("other",) * 3}
    blank_texts = {row.doc_id: row.text for row in rows if not words_of(row.text)}
    keeps_blank_texts = name in ("near_duplicates", "personal_data")
    assert blank_texts == (
        dict(enumerate(EDGE_CASE_TEXTS[:3])) if keeps_blank_texts else {}
    )
    assert EDGE_CASE_TEXTS[LONG] in {row.text for row in rows}
    assert (None in {row.doc_id for row in rows}) == (name == "personal_data")


def test_packing_handles_raw_edge_case_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces_df = corpus_pipeline.pack_sequences(spark, docs, folder)
    lengths = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    expected = [
        len(token_ids) + 1
        for token_ids in reference_token_ids(PACKING_TOKENIZER, EDGE_CASE_TEXTS)
    ]
    assert [
        lengths[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == expected and expected[:2] == [1, 1]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).collect()
        == []
    )
