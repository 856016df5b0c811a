"""All keys and passwords in these tests are synthetic, mostly from a seeded generator."""

from __future__ import annotations

import hashlib
import random
import re
import string
import time

import numpy as np
import pyarrow.compute
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession, functions, types

from filmkin.llm.character_models import _extract_trigrams, train
from filmkin.llm.queries import read_table, secret_report
from filmkin.llm.secret_samples import generate_labelled_samples
from filmkin.llm.secret_scan import (
    PATTERN_KINDS,
    RandomnessThresholds,
    find_secrets,
    detect_secret_spans,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_parquet_rows, table
from tests.support import rows_of

SAMPLES_SCHEMA = "text string, is_random boolean"
BASE62 = string.ascii_letters + string.digits
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def key(seed: int, length: int = 40, alphabet: str = BASE62) -> str:
    return "".join(random.Random(f"test {seed}").choices(alphabet, k=length))


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train(generate_labelled_samples(read_table(spark, sample_dir, "documents")))


TEXT_FRAGMENTS = [
    *"\"' :=\n😀g",
    "PassWd",
    "toKen",
    "token",
    "api_Key",
    "AKIA",
    "Z1" * 3,
    "abcdef01",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from([*TEXT_FRAGMENTS, "secret=", "0" * 24])).map("".join))
def test_pattern_spans_match_brute_force(model, text):
    spans = find_secrets([text], model)[0]
    assert [span for span in spans if span[0] != "random"] == reference_spans(text)


@settings(deadline=None)
@given(st.lists(st.text("aeXq7_é", max_size=12), min_size=1))
def test_evidence_is_max_subarray_sum_of_log_ratios(model, strings):
    for text, bits in zip(strings, model.evidence(strings)):
        log_ratios = model.log_ratios[_extract_trigrams([text])[0]][
            : len(text)
        ].tolist()
        offsets = range(len(text) + 1)
        assert bits * 256 == max(
            sum(log_ratios[start:end]) for start in offsets for end in offsets
        )


@pytest.mark.parametrize(
    "alphabet, length",
    [
        (BASE62, 24),
        (BASE62 + "+/", 40),
        (string.ascii_letters, 32),
        (string.ascii_uppercase + string.digits, 40),
        (string.ascii_lowercase + string.digits, 40),
        ("0123456789ABCDEF", 32),
    ],
)
def test_detects_held_out_keys(model, alphabet, length):
    texts = [f"é sent with {key(seed, length, alphabet)}, twice" for seed in range(500)]
    detections = find_secrets(texts, model)
    assert detections.count([("random", 12, 12 + length)]) >= 0.95 * len(texts)


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
def test_detects_long_single_case_alphabetic_keys(model, alphabet):
    """Each letter adds less than one bit of evidence, so short keys are classified as words."""
    detections = find_secrets([key(seed, 96, alphabet) for seed in range(500)], model)
    assert detections.count([("random", 0, 96)]) >= 0.9 * len(detections)


def test_false_positive_rate_is_low_on_unseen_identifiers(model):
    namespaces = [
        DataFrame,
        SparkSession,
        functions,
        types,
        np,
        pytest,
        pyarrow,
        pyarrow.compute,
    ]
    names = sorted(
        {name for namespace in namespaces for name in dir(namespace) if len(name) >= 16}
    )
    flagged = [name for name, spans in zip(names, find_secrets(names, model)) if spans]
    assert len(names) > 200 and len(flagged) <= len(names) / 100, flagged


@pytest.mark.parametrize(
    "text",
    [
        "AbstractSingletonProxyFactoryBean and XMLHttpRequestEventTarget",
        "/usr/lib/x86_64-linux-gnu/libstdc++/include/bits",
        "MAX_CONCURRENT_DOWNLOADS_PER_HOST=1000000000000000000000",
        "report-2024-03-15-final_v2 4111-1111-1111-1111 2669109448945250",
        "Donaudampfschifffahrtsgesellschaft internationalization",
        "x" * 5000 + " " + "-" * 80 + " " + "X" * 40,
        prose(1, 5000).replace(" ", "_"),
    ],
    ids=lambda text: text[:16],
)
def test_ordinary_text_is_not_flagged(model, text):
    assert find_secrets([text], model) == [[]]


def test_model_adds_spans_without_replacing_pattern_spans(model):
    hex_key = key(1, 32, "0123456789abcdef")
    path = f"example/services/incoming/messages/{key(2, 30)}"
    text = f"{hex_key} token: '{key(3, 42)}==' hooks.{path}"
    assert [
        (kind, text[start:end]) for kind, start, end in find_secrets([text], model)[0]
    ] == [
        ("hex", hex_key),
        ("assign", f"token: '{key(3, 42)}=="),
        ("random", f"{key(3, 42)}=="),
        ("random", path),
    ]


def test_spans_with_same_start_are_ordered_by_kind(model):
    text = key(4, 32, "0123456789abcdef") + "Z" + key(5)
    assert find_secrets([text], model) == [[("hex", 0, 32), ("random", 0, 73)]]


def test_training_labels_determine_what_is_flagged_as_random(spark):
    def predict(random_alphabet):
        rows = [
            (key(n, 30, a), a == random_alphabet)
            for n in range(200)
            for a in ("bdk", "mnt")
        ]
        fitted = train(
            table(
                spark, [*rows, (None, True), ("", False), ("bdk", None)], SAMPLES_SCHEMA
            )
        )
        detections = find_secrets(
            [key(-1, 30, "bdk"), key(-1, 30, "mnt")],
            fitted,
            RandomnessThresholds(20, 10),
        )
        return list(map(bool, detections))

    assert predict("bdk") == [True, False] and predict("mnt") == [False, True]
    assert not train(table(spark, [], SAMPLES_SCHEMA)).log_ratios.any()


def test_samples_are_bounded_and_independent_of_row_order(spark):
    rows = [(n, prose(n, 20)) for n in range(200)]
    samples = rows_of(
        generate_labelled_samples(documents(spark, rows), max_documents=10)
    )
    assert samples == rows_of(
        generate_labelled_samples(table(spark, rows[::-1]), max_documents=10)
    )
    assert (
        len(samples) == generate_labelled_samples(documents(spark, rows[:10])).count()
    )


@pytest.mark.parametrize(
    "unit", ["token", "token ", "token=", "AKIA", "a" * 31 + " ", "a1B", " "]
)
def test_adversarial_input_is_scanned_in_linear_time(model, unit):
    start_time = time.process_time()
    find_secrets(["secret" + unit * 100_000], model)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, key(6))] * 2,
        (None, f"{EDGE_CASE_TEXTS[-1]} passwd=aaaabbbb"),
    ]
    docs_df = documents(spark, rows)
    for training_df in (docs_df, docs_df.limit(0)):
        kinds = detect_secret_spans(
            "text", train(generate_labelled_samples(training_df))
        )["kind"]
        assert rows_of(docs_df.select("doc_id", kinds).collect()) == [
            *((doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))),
            *[(50, ["random"])] * 2,
            (None, ["assign"]),
        ]
    assert docs_df.limit(0).select(kinds).collect() == []


def test_secret_report_matches_reference_on_sample_data(spark, sample_dir):
    report = {row.doc_id: row for row in secret_report(spark, sample_dir).collect()}
    docs = read_parquet_rows(sample_dir, "documents")
    assert len(report) == len(docs)
    for row in docs:
        actual, spans = report[row["doc_id"]], reference_spans(row["text"])
        formatted = ["%s:%d:%d" % span for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        assert list(actual[1:5]) == [
            *counts,
            hashlib.sha256(",".join(formatted).encode()).hexdigest(),
        ]
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", actual.spans) == formatted
        assert spans or not actual.spans
