"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmkin.llm.personal_data import (
    PII_KINDS,
    find_spans,
    mask_text,
    mask_pii,
    detect_pii_spans,
)
from filmkin.llm.queries import personal_data_report
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_parquet_rows
from tests.support import rows_of


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(match: str) -> bool:
        luhn_terms = (
            sum(extract_digits(str(d * (1 + i % 2))))
            for i, d in enumerate(extract_digits(match)[::-1])
        )
        return 14 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"ab@@..+-_( )0129é",
    "255",
    "256",
    "4111 1111 1111 1111",
    "1.2.3",
    "x.org",
    " at ",
    "two",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(at)mail(dot)example(dot)org"),
        ("email", "jo dot doe at example dot com"),
        ("email", "jo AT example DOT com"),
        ("email", "jo.doe at example.com"),
        ("email", "john at example dot se"),
        ("email", "john  at  example  dot  com"),
        ("email", "john   [ at ]   example   (dot)   museum"),
        ("email", "john at " + "a dot " * 12 + "example"),
        ("email", "jo@example[.]com"),
        ("email", "jо.doe@exаmple.cοm"),
        ("email", "jo＠example．com"),
        ("email", "j\u200bo@exam\u00adple.\u200bcom"),
        ("ip", "10[.]0[.]0[.]25"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "192 dot 0 dot 2 dot 1 seven"),
        ("ip", "١٠.٠.٠.١"),
        ("card", "four" + " one" * 15),
        ("card", "4111 one-one-one-one 1111 １１１１"),
        ("card", "4O12 8888 8888 l88l"),
        ("card", "vier" + " eins" * 15),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "+ one (202) FIVE five five-0143"),
        ("phone", "＋\U0001d7cf 202\u2011555\u20110143"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, disguised):
    prefix = "😀 two [dot] x\u200b, écris: "
    suffix = " and then nine more."
    text = prefix + disguised + suffix
    obfuscated_spans = [span for span in find_spans(text) if span.disguised]
    assert [(span.kind, text[span.start : span.end]) for span in obfuscated_spans] == [
        (kind, disguised)
    ]
    assert mask_text(text) == f"{prefix}[{kind.upper()}]{suffix}"


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product, sold at example.com at two dot five.",
        "She stared at a dot matrix.",
        "One, two, three: someone plus nine others met at noon. Net gain 1.2.3 at last",
        "Привет, это обычный русский текст про версию 3.14",
        "999.1.1.1 and 4111 1111 1111 1112 and +1 555 and surplus 12025550143",
        " ".join(map(str, range(1900, 2100))),
        "Order 99994111111111111111 of 4111 1111 1111 1112 0000",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert find_spans(text) == [] and mask_text(text) == text


@pytest.mark.parametrize(
    "text, wanted",
    [
        ("+1 (202) 555-0143 192.0.2.17", "[PHONE] [IP]"),
        ("+1 202 555 0143 4111 1111 1111 1111", "[PHONE] [CARD]"),
        ("192.0.2.17 4111111111111111 4012888888881881", "[IP] [CARD] [CARD]"),
        ("4111-1111-1111-1111 12/30", "[CARD] 12/30"),
        ("+49 30 1234 567 890", "[PHONE]"),
    ],
)
def test_adjacent_numbers_are_each_detected_once(text, wanted):
    assert mask_text(text) == wanted and len(find_spans(text)) == wanted.count("[")


def test_indefinite_article_is_not_parsed_as_a_trailing_digit():
    assert mask_text("+1 (202) 555-0143 un ami") == "[PHONE] un ami"


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "a@",
        "+1 ",
        " ",
        "one ",
        " at a",
        "@a.b é",
        "0",
        " at dot",
        "(  ",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + ".1.1.1")
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "a@b.c")] * 2,
        (None, EDGE_CASE_TEXTS[-1] + " 1.2.3.4"),
    ]
    docs = documents(spark, rows)
    actual = docs.select(
        "doc_id", mask_pii("text"), detect_pii_spans("text")["kind"]
    ).collect()
    assert rows_of(actual) == [
        *((doc_id, text, []) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(50, "[EMAIL]", ["email"])] * 2,
        (None, EDGE_CASE_TEXTS[-1] + " [IP]", ["ip"]),
    ]
    assert (
        docs.limit(0).select(mask_pii("text"), detect_pii_spans("text")).collect() == []
    )


def test_sample_data_report_matches_reference(spark, sample_dir):
    def format_spans(spans) -> str:
        return ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )

    expected = []
    for row in read_parquet_rows(sample_dir, "documents"):
        spans = reference_spans(row["text"])
        isolated_number_spans = [
            (kind, *match.span())
            for match in re.finditer(
                r"\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b", row["text"]
            )
            for kind, _, _ in reference_spans(match[0])
        ]
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *counts,
                digest,
                format_spans(dict.fromkeys(spans + isolated_number_spans)),
            )
        )
    assert rows_of(personal_data_report(spark, sample_dir)) == sorted(expected)
