"""Detect and mask PII: email and IP addresses, card and phone numbers, plain or obfuscated.

The detectors run on the original text and again on its `DeobfuscatedText`, whose matches are mapped
back to the original offsets. Extra digits adjacent to a number also count as obfuscation.

Null text is treated as empty. Texts are scanned in linear time, without truncation. Rows are
processed independently, so duplicate rows give duplicate results and other columns are ignored.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from filmkin.llm.disguises import DeobfuscatedText

PII_KINDS = ("email", "ip", "card", "phone")

_RawSpan = tuple[str, int, int]

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9-]{15,}")
# Grouped card numbers must start with a major issuer's prefix, which rules out lists of years.
_STANDARD_FORMAT_PATTERN = re.compile(
    r"""(?P<phone>\+[0-9](?:[ ().-]{0,3}[0-9]){9}(?:[.-]?[0-9])*+)
    | (?<![0-9.])(?P<card>[0-9]{14,19}
        | [3-6][0-9]{3}(?:(?:[ -][0-9]{4}){3} | [ -][0-9]{6}[ -][0-9]{4,5}))(?![0-9])""",
    re.VERBOSE,
)


class Span(NamedTuple):
    """A PII match covering the code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii_spans(text: Column | str) -> Column:
    """Return an array of `Span`s, sorted by start, then kind (in `PII_KINDS` order), then end."""

    @arrow_udf(
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            (find_spans(text.as_py() or "") for text in texts), pa.list_(_SPAN_TYPE)
        )

    return detect_spans(text)


def mask_pii(text: Column | str) -> Column:
    """Replace each PII match with a placeholder such as [EMAIL]; null text stays null."""

    @arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        results = (mask_text(text.as_py()) if text.is_valid else None for text in texts)
        return pa.array(results, pa.string())

    return mask_batch(text)


def find_spans(text: str) -> list[Span]:
    """Find the PII spans in one string (see `detect_pii_spans`). Deobfuscation only adds spans."""
    spans = {raw_span: Span(*raw_span, False) for raw_span in _detect_identifiers(text)}
    deobfuscated = DeobfuscatedText(text)
    matches = list(
        spans if deobfuscated.text == text else _detect_identifiers(deobfuscated.text)
    )
    for kind, start, end in [
        *matches,
        *_find_embedded_numbers(deobfuscated.text, matches),
    ]:
        raw_span = (kind, *deobfuscated.source_span(start, end))
        spans.setdefault(raw_span, Span(*raw_span, True))
    return sorted(
        spans.values(),
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def mask_text(text: str) -> str:
    """Mask PII in one string (see `mask_pii`). Overlapping spans share the first's placeholder."""
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect_identifiers(text: str) -> Iterator[_RawSpan]:
    """Yield the leftmost non-overlapping matches per kind, dropping those that fail validation."""
    yield from _find_emails(text)
    if any(digit in text for digit in string.digits):
        for kind, pattern in (
            ("ip", _IP_PATTERN),
            ("card", _CARD_PATTERN),
            ("phone", _PHONE_PATTERN),
        ):
            matches = pattern.finditer(text)
            yield from (
                (kind, *match.span())
                for match in matches
                if _VALIDATORS[kind](match[0])
            )


def _find_embedded_numbers(
    text: str, known_spans: list[_RawSpan]
) -> Iterator[_RawSpan]:
    """Yield standard-format numbers `_detect_identifiers` misses, e.g. a card before its expiry."""
    boundaries = {(kind, offset) for kind, *span in known_spans for offset in span}
    for run in _NUMERIC_RUN_PATTERN.finditer(text):
        for match in _STANDARD_FORMAT_PATTERN.finditer(text, *run.span()):
            kind = match.lastgroup
            is_new = boundaries.isdisjoint((kind, offset) for offset in match.span())
            if is_new and _VALIDATORS[kind](match[0]):
                yield kind, *match.span()


def _find_emails(text: str) -> Iterator[_RawSpan]:
    """Yield email spans, scanning outwards from each @ to avoid quadratic time on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Check that the number has 14 to 19 digits and a valid Luhn checksum."""
    digits = number.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(number: str) -> bool:
    return 10 <= sum(map(str.isdigit, number)) <= 15


_VALIDATORS = {"ip": _is_ip, "card": _is_card, "phone": _is_phone}
