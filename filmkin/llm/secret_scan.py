"""Detect passwords, access keys and other secrets in text.

Three regexes match secrets with a recognizable format. Any other long run of key characters is
flagged if a `RandomnessModel` rates it far more likely to be a random string than an identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from filmkin.llm.character_models import RandomnessModel
from filmkin.llm.texts import split_batches_by_bytes

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

Span = tuple[str, int, int]

_SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_BATCH_BYTES = 1 << 20
_KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile("[0-9a-f]{32,}")
_KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"


@dataclass(frozen=True)
class RandomnessThresholds:
    """The minimum length and log-likelihood ratio (in bits) for a run to be flagged as random."""

    min_length: int = 16
    min_bits: float = 16.0

    def __post_init__(self):
        if self.min_length < 1 or self.min_bits <= 0:
            raise ValueError(f"out of range: {self}")


def detect_secret_spans(
    text: Column | str,
    model: RandomnessModel,
    thresholds: RandomnessThresholds = RandomnessThresholds(),
) -> Column:
    """Return an array of (kind, start, end) spans, as code point offsets with `end` exclusive.

    assign   a keyword such as password or token, and its assigned value of 8 or more characters
    access   AKIA followed by at least 12 uppercase letters or digits
    hex      32 or more lowercase hexadecimal digits
    random   a run flagged by the model, with its padding, unless a pattern matched the same span

    Spans are sorted by start, then by kind in the order above. Null or empty text has no spans.
    Texts are scanned in linear time, without truncation. Rows are processed independently, so
    duplicate rows give duplicate results, empty input gives none, and other columns are ignored.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts.fill_null("")})], _BATCH_BYTES
        )
        results = (
            find_secrets(batch["text"].to_pylist(), model, thresholds)
            for batch in batches
        )
        return pa.array(
            [spans for batch_spans in results for spans in batch_spans], _SPAN_LIST_TYPE
        )

    return detect_spans(text)


def find_secrets(
    texts: Sequence[str],
    model: RandomnessModel,
    thresholds: RandomnessThresholds = RandomnessThresholds(),
) -> list[list[Span]]:
    """Find the spans in each text (see `detect_secret_spans`), scoring all runs in one batch."""
    run_pattern = re.compile(
        f"(?<!{_KEY_CHARACTER_PATTERN}){_KEY_CHARACTER_PATTERN}{{{thresholds.min_length},}}+={{0,2}}"
    )
    spans_by_text = [list(_find_pattern_matches(text)) for text in texts]
    known_spans = {
        (index, *span[1:])
        for index, spans in enumerate(spans_by_text)
        for span in spans
    }
    runs = [
        (index, match)
        for index, text in enumerate(texts)
        for match in run_pattern.finditer(text)
    ]
    for (index, match), bits in zip(
        runs, model.evidence([match[0] for _, match in runs])
    ):
        if bits >= thresholds.min_bits and (index, *match.span()) not in known_spans:
            spans_by_text[index].append(("random", *match.span()))
    return [
        sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
        for spans in spans_by_text
    ]


def _find_pattern_matches(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per kind, dropping assignments of short values."""
    lowered = text.encode().lower()
    if any(keyword in lowered for keyword in _KEYWORDS):
        matches = _ASSIGNMENT_PATTERN.finditer(text)
        yield from (
            ("assign", *m.span()) for m in matches if len(m[1]) >= _MIN_ASSIGNED_LENGTH
        )
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        yield from ((kind, *match.span()) for match in pattern.finditer(text))
