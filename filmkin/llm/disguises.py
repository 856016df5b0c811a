"""Regex transducers that reverse common identifier obfuscations and track source offsets."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Cyrillic and Greek letters, dashes and a full stop that look like ASCII; NFKC covers the rest.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТХЅІЈаеорсухѕіјһԁԛԝ", "ABEKMHOPCTXSIJaeopcyxsijhdqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ", "ABEZHIKMNOPTYXaeikvoptux")),
    **dict.fromkeys("\u2010\u2011\u2012\u2013\u2212", "-"),
    "\u3002": ".",
}
# The digits 0 to 9 in English, French, German and Spanish.
_DIGIT_WORDS = [
    "zero one two three four five six seven eight nine".split(),
    "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
]
# Common TLDs. Before an unobfuscated domain, a bare "at" can only mean @ if it ends in one of them.
_TOP_LEVEL_DOMAINS = "biz ca ch co com de edu es eu example fr gov info io it net nl org ru uk us".split()

_WORD_TO_DIGIT = {
    word: str(digit) for words in _DIGIT_WORDS for digit, word in enumerate(words)
}
_DIGIT_PATTERN = rf"(?:{'|'.join(_WORD_TO_DIGIT)}|[0-9](?<!\S.))\b"
# Match a run of spaces only from its start, so long runs are not scanned repeatedly.
_SPACES_PATTERN = r"(?<! ) ++"
_OPEN = rf"(?:{_SPACES_PATTERN})?[\[({{<] *+"
_CLOSE = r" *+[\])}>] *+"
_DOT_PATTERN = rf"(?:{_OPEN}(?:dot|point|punkt|punto|\.){_CLOSE}|{_SPACES_PATTERN}dot ++|_dot_|-dot-)"
_AT_PATTERN = rf"{_OPEN}(?:at|arobase|arroba|@){_CLOSE}|{_SPACES_PATTERN}@ ++|_at_"
# Ordinary phrases that must not be read as a domain, as in "at the dot product".
_DOT_PHRASE_PATTERN = (
    rf"(?:a|each|every|that|the|this) ++dot ++[a-z]++(?!{_DOT_PATTERN}|\.[a-z])"
)
_OBFUSCATED_DOMAIN_PATTERN = rf"(?!{_DOT_PHRASE_PATTERN})(?P<disguised>[a-z0-9][a-z0-9.-]*?{_DOT_PATTERN}[0-9-]*+[a-z])"
_COMMON_DOMAIN_PATTERN = rf"(?:[a-z0-9-]++\.)+(?:{'|'.join(_TOP_LEVEL_DOMAINS)})\b"


class Transducer(NamedTuple):
    """A rewrite rule that replaces each match of `pattern` with `output(match)`."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class DeobfuscatedText:
    """Text with all `TRANSDUCERS` applied, and an offset mapping back to the source text."""

    def __init__(self, source: str):
        self.text = source
        self._passes = [self._apply(transducer) for transducer in TRANSDUCERS]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced `text[start:end]`, which must be non-empty."""
        for edits in reversed(self._passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> list[_Edit]:
        edits = []

        def replace(match: re.Match) -> str:
            replacement = transducer.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = transducer.pattern.sub(replace, self.text)
        return edits


def _get_source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Return the span of a pass's input that produced the output character at `position`."""
    n_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    if n_preceding:
        edit = edits[n_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


class _AsciiFoldingTable(dict):
    """A lazy translation table that maps a code point to its ASCII lookalike, if it has one."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        folded = _HOMOGLYPHS.get(char) or unicodedata.normalize("NFKC", char)
        folded = str(unicodedata.decimal(char, folded))
        self[code_point] = folded if len(folded) == 1 and folded.isascii() else char
        return self[code_point]


def _replace_spelled_digits(match: re.Match) -> str:
    tokens = re.findall(r"\w+", match["names"].lower())
    digit_words = [token for token in tokens if token in _WORD_TO_DIGIT]
    # On its own, "un", "dos" or "null" is far more often an ordinary word than a digit.
    if len(digit_words) < 2 and not set(digit_words) & set(_DIGIT_WORDS[0]):
        return match[0]
    return "".join(_WORD_TO_DIGIT.get(token, token) for token in tokens)


def _replace_at_word(match: re.Match) -> str:
    """Replace "at" with @ if the context suggests an email address, unlike "sold at example.com"."""
    preceding_text = match.string[max(0, match.start() - 64) : match.start()]
    is_address = (
        match[0].isupper()
        or match["disguised"]
        or re.search(r"[A-Za-z](?:[._][A-Za-z0-9]+|[0-9]+)\Z", preceding_text)
    )
    return "@" if is_address else match[0]


def _make_transducer(
    pattern: str, replacement: str | Callable[[re.Match], str]
) -> Transducer:
    return Transducer(
        re.compile(pattern),
        replacement if callable(replacement) else lambda _: replacement,
    )


_ASCII_FOLDING_TABLE = _AsciiFoldingTable()
_DIGIT_HOMOGLYPHS = str.maketrans("OlI", "011")

TRANSDUCERS = (
    _make_transducer("[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]", ""),
    _make_transducer(
        "[\u00a0\u0250-\U0010ffff]+",
        lambda match: match[0].translate(_ASCII_FOLDING_TABLE),
    ),
    _make_transducer(
        r"\b[OlI]*+[0-9][0-9OlI]*+\b",
        lambda match: match[0].translate(_DIGIT_HOMOGLYPHS),
    ),
    _make_transducer(
        rf"(?i)\b(?P<names>{_DIGIT_PATTERN}(?:(?:, |[ -]){_DIGIT_PATTERN})*+)",
        _replace_spelled_digits,
    ),
    _make_transducer(r"(?:plus|Plus|PLUS|\+)(?<!\w....) ?(?=[0-9])|\+ (?=[0-9])", "+"),
    _make_transducer(rf"(?i)(?=[ \[({{<_])(?:{_AT_PATTERN})", "@"),
    _make_transducer(
        rf" (?<!  ) *+(?i:at ++(?={_OBFUSCATED_DOMAIN_PATTERN}|{_COMMON_DOMAIN_PATTERN}))",
        _replace_at_word,
    ),
    _make_transducer(rf"(?i)(?=[ \[({{<_-]){_DOT_PATTERN}", "."),
)
