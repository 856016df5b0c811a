"""Generate synthetic training samples for the character models from an unlabelled corpus.

Labels are correct by construction. Non-random samples combine document words or common code words
using typical naming conventions. Random samples are drawn from alphabets commonly used for keys.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, xxhash64

from filmkin.llm.texts import select_texts

MAX_SAMPLE_DOCUMENTS = 2_000
_PAIRS_PER_DOCUMENT = 10
_PAIRS_FROM_CODE_WORDS = 5_000
_PLAIN_WORD_PATTERN = re.compile(r"\b[A-Z]?[a-z]{2,24}\b")

# Single-case letters, hex, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
]
_PLACEHOLDERS = [
    24 * character for character in string.ascii_letters + string.digits + "+/_-"
]
# Words and abbreviations that are common in source code, paths and URLs.
_CODE_WORDS = """
    abstract access account add amd64 api application args array async attr auth backup base64
    batch blog buffer build button by cache callback cfg check class click client cmd column com
    component config connection content context controller count create css csv ctx current data
    db default delete dev docs download element engine env error event exception export factory
    fetch field file filter format from function get graphql group handler hash header height html
    http https i18n id image img impl index init input instance int32 interface ipv6 is item java
    job jpg js json key length lib linux list load local log main manager map max message method
    min model module msg name network new next node null number object of on option org output
    page params parse path pdf pkg png policy process project properties proxy ptr public python3
    query queue read remove request resource response result schema script search server service
    session set sha256 size sql src ssl start state static stream string struct switch sync system
    table test text thread timeout tmp to type update url user usr utf8 utils v2 value version view
    widget width window with wrapper write www x86 xml zone
""".split()


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS, seed: int = 0
) -> DataFrame:
    """Generate rows (text, is_random) from the words of up to `max_documents` rows (doc_id, text).

    Sampling depends on the seed and the row contents, but not on row order. Samples are also built
    from common code words, so both classes are present even if the input contains no words.
    """
    sample_key = xxhash64(lit(seed), "doc_id", "text")
    # Pre-filter so that few rows are shuffled to a single task, regardless of the partition count.
    prefiltered = select_texts(docs).where(
        pmod(sample_key, lit(docs.count() + 1)) < 2 * max_documents
    )
    candidates = prefiltered.select(
        sample_key.alias("draw"), "text", lit(_PAIRS_PER_DOCUMENT).alias("pairs")
    )
    empty_doc = docs.sparkSession.range(seed, seed + 1, numPartitions=1).select(
        "id", lit(""), lit(_PAIRS_FROM_CODE_WORDS)
    )

    def make_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                text
                for row in batch.to_pylist()
                for text in _generate_sample_pairs(**row)
            ]
            yield pa.record_batch(
                [texts, [False, True] * (len(texts) // 2)], ["text", "is_random"]
            )

    sources = candidates.orderBy("draw").limit(max_documents).union(empty_doc)
    placeholders = empty_doc.select(explode(lit(_PLACEHOLDERS)), lit(False))
    return sources.mapInArrow(make_samples, "text string, is_random boolean").union(
        placeholders
    )


def _generate_sample_pairs(draw: int, text: str, pairs: int) -> Iterator[str]:
    rng = Random(draw)
    words = _PLAIN_WORD_PATTERN.findall(text)
    for _ in range(pairs):
        yield _random_identifier(
            rng, words if words and rng.random() < 0.8 else _CODE_WORDS
        )
        yield "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(20, 64)))


def _random_identifier(rng: Random, words: list[str]) -> str:
    format_sample = rng.random()
    if format_sample < 0.04:
        return rng.choice(["", "-", "/", "_"]).join(
            _random_digits(rng) for _ in range(5)
        )
    parts = [word.lower() for word in rng.choices(words, k=rng.randint(1, 5))]
    if format_sample < 0.25:
        parts.insert(rng.randint(1, len(parts)), _random_digits(rng))
    case_fn = rng.choice([str.lower, str.capitalize, str.upper])
    name = rng.choice(["", "", "_", "-", "/"]).join(map(case_fn, parts))
    return (
        name[0].lower() + name[1:]
        if case_fn is str.capitalize and rng.random() < 0.5
        else name
    )


def _random_digits(rng: Random) -> str:
    return "".join(rng.choices(string.digits, k=rng.choice([1, 2, 2, 4, 4, 8])))
