"""Small synthetic corpora for the tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "batch block component component_id copies count counts digest ids is_target kept label levels "
    "n_words offset original place quality range root row score shard size start statistics step "
    "stratum taken target weight"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zé".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), words_of(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "\n\n  lead and trail \n \n",
    "no\u00a0break \u00a0 \u2003 wide\u3000 space\x85 next\x1c separator",
    "ÉCOLE école İstanbul ΟΔΟΣ. e\u0301 \u0301 naïve 😀😀 日本語のテキスト",
    "it's we'll 'd ' s 1,000.50 a.b,c ...dots, <|endoftext|> after\x00nul",
    "x" * 30_000,
    "la " * 5_000,
    prose(0, 60_000),
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the given DDL schema, padding short rows with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame with `DOCUMENTS_SCHEMA` plus all `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(table(spark, rows)).repartition(3)


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_token_ids(file_name: str, texts: Iterable[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
