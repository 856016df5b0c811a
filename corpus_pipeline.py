"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last returns the same columns as its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    crc32,
    desc,
    every,
    expr,
    length,
    row_number,
    struct,
)

from filmkin.llm.id_filter import split_by_bloom_filter
from filmkin.llm.mixing import mix_sources
from filmkin.llm.near_duplicates import group_near_duplicates
from filmkin.llm.packing import pack_documents
from filmkin.llm.personal_data import mask_pii
from filmkin.llm.quality_rules import evaluate_quality_rules
from filmkin.llm.queries import (
    MIX_SIZE,
    PACKING_END_ID,
    PACKING_TOKENIZER,
    QUALITY_STRATUM,
    SOURCE_WEIGHTS,
    read_table,
)
from filmkin.llm.token_ids import BroadcastTokenizer
from filmkin.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, calibrated on the `labels` table.

    Rows with null, empty or blank text or a null doc_id are dropped. Rows that share a doc_id are
    kept only if all of them pass. Text is never truncated, and extra columns are preserved
    regardless of name.
    """
    rule_results = evaluate_quality_rules(
        docs, read_table(spark, sf_dir, "labels"), QUALITY_STRATUM
    ).verdicts
    passing_ids = (
        rule_results.groupBy("doc_id").agg(every("kept").alias("kept")).where("kept")
    )
    return docs.join(passing_ids.select("doc_id"), "doc_id", "left_semi").select(
        docs["*"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts at 80% five-word shingle similarity, keeping each group's lowest doc_id.

    Null, empty and blank texts never match and are kept. Rows with a null doc_id are dropped, and
    among rows that share a doc_id, the one whose text sorts last is kept. Text is never truncated,
    and extra columns are preserved regardless of name. Nearly all retained rows avoid a shuffle.
    """
    duplicate_ids = materialize(
        group_near_duplicates(docs)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*").alias("n_rows"))
        .where("NOT kept OR n_rows > 1")
    )
    candidates, unique_docs = split_by_bloom_filter(
        docs.where("doc_id IS NOT NULL"), duplicate_ids
    )
    retained = _wrap_as_struct(candidates).join(
        duplicate_ids.where("NOT kept").hint("merge"), "doc_id", "left_anti"
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(desc("row.text")))
    return unique_docs.union(
        retained.withColumn("place", row_num).where("place = 1").select("row.*")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`.

    All rows are kept, including duplicates, and null, empty and blank texts are unchanged. Text is
    never truncated, and extra columns are preserved regardless of name.
    """
    n_chars = length("text").cast("long")
    return docs.withColumn("text", mask_pii("text")).withColumn("n_chars", n_chars)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights; copies keep their original doc_id.

    Documents are never split, so the one in which a source's last block ends is rounded to the
    nearest number of copies. Rows with null, empty or blank text or a null doc_id are dropped.
    Rows that share a doc_id each get their average copy count. Text is counted in full, and extra
    columns are preserved regardless of name.
    """
    copy_counts = (
        mix_sources(docs, SOURCE_WEIGHTS, MIX_SIZE)
        .documents.groupBy("doc_id")
        .agg(expr("int(round(try_divide(sum(taken), sum(size)))) AS copies"))
        .where("copies > 0")
    )
    docs_with_counts = _wrap_as_struct(docs).join(copy_counts, "doc_id")
    return docs_with_counts.selectExpr("inline(array_repeat(row, copies))")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into chunks with token IDs and sequence positions.

    Null or empty text yields only the end token, blank text keeps its whitespace, and long text is
    split into multiple chunks. Extra columns are ignored regardless of name.
    """
    chunks = pack_documents(
        docs, BroadcastTokenizer(spark, PACKING_TOKENIZER), PACKING_END_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, materializing each result to shared storage.

    An empty input table runs through every stage and produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_as_struct(docs: DataFrame) -> DataFrame:
    """Nest the input as (doc_id, row) to avoid name collisions with a stage's own columns."""
    return docs.select("doc_id", struct("*").alias("row"))
