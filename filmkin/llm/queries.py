"""Queries that apply each operator to a full table in `data_dir`, using production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from filmkin.llm.alignment import align_tokens
from filmkin.llm.byte_tokenizers import ByteTokenizer
from filmkin.llm.character_models import train
from filmkin.llm.embedding_duplicates import group_similar_embeddings
from filmkin.llm.html_text import extract_main_text
from filmkin.llm.importance import SamplingConfig, importance_resample
from filmkin.llm.language_model import cross_entropy_difference
from filmkin.llm.mixing import MixSizeConfig, cyclic_weights, mix_sources
from filmkin.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from filmkin.llm.packing import pack_documents
from filmkin.llm.personal_data import PII_KINDS, detect_pii_spans
from filmkin.llm.quality_classifier import classify_quality
from filmkin.llm.quality_rules import evaluate_quality_rules
from filmkin.llm.secret_samples import generate_labelled_samples
from filmkin.llm.secret_scan import PATTERN_KINDS, detect_secret_spans
from filmkin.llm.token_ids import BroadcastTokenizer
from filmkin.llm.token_links import count_links
from filmkin.llm.token_store import write_token_store
from filmkin.sources.scratch import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
QUALITY_STRATUM = "lang"
SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
MIX_SIZE = MixSizeConfig(block_words=64, blocks_per_shard=1 << 18)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled good as the target."""
    good_labels = read_table(spark, data_dir, "labels").where("quality = 1")
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), good_labels
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and verdict, with false rejections bounded per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts = evaluate_quality_rules(docs, labels, QUALITY_STRATUM).verdicts
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    articles = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    tokenizer = BroadcastTokenizer(spark, PACKING_TOKENIZER)
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer, PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of unobfuscated PII per document, plus all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = docs.select("doc_id", detect_pii_spans("text").alias("found"))
    return _build_span_report(
        detections, F.filter("found", lambda span: ~span["disguised"]), PII_KINDS
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read each back via the index and summarize it."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        folder or new_scratch_path(spark, "tokens"),
        BroadcastTokenizer(spark, STORE_TOKENIZER),
        STORE_END_ID,
    )
    stored = store.fetch(store.keys(spark))
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group same-label embeddings with a cosine similarity of at least 0.98."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out a fifth of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    return classify_quality(docs, labels.where(~held_out)).scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.3D) AS predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words taken per document for a corpus-sized mix weighted by `SOURCE_WEIGHTS`."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SIZE
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of pattern-matched secrets per document, plus all detected spans.

    The character models are trained on samples generated from the documents' own words.
    """
    docs = read_table(spark, data_dir, "documents")
    model = train(generate_labelled_samples(docs))
    detections = docs.select(
        "doc_id", detect_secret_spans("text", model).alias("found")
    )
    pattern_spans = F.filter("found", lambda span: span["kind"].isin(*PATTERN_KINDS))
    return _build_span_report(detections, pattern_spans, PATTERN_KINDS)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers, returning token, group and link counts and a digest per document."""
    tokenizers = (ByteTokenizer(spark, path) for path in ALIGNED_TOKENIZERS)
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"), *tokenizers, written=True
    )
    digest = "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    return count_links(
        aligned.selectExpr("* EXCEPT (groups)", digest)
    ).documents.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for `benchmark` and its rank in a 25% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance_resample(
        docs, target, SamplingConfig(percent=25, min_words=20, seed=7)
    ).drop("n_words")


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Summarize rows (doc_id, found): counts and a digest of `base_spans`, all spans as text."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )
