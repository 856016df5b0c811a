"""Rule-based quality filtering, with cutoffs calibrated to bound the false rejection rate."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, xxhash64

from filmkin.llm.risk_control import (
    NUM_LEVELS,
    NUM_STEPS,
    RiskGuarantee,
    certify_cutoffs,
    propose_cutoffs,
    severity,
)
from filmkin.llm.text_counts import text_counts
from filmkin.sources.scratch import materialize

BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Each rule is a (numerator, denominator) ratio of `text_counts` fields in [0, 1]; higher is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_marks", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_windows": ("n_repeat_words", "n_words"),
    "echoed_words": ("n_echo_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}


class QualityResult(NamedTuple):
    """Per-document verdicts, the proposed cutoffs, and their per-stratum test results."""

    verdicts: DataFrame
    cutoffs: dict[str, float]
    certificates: DataFrame


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = None,
    guarantee: RiskGuarantee = RiskGuarantee(),
    rules: Mapping[str, tuple[str, str]] = RULES,
    seed: int = 0,
) -> QualityResult:
    """Calibrate the rules on `labels` (doc_id, quality) and apply them to every document.

    Verdicts have columns (doc_id, the `text_counts` fields, base_failed, kept). Documents that fail
    `BASE_RULE` are rejected. For the rest, `guarantee` holds within each value of the `stratum`
    column, provided that those labelled 1 are an independent sample of its good documents. Three
    quarters of that sample are held out for certification, and duplicate texts count once.

    Null or empty text has no words and is rejected; long texts are not truncated. Null is treated
    as its own stratum. Null labels are ignored, and if a text has several labels the highest is
    used. Every row gets a verdict, including those with a null or duplicate doc_id, and other
    columns are ignored. Ties between rules go to the first. A stratum with too few labels, or none,
    is filtered by `BASE_RULE` only. Empty input returns no verdicts.
    """
    doc_counts = materialize(
        docs.select(
            "doc_id",
            (col(stratum) if stratum else lit("")).alias("stratum"),
            xxhash64(lit(seed), "text").alias("text_hash"),
            text_counts(col("text")).alias("counts"),
        )
    )
    level_exprs = (
        f"least({NUM_LEVELS}, ceil({NUM_LEVELS} * ({numerator}) / greatest({denominator}, 1)))"
        for numerator, denominator in rules.values()
    )
    scored = doc_counts.select("*", "counts.*").withColumns(
        {"base_failed": expr(BASE_RULE), "levels": array(*map(expr, level_exprs))}
    )
    examples = materialize(
        scored.where("NOT base_failed")
        .join(
            labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).dropna(),
            "doc_id",
        )
        .groupBy("stratum", "text_hash", "levels")
        .agg(expr("max(quality) = 1 AS is_good"))
        .withColumn("is_holdout", expr("is_good AND pmod(text_hash, 4) > 0"))
    )
    cutoffs = propose_cutoffs(examples)
    certificates = certify_cutoffs(examples, cutoffs, guarantee)

    certified_steps = certificates.selectExpr("stratum AS tested", "step")
    step = coalesce("step", lit(NUM_STEPS))
    verdicts = scored.join(certified_steps, expr("stratum <=> tested"), "left").select(
        "doc_id",
        "counts.*",
        "base_failed",
        (~col("base_failed") & (severity(cutoffs) <= step)).alias("kept"),
    )
    rule_names = list(rules)
    cutoff_ratios = {
        rule_names[rule]: cutoff / NUM_LEVELS for rule, cutoff in cutoffs.items()
    }
    return QualityResult(verdicts, cutoff_ratios, certificates)
