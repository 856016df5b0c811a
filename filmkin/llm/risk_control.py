"""Bound the false rejection rate of cutoffs using Learn then Test (Angelopoulos et al., 2021).

Examples are rows (stratum, is_good, is_holdout, levels), with one level from 0 to `NUM_LEVELS` per
rule; higher is worse. Cutoffs are proposed from the non-holdout examples, then relaxed in
`NUM_STEPS` steps until they reject nothing. Each stratum tests these steps on its own holdout set
and uses the strictest one whose exact binomial test shows a low enough risk.

Errors never increase as the cutoffs relax, so fixed-sequence testing applies and the steps share
one significance level. The caller's overall level is split across strata by Bonferroni correction.
Strata too small to pass even with zero errors are excluded from the correction (Tarone, 1990).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import floor, log, log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    desc,
    exp,
    expr,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from filmkin.sources.scratch import materialize

NUM_LEVELS = 200
NUM_STEPS = 20
_FALSE_REJECTION_COST = 3
_MIN_GAIN = 3


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability `confidence`, no stratum's false rejection rate exceeds `risk`."""

    risk: float = 0.05
    confidence: float = 0.9

    def __post_init__(self):
        if not (0 < self.risk < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(f"out of range: {self}")


def propose_cutoffs(examples: DataFrame) -> dict[int, int]:
    """Return the highest acceptable level for each selected rule, keyed by its index in `levels`.

    Rules are added greedily as long as one rejects enough additional bad examples to outweigh its
    false rejections. Each cutoff is the midpoint of the levels it separates, and wider margins are
    favored because they generalize to new documents. Ties go to the earlier rule, then to the more
    lenient cutoff.
    """
    cutoffs: dict[int, int] = {}
    level_desc_window = Window.partitionBy("rule").orderBy(desc("level"))
    while True:
        best = (
            examples.where(~col("is_holdout") & (severity(cutoffs) == 0))
            .selectExpr("is_good", "posexplode(levels) AS (rule, level)")
            .where(~col("rule").isin(list(cutoffs)))
            .groupBy("rule", "level")
            .agg(expr(f"sum(if(is_good, {-_FALSE_REJECTION_COST}, 1)) AS gain"))
            .withColumn("gain", F.sum("gain").over(level_desc_window))
            .withColumn("below", lead("level").over(level_desc_window))
            .where(f"below IS NOT NULL AND gain >= {_MIN_GAIN}")
            .orderBy(expr("gain * (2 - below / level)").desc(), "rule", desc("level"))
            .first()
        )
        if not best:
            return cutoffs
        cutoffs[best.rule] = (best.level + best.below) // 2


def severity(cutoffs: Mapping[int, int]) -> Column:
    """Return the first relaxation step at which a row's `levels` pass all rules."""
    required_steps = (
        expr(f"ceil({NUM_STEPS} * (levels[{rule}] - {cutoff}) / {NUM_LEVELS - cutoff})")
        for rule, cutoff in cutoffs.items()
    )
    return array_max(array(lit(0), *required_steps))


def certify_cutoffs(
    examples: DataFrame, cutoffs: Mapping[int, int], guarantee: RiskGuarantee
) -> DataFrame:
    """Return (stratum, n_holdouts, step, n_rejected, p_value) for each stratum with holdouts.

    Each stratum is tested on its own holdout set and gets the strictest step that passes. If none
    passes, it falls back to the last step, which rejects nothing.
    """
    rejection_exprs = [f"count_if(severity > {step})" for step in range(NUM_STEPS + 1)]
    strata = materialize(
        examples.where("is_holdout")
        .withColumn("severity", severity(cutoffs))
        .groupBy("stratum")
        .agg(
            F.count("*").alias("n_holdouts"),
            expr(f"array({', '.join(rejection_exprs)}) AS rejected"),
        )
    )
    step_counts = strata.selectExpr(
        "stratum", "n_holdouts", "posexplode(rejected) (step, n_rejected)"
    )
    p_value = binomial_cdf(col("n_rejected"), col("n_holdouts"), guarantee.risk)
    return materialize(
        step_counts.withColumn("p_value", p_value)
        .where(
            (col("p_value") <= _per_stratum_alpha(strata, guarantee))
            | (col("step") == NUM_STEPS)
        )
        .groupBy("stratum", "n_holdouts")
        .agg(F.min(struct("step", "n_rejected", "p_value")).alias("strictest"))
        .select("stratum", "n_holdouts", "strictest.*")
    )


def _per_stratum_alpha(strata: DataFrame, guarantee: RiskGuarantee) -> float:
    """Return the per-stratum significance level alpha / k, where at most k strata can attain it.

    Only distinct holdout sizes are collected. There are few, as their sum is at most the total.
    """
    alpha, k = 1 - guarantee.confidence, 0
    for n_holdouts, count in sorted(
        strata.groupBy("n_holdouts").count().collect(), reverse=True
    ):
        min_p_value = (1 - guarantee.risk) ** n_holdouts
        if min_p_value * (k + count) > alpha:
            return alpha / max(k, floor(alpha / min_p_value) + 1)
        k += count
    return alpha / max(k, 1)


def binomial_cdf(errors: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most `errors` errors in `trials`, summed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        term = (
            acc["term"]
            + F.log((trials - k + 1) / k)
            + (log(probability) - log1p(-probability))
        )
        total = greatest(term, acc["total"]) + F.log1p(exp(-F.abs(term - acc["total"])))
        return when(k > 0, struct(term.alias("term"), total.alias("total"))).otherwise(
            acc
        )

    log_p_zero = trials * log1p(-probability)
    return aggregate(
        sequence(lit(0).cast("long"), errors),
        struct(log_p_zero.alias("term"), log_p_zero.alias("total")).cast(
            "struct<term:double,total:double>"
        ),
        add_term,
        lambda result: exp(result["total"]),
    )
