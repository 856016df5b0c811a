from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import count, pairwise
from math import comb

import pytest
from pyspark.sql.functions import col

from filmkin.llm.quality_rules import evaluate_quality_rules
from filmkin.llm.queries import quality_verdicts
from filmkin.llm.risk_control import (
    NUM_LEVELS,
    NUM_STEPS,
    RiskGuarantee,
    binomial_cdf,
    certify_cutoffs,
    propose_cutoffs,
)
from filmkin.llm.text_counts import text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_parquet_rows,
    table,
    words_of,
)
from tests.support import get_physical_plan, rows_of

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def exact_binomial_tail(errors: int, trials: int) -> float:
    numerator = sum(comb(trials, k) * 19 ** (trials - k) for k in range(errors + 1))
    return float(Fraction(numerator, 20**trials))


def test_counts_match_reference_and_only_base_rule_applies_without_labels(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A\n", "#é\t", "\n", " \r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 70)) for n in range(400)),
    ]
    rows = [*enumerate(texts), *[(900, prose(1, 20))] * 2, (None, prose(2, 20))]
    result = evaluate_quality_rules(
        documents(spark, rows), table(spark, [(900, None)], LABELS_SCHEMA), "lang"
    )
    expected = [
        (i, *reference_quality_metrics(text), not reference_quality_metrics(text)[-1])
        for i, text in rows
    ]
    assert (
        rows_of(result.verdicts.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept"))
        == expected
    )


def test_text_counts_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    counts_df = docs.select(text_counts(col("text")))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(counts_df))


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (1, 1), (0, 59), (3, 200), (40, 1000), (950, 20_000)]
    cdf_col = binomial_cdf(col("k"), col("n"), 0.05)
    cdf_df = table(spark, cases, "k long, n long").select(cdf_col)
    assert [row[0] for row in cdf_df.collect()] == pytest.approx(
        [exact_binomial_tail(*c) for c in cases]
    )


def test_significance_level_tightens_with_more_strata(spark):
    def get_certified_steps(strata):
        rows = [
            (stratum, True, [200 * (i < 8)]) for stratum in strata for i in range(260)
        ]
        examples = table(
            spark, rows, "stratum string, is_holdout boolean, levels array<long>"
        )
        return [
            row.step
            for row in certify_cutoffs(examples, {0: 100}, RiskGuarantee()).collect()
        ]

    assert 0.05 < exact_binomial_tail(8, 260) < 0.1
    assert (
        get_certified_steps("a") == [0] and get_certified_steps("ab") == [NUM_STEPS] * 2
    )


def test_cutoffs_and_steps_match_reference_search(spark):
    """The last rule duplicates the first to exercise tie-breaking."""
    rng, rows = random.Random(1), []
    for stratum, size, scale in [
        ("a", 900, 8),
        ("b", 300, 30),
        ("c", 110, 5),
        ("d", 20, 5),
    ]:
        for _ in range(size):
            is_good = rng.random() < 0.75
            levels = [
                min(NUM_LEVELS, 1 + int(rng.expovariate(1 / scale))) for _ in range(3)
            ]
            if not is_good:
                levels[rng.randrange(2)] = rng.randint(40, 120)
            rows.append(
                (
                    stratum,
                    is_good,
                    is_good and rng.random() < 0.75,
                    [*levels, levels[0]],
                )
            )

    def passes_cutoffs(levels, cutoffs, step=0):
        return all(
            NUM_STEPS * (levels[r] - c) <= step * (NUM_LEVELS - c)
            for r, c in cutoffs.items()
        )

    cutoffs = {}
    while True:
        remaining = [
            (good, row_levels)
            for _, good, held_out, row_levels in rows
            if not held_out and passes_cutoffs(row_levels, cutoffs)
        ]
        candidates = []
        for rule in set(range(4)) - set(cutoffs):
            for prev_level, level in pairwise(
                sorted({row_levels[rule] for _, row_levels in remaining})
            ):
                gain = sum(
                    -3 if good else 1
                    for good, row_levels in remaining
                    if row_levels[rule] >= level
                )
                candidates += [
                    (-gain * (2 - prev_level / level), rule, -level, prev_level)
                ] * (gain >= 3)
        if not candidates:
            break
        _, rule, negated_level, prev_level = min(candidates)
        cutoffs[rule] = (prev_level - negated_level) // 2

    holdouts = {
        name: [row[3] for row in rows if row[0] == name and row[2]] for name in "abcd"
    }
    k = next(
        k
        for k in count(1)
        if sum(0.95 ** len(h) <= 0.1 / k for h in holdouts.values()) <= k
    )
    expected_steps = {}
    for name, holdout_levels in holdouts.items():
        errors = [
            sum(not passes_cutoffs(levels, cutoffs, step) for levels in holdout_levels)
            for step in range(NUM_STEPS)
        ]
        expected_steps[name] = sum(
            exact_binomial_tail(n, len(holdout_levels)) > 0.1 / k for n in errors
        )

    schema = "stratum string, is_good boolean, is_holdout boolean, levels array<long>"
    examples = table(spark, rows, schema)
    assert propose_cutoffs(examples) == cutoffs and {0, 1} <= set(cutoffs)
    certificates = certify_cutoffs(examples, cutoffs, RiskGuarantee())
    assert dict(certificates.select("stratum", "step").collect()) == expected_steps
    assert expected_steps["a"] < expected_steps["b"] < expected_steps["d"] == NUM_STEPS


def prose_with_symbols(seed, symbols_per_word):
    return " ".join(word + "#" * symbols_per_word for word in words_of(prose(seed, 30)))


def test_small_and_unlabelled_strata_do_not_inherit_cutoffs(spark):
    doc_specs = [("en", 0, 1)] * 600 + [("en", 2, 0)] * 500 + [("small", 2, 1)] * 150
    doc_specs += [(f"plain {n}", 0, 1) for n in range(25)] * 200 + [
        ("unlabelled", 2, None)
    ] * 10
    docs = documents(
        spark,
        (
            (i, prose_with_symbols(i, n), lang)
            for i, (lang, n, _) in enumerate(doc_specs)
        ),
    )
    labels = table(
        spark,
        ((i, quality) for i, (*_, quality) in enumerate(doc_specs)),
        LABELS_SCHEMA,
    )
    kept_by_id = dict(
        evaluate_quality_rules(docs, labels, "lang")
        .verdicts.select("doc_id", "kept")
        .collect()
    )
    assert kept_by_id == {i: quality != 0 for i, (*_, quality) in enumerate(doc_specs)}


def test_relaxes_cutoffs_for_stratum_with_high_false_rejection_rate(spark):
    doc_specs = [
        *[("prose", 0, 1)] * 400,
        *[("prose", 2, 0)] * 500,
        *[("code", 2, 1)] * 400,
        *[("code", 30, 0)] * 20,
        *[(None, 0, 1)] * 400,
        *[(None, 2, 0)] * 20,
        *[("rare", 2, 1)] * 5,
    ]
    docs = documents(
        spark,
        (
            (i, prose_with_symbols(i, n), lang)
            for i, (lang, n, _) in enumerate(doc_specs)
        ),
    )
    labels = table(
        spark,
        ((i, quality) for i, (*_, quality) in enumerate(doc_specs)),
        LABELS_SCHEMA,
    )
    result = evaluate_quality_rules(docs, labels.union(labels), "lang")
    kept_by_id = dict(result.verdicts.select("doc_id", "kept").collect())
    assert kept_by_id == {i: bool(quality) for i, (*_, quality) in enumerate(doc_specs)}

    certificates = {row.stratum: row for row in result.certificates.collect()}
    assert certificates.pop("rare").step == NUM_STEPS
    assert (
        0
        == certificates["prose"].step
        == certificates[None].step
        < certificates["code"].step
        < NUM_STEPS
    )
    assert all(
        exact_binomial_tail(row.n_rejected, row.n_holdouts) <= 0.1 / 3
        for row in certificates.values()
    )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        evaluate_quality_rules(
            documents(spark, []), table(spark, [], LABELS_SCHEMA)
        ).verdicts.collect()
        == []
    )


def test_sample_data_drops_low_quality_and_keeps_high_quality_documents(
    spark, sample_dir
):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    docs = read_parquet_rows(sample_dir, "documents")
    for row in docs:
        assert verdicts[row["doc_id"]][1:-1] == reference_quality_metrics(row["text"])
    # Only English has enough labels to certify a cutoff, so other languages use just the base rule.
    uncertified = [verdicts.pop(row["doc_id"]) for row in docs if row["lang"] != "en"]
    assert all(row.kept != row.base_failed for row in uncertified)
    confusion_matrix = Counter(
        (row["quality"], verdicts[row["doc_id"]].kept)
        for row in read_parquet_rows(sample_dir, "labels")
        if row["doc_id"] in verdicts and not verdicts[row["doc_id"]].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
