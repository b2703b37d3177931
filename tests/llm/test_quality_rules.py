"""Test text metrics against a Python reference, individual quality rules, and rule ordering."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from footfall.llm import quality_rules as quality
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    get_ngrams,
    with_conflicting_columns,
    words_of,
)

CLEAN_TEXT = generate_text(0, 80)

# Synthetic texts, keyed by the quality rule each one is built to violate.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 49),
    "repeated_phrases": " ".join([generate_text(0, 30)] * 2),
    "repeated_lines": CLEAN_TEXT + "\nmenu\nmenu\nmenu\nmenu",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "many_exclamations": CLEAN_TEXT.replace(" ", "! "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "o" * 20 + " "),
}


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(get_ngrams(words, 3))
    repeat_starts = (
        start
        for start, trigram in enumerate(get_ngrams(words, 3))
        if trigram_counts[trigram] > 1
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def test_metrics_match_python_reference(spark):
    rng = Random(0)
    fragments = ["a", "a", "b", "ab", "😀", "<", " ", " ", " ", "\n", "\r", "\t", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a",
        "a a a a",
        generate_text(1, 100_000),
        "la " * 100_000,
    ]
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics_df, _ = quality.TextMetrics.of("text").added_to(
        create_docs_df(spark, enumerate(texts)), *metric_names
    )
    assert_rows_equal(
        metrics_df.drop("text"),
        [
            (doc_id, *compute_expected_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_each_low_quality_text_is_rejected_by_matching_rule(spark):
    docs_df = create_docs_df(
        spark,
        enumerate([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, generate_text(0, 50)]),
    )
    reasons_df = docs_df.select("doc_id", quality.rejection_reason(docs_df))
    assert_rows_equal(reasons_df, list(enumerate([*LOW_QUALITY_TEXTS, None, None])))


def test_rules_are_ordered_by_marginal_rejections_per_second():
    cost_seconds = {"slow": 10.0, "quick": 1.0, "shadowed": 1.1, "idle": 0.5}
    outcome_counts = {("quick", "shadowed", "slow"): 30, ("slow",): 35, (): 35}
    steps = quality.order_rules(
        cost_seconds,
        {frozenset(rules): count for rules, count in outcome_counts.items()},
    )
    actual = [(step.rule, step.rejection) for step in steps]
    assert actual == [("quick", 0.3), ("slow", 0.5), ("idle", 0.0), ("shadowed", 0.0)]


def test_slow_rule_is_ordered_after_equally_selective_fast_rule(spark):
    is_rejected = F.col("id") % 2 == 0
    expensive_expr = F.aggregate(
        F.sequence(F.col("id"), F.lit(20_000)), F.lit(""), lambda acc, _: F.md5(acc)
    )
    predicates = {
        "a slow one": (expensive_expr != "") & is_rejected,
        "the quick one": is_rejected,
    }
    first, second = quality.estimate_rules(spark.range(100), predicates)
    assert (first.rule, first.rejection, second.rejection) == (
        "the quick one",
        0.5,
        0.0,
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    predicates = {
        "first": F.col("id") >= 0,
        "second": F.raise_error("evaluated").isNull(),
    }
    assert_rows_equal(
        spark.range(2).select(quality.cascade_rules(predicates, list(predicates))),
        [("first",)] * 2,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (None, CLEAN_TEXT),
        (7, CLEAN_TEXT),
        (7, CLEAN_TEXT),
        (8, generate_text(2, 50_000)),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS), *valid_rows]),
        "n_words",
        "failed",
    )
    expected_df = with_conflicting_columns(
        create_docs_df(spark, valid_rows), "n_words", "failed"
    )
    assert_rows_equal(quality.drop_low_quality(docs_df), expected_df)
    assert quality.drop_low_quality(create_docs_df(spark, [])).isEmpty()
