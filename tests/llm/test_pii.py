"""Test rule-based PII spans against regexes, and the model on held-out and hand-written texts."""

from __future__ import annotations

import re
import time
from random import Random

import numpy as np
import pytest

from footfall.llm import pii, pii_spans
from footfall.llm.boosting import BoostedTrees
from footfall.llm.pii_examples import example, generate_synthetic_examples
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

# All addresses, numbers and credentials in this file are synthetic test data.
PII_REDACTION_CASES = {
    "😀 write to a.b+c@mail.example.org.": "😀 write to [EMAIL].",
    "seen from 203.0.113.7 today": "seen from [IP] today",
    "paid with 4111 1111 1111 1111, thanks": "paid with [CARD], thanks",
    "ring +1 (202) 555-0143 at noon": "ring [PHONE] at noon",
    "root@192.0.2.1 logged in": "[EMAIL] logged in",
    "Reach the desk on (202) 555-0143 after lunch": "Reach the desk on [PHONE] after lunch",
    "Room 12 202-555-0143 is the line": "Room 12 [PHONE] is the line",
    "My phone is 2025550143.": "My phone is [PHONE].",
    "Her form says 219-09-9999 in box two": "Her form says [NATIONAL_ID] in box two",
    "Wire it to DE89 3704 0044 0532 0130 00 please": "Wire it to [IBAN] please",
    "He was born on 14.03.1985 in a village": "He was born on [BIRTH_DATE] in a village",
    "ask jane [at] example [dot] com about it": "ask [EMAIL] about it",
    "requests came from 2001:db8::8a2e:73 all night": "requests came from [IP] all night",
    'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    "Your order 2025550143 has shipped",
    "The article was published on 14.03.1985 in spring",
    "see commit 9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c for details",
    "The war of 1914-1918 ended, and by 12:30:45 all had left",
    "ISBN 978-3-161-48410-0 and version 10.4.21 of the book",
    "The city has 3.645.000 people and 999.1.1.1 is no address",
    "a number such as 4111111111111112 fails its check",
    "We met at noon.then we left, as documented at example.com in 2021",
]


def find_expected_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        digits = extract_digits(value)
        return (
            sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, m, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *m.span()) for kind, m, is_valid in matches if is_valid(m[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def detector(spark):
    return pii.default_detector(spark)


def test_strict_spans_match_reference_regexes_and_are_never_dropped(detector):
    rng = Random(0)
    fragments = [
        *"0123456789",
        *"...  -+@()ab\n😀٣",
        "255",
        "256",
        "0000",
        "4111",
        "+49",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(4_000)]
    strict_spans = [
        [span[:3] for span in spans if span.probability is None]
        for spans in detector.spans(texts)
    ]
    assert strict_spans == [find_expected_spans(text) for text in texts]
    assert {span[0] for spans in strict_spans for span in spans} == set(
        pii_spans.STRICT_RULES
    )


def test_text_rejected_by_prefilter_has_no_spans_or_candidates():
    rng = Random(1)
    fragments = [
        "ab",
        "é",
        " ",
        ".",
        "-",
        ":",
        " at ",
        " AT ",
        "(at)",
        " dot ",
        "[DOT]",
        "ABCDEFGH",
    ]
    texts = ("".join(rng.choices(fragments, k=7)) for _ in range(50_000))
    for text in texts:
        if not re.search(pii_spans.PREFILTER_PATTERN, text):
            assert not [
                *pii_spans.find_strict_spans(text),
                *pii_spans.find_candidate_spans(text),
            ], text


def test_redacts_pii_and_preserves_similar_non_pii(spark, detector):
    docs_df = create_docs_df(spark, enumerate([*PII_REDACTION_CASES, *NON_PII_TEXTS]))
    assert_rows_equal(
        pii.redact(docs_df, detector),
        list(enumerate([*PII_REDACTION_CASES.values(), *NON_PII_TEXTS])),
    )


def test_precision_recall_and_calibration_on_held_out_examples(detector):
    examples = [example(seed) for seed in range(1_000_000, 1_003_000)]
    true_spans = {
        (i, *span.values()) for i, row in enumerate(examples) for span in row["spans"]
    }
    texts = [row["text"] for row in examples]
    detected_spans = [
        (i, span) for i, spans in enumerate(detector.spans(texts)) for span in spans
    ]
    model_spans = {(i, *span[:3]) for i, span in detected_spans if span.probability}
    assert len(model_spans & true_spans) >= 0.95 * len(model_spans)
    assert len(
        {(i, *span[:3]) for i, span in detected_spans} & true_spans
    ) >= 0.95 * len(true_spans)

    candidates = [
        (i, span)
        for i, text in enumerate(texts)
        for span in pii_spans.find_candidate_spans(text)
    ]
    features = np.array(
        [pii_spans.features(texts[i], span) for i, span in candidates], float
    )
    probabilities = detector.trees.probabilities(features)
    labels = np.array([(i, *span[:3]) in true_spans for i, span in candidates])
    assert labels.sum() >= 0.99 * len(true_spans) and labels.mean() < 0.4
    bin_residuals = np.bincount((probabilities * 5).astype(int), probabilities - labels)
    assert np.abs(bin_residuals).sum() / len(labels) < 0.01


def test_calibrated_trees_recover_feature_interaction_and_noise_rate():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (9_000, 3)).astype(float)
    clean_labels = (features[:, 0] > 2) != (features[:, 1] > 6)
    noisy_labels = clean_labels != (rng.random(9_000) < 0.1)
    model = BoostedTrees.fit(features[:3_000], noisy_labels[:3_000], trees=20, depth=2)
    probabilities = model.calibrated(
        features[3_000:6_000], noisy_labels[3_000:6_000]
    ).probabilities(features)
    assert (
        np.abs(probabilities - np.where(clean_labels, 0.9, 0.1))[6_000:].mean() < 0.04
    )


def test_threshold_increases_to_meet_target_precision():
    probabilities = np.array([0.2, 0.555, 0.655, 0.9])
    labels = np.array([True, True, False, True])
    assert pii.choose_threshold(probabilities, labels, precision=0.6, least=0.5) == 0.5
    assert pii.choose_threshold(
        probabilities, labels, precision=0.9, least=0.5
    ) == pytest.approx(0.66)


@pytest.mark.parametrize("unit", ["a", "1", "a.", "+", "A", "a@", ":", "x at "])
def test_detection_takes_linear_time_on_repetitive_input(detector, unit):
    start = time.process_time()
    list(detector.spans([unit * 200_000 + " 7"]))
    assert time.process_time() - start < 10


def test_handles_edge_case_rows_and_conflicting_columns(spark, detector):
    long_text = generate_text(0, 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "a@b.cd")] * 2,
        (9, f"{long_text} a@b.cd"),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows), "spans")
    detected_df = pii.detect_pii(docs_df, detector)
    assert_rows_equal(detected_df.drop("spans"), docs_df.drop("spans"))
    assert detected_df.where("size(spans) = 0").count() == len(EDGE_CASE_TEXTS)
    trailing_span = (9, "email", len(long_text) + 1, len(long_text) + 7, None)
    assert_rows_equal(
        detected_df.selectExpr("doc_id", "inline(spans)"),
        [trailing_span, *[(None, "email", 0, 6, None)] * 2],
    )
    unchanged_df = (
        pii.redact(docs_df, detector).where("doc_id < 9").select("doc_id", "text")
    )
    assert_rows_equal(unchanged_df, list(enumerate(EDGE_CASE_TEXTS)))
    assert pii.redact(create_docs_df(spark, []), detector).isEmpty()


def test_training_requires_labelled_examples(spark):
    with pytest.raises(ValueError, match="too few labelled"):
        pii.train_detector(generate_synthetic_examples(spark, rows=0))
