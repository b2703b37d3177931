"""Detect and redact PII using candidate generation and gradient-boosted trees.

Email addresses, IP addresses, card numbers and international phone numbers that match a strict rule
are always accepted. In addition, high-recall patterns generate many overlapping candidate spans.
Boosted trees score each on its format and context, and thresholds tuned on held-out labels decide
which are redacted. Texts are processed independently, so the corpus is read once with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from footfall.llm import pii_spans
from footfall.llm.boosting import BoostedTrees
from footfall.llm.columns import limit_arrow_batch_size
from footfall.llm.pii_examples import LABEL_TYPE, generate_synthetic_examples
from footfall.llm.pii_spans import PII_KINDS, Span
from footfall.sources.folders import materialize

SPANS_TYPE = pa.list_(pa.struct([*LABEL_TYPE, pa.field("probability", pa.float64())]))
CANDIDATES_SCHEMA = pa.schema(
    {"key": pa.int64(), "held_out": pa.bool_(), "kind": pa.string()}
    | {"features": pa.list_(pa.float64()), "label": pa.bool_()}
)

# Maximum number of candidates scored at once, regardless of how many a single text produces.
SCORING_BATCH_SIZE = 20_000


def choose_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float, least: float
) -> float:
    """Return the lowest threshold at or above ``least`` that meets the target ``precision``."""
    for threshold in np.linspace(least, 1, 50, endpoint=False):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated boosted-tree classifier with a decision threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def _likely(self, texts: Sequence[str]) -> list[list[Span]]:
        accepted = [[] for _ in texts]
        candidates = (
            (i, s)
            for i, text in enumerate(texts)
            for s in pii_spans.find_candidate_spans(text)
        )
        while batch := list(islice(candidates, SCORING_BATCH_SIZE)):
            features = np.array(
                [pii_spans.features(texts[i], span) for i, span in batch], float
            )
            for (i, span), probability in zip(
                batch, self.trees.probabilities(features).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[i].append(span._replace(probability=probability))
        return accepted

    def spans(self, texts: Sequence[str]) -> Iterator[list[Span]]:
        """Yield each text's strict matches plus its highest-scoring non-overlapping candidates."""
        for text, candidates in zip(texts, self._likely(texts)):
            selected, covered = [], np.zeros(len(text), bool)
            candidates.sort(
                key=lambda span: (-span.probability, span.start - span.end, span.start)
            )
            for span in [*pii_spans.find_strict_spans(text), *candidates]:
                if span.probability is None or not covered[span.start : span.end].any():
                    selected.append(span)
                    covered[span.start : span.end] = True
            yield sorted(
                selected, key=lambda span: (span.start, PII_KINDS.index(span.kind))
            )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans, key in zip(*batch.to_pydict().values()):
            true_spans = {
                Span(s["kind"], s["start"], s["end"]) for s in filter(None, spans or ())
            }
            for index, span in enumerate(pii_spans.find_candidate_spans(text or "")):
                row = {
                    "key": (key >> 1) + index,
                    "held_out": key % 3 == 0,
                    "kind": span.kind,
                }
                row |= {
                    "features": pii_spans.features(text, span),
                    "label": span in true_spans,
                }
                rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, CANDIDATES_SCHEMA)


def train_detector(
    labelled: DataFrame,
    precision: float = 0.95,
    min_probability: float = 0.5,
    max_candidates: int = 100_000,
) -> PiiDetector:
    """Train a detector on texts with ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Candidates and features are computed in Spark. Up to ``max_candidates`` are sampled by text hash
    and collected to the driver. Two thirds of the texts train the trees. The held-out third is used
    to calibrate them and to find the lowest threshold per kind that meets ``precision``.
    """
    candidates = labelled.select(
        "text", "spans", F.xxhash64("text").alias("key")
    ).mapInArrow(_label_candidates, from_arrow_schema(CANDIDATES_SCHEMA))
    sample = candidates.orderBy("key").limit(max_candidates).toArrow()
    labels, held_out, kinds = (
        sample[name].to_numpy() for name in ("label", "held_out", "kind")
    )
    if len(set(zip(labels, held_out))) < 4:
        raise ValueError("too few labelled texts: true and false candidates are needed")
    features = np.stack(sample["features"].to_numpy())
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    trees = trees.calibrated(features[held_out], labels[held_out])

    def tune_threshold(mask: np.ndarray) -> float:
        probabilities = trees.probabilities(features[mask])
        return choose_threshold(probabilities, labels[mask], precision, min_probability)

    return PiiDetector(
        trees, {kind: tune_threshold(held_out & (kinds == kind)) for kind in PII_KINDS}
    )


def default_detector(spark: SparkSession) -> PiiDetector:
    """Train a deterministic, corpus-independent detector on synthetic examples."""
    # Materialize first: two Python operators in one task would double the Python workers on every
    # executor.
    return train_detector(materialize(generate_synthetic_examples(spark), "examples"))


def _map_detected_spans(
    detector: PiiDetector,
    map_fn: Callable[[str, list[Span]], object],
    return_type: pa.DataType,
) -> Column:
    """Apply ``map_fn`` to each text and its detected spans, returning null if it has none."""

    def process_batch(texts: pa.Array) -> pa.Array:
        indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, pii_spans.PREFILTER_PATTERN)
        )
        results = [None] * len(texts)
        filtered_texts = texts.take(indices).to_pylist()
        for i, text, spans in zip(
            indices.to_pylist(), filtered_texts, detector.spans(filtered_texts)
        ):
            results[i] = map_fn(text, spans) if spans else None
        return pa.array(results, return_type)

    return F.arrow_udf(process_batch, from_arrow_type(return_type))("text")


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``spans``, each with ``kind``, ``start``, ``end`` (code points) and ``probability``.

    The probability is null for strict matches. Spans are sorted by start, then by ``PII_KINDS``
    order; only strict matches of different kinds can overlap. Texts are never truncated, and null
    or empty texts have no spans. Rows are processed independently, so duplicates get identical
    spans. An existing ``spans`` column is overwritten and all others are preserved. Empty input
    produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    detected = _map_detected_spans(
        detector, lambda _, spans: [span._asdict() for span in spans], SPANS_TYPE
    )
    return docs.withColumn("spans", F.coalesce(detected, F.array()))


def masked(text: str, spans: Sequence[Span]) -> str:
    """Replace each span in ``text`` with a tag such as ``[EMAIL]``; overlapping spans share one."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in ``text`` with tags. Nulls and texts with no detected PII are unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "text", F.coalesce(_map_detected_spans(detector, masked, pa.string()), "text")
    )
