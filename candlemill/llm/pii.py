"""Detection and redaction of personally identifiable information (PII).

Four strict patterns produce the base spans, which are always redacted. High-recall generators produce additional,
overlapping candidates. Boosted trees score each candidate on its format and context, the margins are calibrated
on a holdout set, and a threshold per kind selects which candidates are also redacted.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from candlemill.llm.batches import (
    SLICE_ROWS,
    Batches,
    map_batches,
    numbers,
    apply_text_udf,
    to_batches,
)
from candlemill.llm.boosting import BoostedTrees, fit_boosted_trees, fit_calibration
from candlemill.llm.frames import lot, store, text_column, unwrap
from candlemill.llm.ordinal import sigmoid
from candlemill.llm.pii_examples import SPANS_TYPE
from candlemill.llm.pii_spans import (
    ADDED_KINDS,
    PREFILTER_PATTERN,
    Span,
    base_spans,
    candidate_spans,
    extract_span_features,
    span_order,
)
from candlemill.llm.words import decode

_CANDIDATE_SCHEMA = pa.schema(
    {
        "lot": pa.float64(),
        "kind": pa.string(),
        "features": pa.list_(pa.float32()),
        "true": pa.bool_(),
    }
)
_DETECTION_SCHEMA = pa.schema(
    {"base_spans": SPANS_TYPE, "spans": SPANS_TYPE, "redacted": pa.string()}
)
_CALIBRATION_FRACTION = 0.25


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, their calibration parameters, and the minimum probability for redaction per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def accepted(self, text: str) -> list[Span]:
        """Return the candidates that meet their threshold: most probable first, then longest, then earliest."""
        candidates, ranked = candidate_spans(text), []
        while spans := list(islice(candidates, SLICE_ROWS)):
            margins = self.trees.margins(
                np.array(
                    [extract_span_features(text, span) for span in spans], np.float32
                )
            )
            for span, prob in zip(
                spans, sigmoid(self.slope * margins + self.intercept)
            ):
                if prob >= self.thresholds[span.kind]:
                    ranked.append(
                        (-prob, span.start - span.end, span_order(span), span)
                    )
        return [span for *_, span in sorted(ranked)]


def fit_span_model(
    examples: DataFrame, max_candidates: int = 30_000, precision: float = 0.99
) -> SpanModel | None:
    """Fit a model on rows of ``text`` and all its PII ``spans``, or return None if there are too few candidates.

    A candidate is positive if an annotated span has the same kind, start and end. Texts are sampled by hash, up to
    ``max_candidates`` candidates. A quarter is held out to calibrate the trees and to raise each kind's
    threshold from 0.5 until the accepted candidates reach the target ``precision``.
    """
    texts = examples.select(
        lot("text").alias("lot"), text_column().alias("text"), "spans"
    ).filter("text IS NOT NULL")
    labeled = map_batches(
        texts,
        lambda batches: to_batches(_label_candidates(batches), _CANDIDATE_SCHEMA),
        _CANDIDATE_SCHEMA,
    )
    candidates = store(labeled, "candidates")
    sampled = candidates.filter(
        col("lot") < 2 * max_candidates / max(candidates.count(), 1)
    )
    table = sampled.orderBy(*_CANDIDATE_SCHEMA.names).limit(max_candidates).toArrow()
    sample_keys, kinds, labels = (
        numbers(table[name]) for name in ("lot", "kind", "true")
    )
    is_holdout = sample_keys < sample_keys.max(initial=0) * _CALIBRATION_FRACTION
    if not is_holdout.any():
        return None

    features = numbers(pc.list_flatten(table["features"])).reshape(len(table), -1)
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = fit_calibration(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = [
        threshold_for_precision(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in ADDED_KINDS
    ]
    return SpanModel(trees, slope, intercept, dict(zip(ADDED_KINDS, thresholds)))


def threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 at which the accepted examples reach the target ``precision``."""
    for threshold in [
        0.5,
        *np.nextafter(np.sort(probs[~labels & (probs >= 0.5)]), np.inf),
    ]:
        label_counts = Counter(labels[probs >= threshold])
        if label_counts[True] >= precision * label_counts.total():
            break
    return float(threshold)


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Scan each full text for PII and add ``base_spans``, all ``spans`` and the ``redacted`` text to ``docs``.

    A span is a kind and a code point range ``[start, end)``; spans are sorted by start, then kind.
    Base spans of different kinds may overlap. A span added by the model never overlaps another: conflicts go to the
    most probable, then the longest, then the earliest. Without a model, only base spans are returned. In
    ``redacted``, each run of overlapping spans is replaced by the first span's kind in brackets.

    Null or empty text has no spans and is returned unchanged. Rows are processed independently.
    """
    detections = apply_text_udf(
        docs.sparkSession, partial(_detect_and_redact, model=model), _DETECTION_SCHEMA
    )
    wrapped = docs.select(struct("*").alias("row"), detections.alias("found"))
    redacted = coalesce("found.redacted", col("row.text").cast("string"))
    return unwrap(
        wrapped,
        base_spans=col("found.base_spans"),
        spans=col("found.spans"),
        redacted=redacted,
    )


def _label_candidates(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for sample_key, text, spans in zip(
            batch["lot"].to_pylist(), decode(batch["text"]), batch["spans"].to_pylist()
        ):
            gold_spans = {Span(**span) for span in spans or () if span}
            yield from (
                (
                    sample_key,
                    span.kind,
                    extract_span_features(text, span),
                    span in gold_spans,
                )
                for span in candidate_spans(text)
            )


def _detect_and_redact(texts: pa.Array, model: SpanModel | None) -> list:
    base = [[]] * len(texts)
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    rows = np.flatnonzero(numbers(pc.match_substring_regex(texts, PREFILTER_PATTERN)))
    for row, text in zip(rows, decode(texts.take(rows))):
        base[row] = base_spans(text)
        spans[row] = _add_non_overlapping_spans(
            base[row], model.accepted(text) if model else [], len(text)
        )
        redacted[row] = _redact(text, spans[row]) if spans[row] else None
    return [base, spans, redacted]


def _add_non_overlapping_spans(
    base: list[Span], accepted: list[Span], text_length: int
) -> list[Span]:
    covered, spans = np.zeros(text_length, bool), []
    for i, span in enumerate(base + accepted):
        if i < len(base) or not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            spans.append(span)
    return sorted(spans, key=span_order)


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
