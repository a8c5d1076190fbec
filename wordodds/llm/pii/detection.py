"""Apply a PII span classifier to a corpus without a shuffle. All rows are preserved, including duplicates."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from wordodds.llm.pii.kinds import BASE_KINDS, CLASSIFIER_KINDS
from wordodds.llm.pii.labelers import (
    find_candidates,
    build_feature_matrix,
    build_vote_matrix,
)
from wordodds.llm.pii.learning import SpanClassifier
from wordodds.llm.support.tasks import Columns, text_or_empty, with_computed_columns

MIN_PROBABILITY = 0.7

_KIND_ORDER = {
    kind.name: index for index, kind in enumerate(BASE_KINDS + CLASSIFIER_KINDS)
}
_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, is_base: boolean, probability: double>>"


class PiiSpan(NamedTuple):
    """A PII span covering the code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int
    is_base: bool
    probability: float


def _resolve_overlaps(spans: list[PiiSpan]) -> Iterator[PiiSpan]:
    """Yield all base spans, then the rest by descending probability, skipping those that overlap a selected span."""
    covered = bytearray(max(span.end for span in spans))
    for span in sorted(
        spans, key=lambda span: (not span.is_base, -span.probability, span.start)
    ):
        if span.is_base or not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            yield span


def detect_spans(
    texts: pa.Array, classifier: SpanClassifier, min_probability: float
) -> list[list[PiiSpan]]:
    """Return the PII spans of each text, sorted by kind and then by start offset."""
    candidates = find_candidates(texts)
    probabilities = classifier.probabilities(
        build_vote_matrix(candidates), build_feature_matrix(candidates)
    ).tolist()
    accepted = (
        (
            candidate.row,
            PiiSpan(
                candidate.kind.name,
                candidate.start,
                candidate.end,
                candidate.is_base,
                probability,
            ),
        )
        for candidate, probability in zip(candidates, probabilities)
        if candidate.is_base or probability >= min_probability
    )
    spans_by_row = [[] for _ in range(len(texts))]
    for row, pairs in groupby(accepted, key=lambda pair: pair[0]):
        spans = _resolve_overlaps([span for _, span in pairs])
        spans_by_row[row] = sorted(
            spans, key=lambda span: (_KIND_ORDER[span.kind], span.start)
        )
    return spans_by_row


def _replace_with_placeholders(text: str, spans: Sequence[PiiSpan]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    text: str = "text",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add a ``spans`` column with the PII detected in the full text, replacing any existing column of that name.

    Base spans (valid email addresses, IP addresses, card numbers and international phone numbers) are always reported
    and may overlap. Other spans must reach ``min_probability`` and never overlap another span; ties in probability go
    to the earliest span. A null or empty text has no spans.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)
    return with_computed_columns(
        docs,
        text_or_empty(text),
        lambda texts: [
            detect_spans(texts, broadcast_classifier.value, min_probability)
        ],
        _SPANS_SCHEMA,
    )


def redact(
    docs: DataFrame,
    classifier: SpanClassifier,
    text: str = "text",
    length: str | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    The set of columns is unchanged. Overlapping spans share the first span's placeholder. Rows whose text is null or
    has no spans are left as is. In redacted rows, the column named by ``length``, if any, is set to the new text length.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    def redact_batch(texts: pa.Array) -> Columns:
        spans_by_row = detect_spans(texts, broadcast_classifier.value, min_probability)
        return [
            [
                _replace_with_placeholders(texts[row].as_py(), spans) if spans else None
                for row, spans in enumerate(spans_by_row)
            ]
        ]

    df = docs.select(struct("*").alias("doc"), col(text).alias("original"))
    df = with_computed_columns(
        df, text_or_empty("original"), redact_batch, "redacted string"
    )
    redacted_doc = col("doc").withField(text, col("redacted"))
    if length:
        redacted_doc = redacted_doc.withField(
            length, F.length("redacted").cast("bigint")
        )
    return df.select(
        when(col("redacted").isNull(), col("doc")).otherwise(redacted_doc).alias("doc")
    ).select("doc.*")
