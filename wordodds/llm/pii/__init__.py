"""PII detection and redaction using weak supervision: noisy labeling functions instead of hand-labelled examples."""

from wordodds.llm.pii.detection import find_personal_data, redact
from wordodds.llm.pii.kinds import BASE_KINDS
from wordodds.llm.pii.learning import SpanClassifier, learn_span_classifier

__all__ = [
    "BASE_KINDS",
    "SpanClassifier",
    "find_personal_data",
    "learn_span_classifier",
    "redact",
]
