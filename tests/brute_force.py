"""Pure-Python reference implementation of the model, for expected results that cannot be expressed in SQL."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow.parquet as pq

from wordodds import NEWS_CLASSES
from wordodds.sources.tables import table_path


class TokenizedDocument(NamedTuple):
    doc_id: int
    labels: str
    tokens: list[str]


def tokens(body: str | None) -> list[str]:
    words = (
        re.sub("[^A-Za-z0-9_]", "", word)
        for word in re.split("[ \t\n\x0b\f\r]", body or "")
    )
    return [word for word in words if word]


def read_documents(data_dir: str, table: str) -> list[TokenizedDocument]:
    rows = pq.read_table(table_path(data_dir, table)).to_pylist()
    parsed_rows = (
        (row["doc_id"], *row["line"].split("\t", 1))
        for row in rows
        if "\t" in (row["line"] or "")
    )
    return [
        TokenizedDocument(doc_id, labels, tokens(body))
        for doc_id, labels, body in parsed_rows
    ]


def softmax(scores: Sequence[float]) -> list[float]:
    exp_scores = [math.exp(score - max(scores)) for score in scores]
    return [exp_score / sum(exp_scores) for exp_score in exp_scores]


class ReferenceModel:
    """Reference naive Bayes model. ``soft_labels`` maps document ids to class weights that override their labels."""

    def __init__(
        self,
        documents: Sequence[TokenizedDocument],
        soft_labels: Mapping[int, Sequence[float]] | None = None,
    ):
        self.n_docs = len(documents)
        self.vocabulary = {token for document in documents for token in document.tokens}
        self.class_docs = Counter()
        self.counts = {label: Counter() for label in NEWS_CLASSES}
        for document in documents:
            weights = (soft_labels or {}).get(document.doc_id) or [
                label in document.labels for label in NEWS_CLASSES
            ]
            for label, weight in zip(NEWS_CLASSES, weights):
                if weight:
                    self.class_docs[label] += weight
                    self.counts[label].update(
                        {
                            token: n * weight
                            for token, n in Counter(document.tokens).items()
                        }
                    )
        self.class_tokens = {
            label: counts.total() for label, counts in self.counts.items()
        }

    def scores(self, document: TokenizedDocument) -> list[float]:
        def likelihood(label: str, token: str) -> float:
            return (self.counts[label][token] + 1 / len(self.vocabulary)) / (
                self.class_tokens[label] + 1
            )

        return [
            math.log((self.class_docs[label] + 1 / 4) / (self.n_docs + 1))
            + math.fsum(math.log(likelihood(label, token)) for token in document.tokens)
            for label in NEWS_CLASSES
        ]

    def predict(self, document: TokenizedDocument) -> tuple[str, float]:
        return min(
            zip(NEWS_CLASSES, self.scores(document)),
            key=lambda pair: (-round(pair[1], 6), pair[0]),
        )

    def marked(
        self, documents: Iterable[TokenizedDocument]
    ) -> list[tuple[int, str, float, bool]]:
        """Return ``(doc_id, prediction, score, is_correct)`` for every document that has tokens."""
        predictions = (
            (document, *self.predict(document))
            for document in documents
            if document.tokens
        )
        return [
            (document.doc_id, label, score, label in document.labels)
            for document, label, score in predictions
        ]
