"""Weak supervision: estimate labeling function reliabilities and train a span classifier on the weighted votes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from wordodds.llm.pii.labelers import (
    NUM_FEATURE_BUCKETS,
    FEATURES_PER_SPAN,
    LABELERS,
    find_candidates,
    build_feature_matrix,
    build_vote_matrix,
)
from wordodds.llm.support.arrays import matrix_to_list_array
from wordodds.llm.support.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    text_or_empty,
)
from wordodds.storage import scratch

MAX_TRAINING_SPANS = 20_000

# Prior accuracy of each labeling function, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
# Soft label for a candidate on which every labeling function abstains.
UNSUPPORTED_LABEL = 0.1
# L2 regularization strength. As the weights shrink to zero, predictions depend on the votes alone.
REGULARIZATION = 4.0

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100_000


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy, excluding abstentions, from vote pattern counts.

    Uses expectation-maximization (Dawid and Skene, 1979): compute each pattern's posterior from the reliabilities,
    then update each reliability from the function's agreement with those posteriors, until convergence.
    """
    reliabilities = np.full(patterns.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posteriors = _sigmoid(patterns @ _log_odds(reliabilities))
        expected_correct = (counts * posteriors) @ (patterns > 0) + (
            counts * (1 - posteriors)
        ) @ (patterns < 0)
        updated = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (patterns != 0) + PRIOR_VOTES
        )
        if np.abs(updated - reliabilities).max() < _TOLERANCE:
            return updated
        reliabilities = updated
    raise RuntimeError("the labelers' reliabilities did not converge")


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression with one weight per feature bucket, combined with the reliabilities of the `LABELERS`."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def probabilities(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each span's PII probability, combining the feature log-odds with the weighted votes."""
        return _sigmoid(
            self.weights[features].sum(axis=1) + votes @ _log_odds(self.reliabilities)
        )


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize the regularized cross-entropy by accelerated gradient descent, with a stable step size per weight."""

    def sum_by_bucket(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(values, FEATURES_PER_SPAN), NUM_FEATURE_BUCKETS
        )

    curvatures = (
        sum_by_bucket(np.full(len(labels), FEATURES_PER_SPAN / 4)) + REGULARIZATION
    )
    weights = lookahead = np.zeros(NUM_FEATURE_BUCKETS)
    for iteration in range(_MAX_ITERATIONS):
        step = (
            sum_by_bucket(_sigmoid(lookahead[features].sum(axis=1)) - labels)
            + REGULARIZATION * lookahead
        ) / curvatures
        previous_weights = weights
        weights = lookahead - step
        if np.abs(step).max() < 100 * _TOLERANCE:
            return weights
        lookahead = weights + iteration / (iteration + 3) * (weights - previous_weights)
    raise RuntimeError("the span classifier did not converge")


def train_classifier(
    votes: np.ndarray, features: np.ndarray, reliabilities: np.ndarray
) -> SpanClassifier:
    """Fit the logistic regression to soft labels derived from the weighted votes.

    The features are words and shapes, not votes, so the model generalizes to spans that no labeling function covers.
    """
    labels = np.where(
        votes.any(axis=1), _sigmoid(votes @ _log_odds(reliabilities)), UNSUPPORTED_LABEL
    )
    return SpanClassifier(reliabilities, _fit_weights(features, labels))


def _label_candidate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        spans = find_candidates(batch["text"])
        yield matrix_to_list_array(build_vote_matrix(spans)), matrix_to_list_array(
            build_feature_matrix(spans)
        )


def _column_to_matrix(table: pa.Table, column: str, width: int) -> np.ndarray:
    return np.array(table[column].to_pylist(), np.int32).reshape(-1, width)


def learn_span_classifier(
    docs: DataFrame,
    text_col: str = "text",
    max_training_spans: int = MAX_TRAINING_SPANS,
) -> SpanClassifier:
    """Apply the labeling functions to every candidate in the corpus and train a span classifier from their votes.

    Candidates are deduplicated on votes and features, so duplicate pages carry no extra weight. Reliabilities are
    estimated from all distinct candidates, aggregated by vote pattern. Only the classifier is fitted on a hash-based
    sample of at most ``max_training_spans``. With no candidates, it reduces to a majority vote.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    with scratch.scope(docs.sparkSession):
        spans = map_partitions(
            texts, _label_candidate_spans, "votes array<tinyint>, features array<int>"
        )
        spans = scratch.materialize(spans.distinct())
        patterns = (
            spans.groupBy("votes")
            .count()
            .orderBy("votes")
            .limit(3 ** len(LABELERS))
            .toArrow()
        )
        counts = patterns["count"].to_numpy()

        sample_key = pmod(xxhash64("votes", "features"), lit(1 << 52)) / (1 << 52)
        sampled_spans = spans.filter(
            sample_key * int(counts.sum()) < max_training_spans
        )
        sample = (
            sampled_spans.orderBy(sample_key, "votes", "features")
            .limit(max_training_spans)
            .toArrow()
        )
    reliabilities = estimate_reliabilities(
        _column_to_matrix(patterns, "votes", len(LABELERS)), counts
    )
    votes = _column_to_matrix(sample, "votes", len(LABELERS))
    features = _column_to_matrix(sample, "features", FEATURES_PER_SPAN)
    return train_classifier(votes, features, reliabilities)
