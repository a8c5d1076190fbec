"""Score and classify documents.

A document's score for a class is the log prior plus one log-likelihood per token occurrence. It is computed as::

    logprior + n_tokens * loglik of an unseen token + sum over occurrences of ln(1 + C * V / m)

so each occurrence is looked up once for all classes, and out-of-vocabulary tokens add nothing to the final sum.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, posexplode, when

from wordodds.functions.arrays import array_literal, elementwise
from wordodds.functions.labels import class_names, class_index
from wordodds.functions.scores import argmax, argsort_desc, softmax
from wordodds.operators.documents import term_frequencies
from wordodds.operators.lookup import LookupTable, lookup_join, sum_token_weights
from wordodds.operators.model import Model, ModelStatistics, explode_by_class

# Smaller probabilities are reported as 0.
SMALLEST_PROBABILITY = 1e-12


@dataclass(frozen=True)
class LinearScorer:
    """A scorer that computes ``bias + n_tokens * per_token + the sum of the tokens' weights``."""

    weights: LookupTable
    per_token: Sequence[float]
    bias: Sequence[float]

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``n_tokens`` and ``scores``. Documents without tokens are dropped."""
        bias = array_literal(self.bias)
        per_token = array_literal(self.per_token)
        scores = expr(
            f"transform(sums, (weight, i) -> {bias}[i] + n_tokens * {per_token}[i] + weight)"
        )
        return (
            sum_token_weights(documents, self.weights)
            .withColumn("scores", scores)
            .drop("sums")
        )


def word_count_scorer(
    table: LookupTable, models: Sequence[ModelStatistics]
) -> LinearScorer:
    """Build a scorer for one or more models whose per-class counts are concatenated in the table's ``counts``."""
    per_token = [value for model in models for value in model.unseen_log_likelihoods()]
    bias = [value for model in models for value in model.log_priors()]
    scale = [
        model.vocab_size / model.smoothing for model in models for _ in model.classes
    ]
    # Most counts are 0, and skipping their logarithms saves most of the work.
    weights = expr(
        f"transform(counts, (n, i) -> if(n = 0, 0D, log1p(n * {array_literal(scale)}[i])))"
    )
    return LinearScorer(
        table.select(weights.alias("weights"), width=len(scale)), per_token, bias
    )


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Replace ``tokens`` with ``n_tokens`` and per-class ``scores``. Documents without tokens are dropped."""
    return word_count_scorer(model.table, [model.statistics]).score(documents)


def predict(scored: DataFrame, classes: Sequence[str] | Column) -> DataFrame:
    """Add ``prediction``, the class with the highest score, and its ``score``. Ties go to the first class."""
    names = classes if isinstance(classes, Column) else class_names(classes)
    return (
        scored.withColumn("best", argmax("scores"))
        .withColumns({"prediction": get(names, "best"), "score": get("scores", "best")})
        .drop("best")
    )


def classify(documents: DataFrame, model: Model) -> DataFrame:
    """Replace ``tokens`` with ``prediction`` and ``score``. Documents without tokens are dropped."""
    return predict(score(documents, model), model.classes).drop("n_tokens", "scores")


def class_scores(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Explode ``scores`` into one row per document and ``class``, with its ``score``."""
    return explode_by_class(scored, classes, score="scores").drop("n_tokens", "scores")


def best_class(scores: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Reduce rows of ``class`` and ``score`` to one ``prediction`` and ``score`` per document.

    All other columns form the document key. A class with several rows uses its highest score, and a class with no rows
    is ignored.
    """
    classes = sorted(classes)
    key_cols = [name for name in scores.columns if name not in ("class", "score")]
    scored = (
        scores.withColumn("position", class_index("class", classes))
        .groupBy(*key_cols)
        .agg(
            elementwise("max(if(position = {i}, score, NULL))", len(classes)).alias(
                "scores"
            )
        )
    )
    return predict(scored, classes).drop("scores")


def class_probabilities(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the normalized ``probability`` and 1-based rank (``place``) for each ``doc_id`` and ``class``."""
    ranked = scored.select(
        "doc_id", softmax("scores").alias("probabilities"), "scores"
    ).select("*", posexplode(argsort_desc("scores")).alias("rank", "position"))
    probability = get("probabilities", "position")
    return ranked.select(
        "doc_id",
        get(class_names(classes), "position").alias("class"),
        when(probability < SMALLEST_PROBABILITY, 0.0)
        .otherwise(probability)
        .alias("probability"),
        expr("rank + 1 AS place"),
    )


def lookup_counts(documents: DataFrame, model: Model) -> DataFrame:
    """Return ``tf`` and the training ``counts`` per document and distinct ``token``. Unseen tokens get zero counts."""
    width = len(model.classes)
    joined = lookup_join(
        documents, model.table.select("counts", width=width), term_frequencies
    )
    return joined.withColumn("counts", expr(f"nvl(counts, array_repeat(0L, {width}))"))


def token_log_likelihoods(documents: DataFrame, model: Model) -> DataFrame:
    """Return the smoothed ``loglik`` and its inputs for each document, distinct token and class."""
    model.statistics.require_usable()
    class_counts = explode_by_class(
        lookup_counts(documents, model), model.classes, n="counts"
    )
    return model.with_estimates(class_counts).select(
        *documents.drop("tokens").columns,
        "token",
        "class",
        "tf",
        "n",
        "class_tokens",
        "vocab_size",
        "loglik",
    )
