"""The word-count model (multinomial naive Bayes) and its training.

With N training documents, V distinct tokens and K classes, a class with Ny documents, Ty token occurrences and C
occurrences of a token has::

    logprior = ln((Ny + m/K) / (N + m))        loglik = ln((C + m/V) / (Ty + m))

The smoothing strength m is 1 unless it is being tuned. A document has full weight in each of its classes but counts
once in N, and a document with no class still contributes to N and V, so the priors need not sum to 1.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, log, posexplode, size, try_divide

from wordodds.classes import NEWS_CLASSES, normalize_classes
from wordodds.functions.arrays import elementwise, lit_array
from wordodds.functions.labels import class_names, class_index, multi_hot_encode
from wordodds.operators.counting import (
    DOCUMENT_SENTINEL,
    merge_counts,
    count_tokens,
    materialize_counts,
)
from wordodds.operators.documents import occurrences
from wordodds.operators.lookup import LookupTable, prune_to_keys, upsert
from wordodds.storage.local import create_local_dataframe
from wordodds.storage.scratch import Store, materialize


class UnusableModelError(ValueError):
    """The model has no vocabulary or a negative statistic, so it cannot score anything."""


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches the maximum number of iterations before meeting its tolerance."""


@dataclass(frozen=True)
class ModelStatistics:
    """Per-class and corpus-level model statistics, whose size does not grow with the corpus."""

    classes: Sequence[str]
    class_docs: Sequence[float]
    class_tokens: Sequence[float]
    n_docs: int
    vocab_size: int
    smoothing: float = 1.0

    @property
    def is_usable(self) -> bool:
        """Whether the vocabulary is non-empty and all statistics are non-negative, as scoring requires."""
        return (
            self.vocab_size > 0
            and min(self.n_docs, *self.class_docs, *self.class_tokens) >= 0
        )

    def require_usable(self) -> None:
        """Raise `UnusableModelError` unless the model can be used for scoring."""
        if not self.is_usable:
            raise UnusableModelError(
                f"a model needs at least one token and no negative statistic, but has {self}"
            )

    def log_priors(self) -> list[float]:
        """Return the smoothed log prior of each class."""
        pseudo_count = self.smoothing / len(self.classes)
        return [
            math.log((doc_count + pseudo_count) / (self.n_docs + self.smoothing))
            for doc_count in self.class_docs
        ]

    def unseen_log_likelihoods(self) -> list[float]:
        """Return each class's log-likelihood for a token not seen in that class."""
        self.require_usable()
        return [
            math.log(self.smoothing / self.vocab_size / (token_count + self.smoothing))
            for token_count in self.class_tokens
        ]

    def log_likelihoods(self) -> Column:
        """Return an array column of per-class log-likelihoods, computed from each token's ``counts``."""
        width = len(self.classes)
        return elementwise(
            "ln((counts[{i}] + {pseudo_count}) / {smoothed_tokens})",
            width,
            pseudo_count=[self.smoothing / max(self.vocab_size, 1)] * width,
            smoothed_tokens=[
                token_count + self.smoothing for token_count in self.class_tokens
            ],
        )


def explode_by_class(
    df: DataFrame, classes: Sequence[str], **array_cols: str
) -> DataFrame:
    """Explode per-class arrays into one row per ``class``. Each keyword maps an output column to its source array."""
    exploded = df.select(
        "*", posexplode(class_names(classes)).alias("position", "class")
    )
    element_exprs = (
        f"{array_col}[position] AS {name}" for name, array_col in array_cols.items()
    )
    return exploded.selectExpr("* EXCEPT (position)", *element_exprs)


@dataclass(frozen=True)
class Model:
    """A count table with one count per class for the whole vocabulary, and the statistics that go with it."""

    table: LookupTable
    statistics: ModelStatistics

    @property
    def classes(self) -> Sequence[str]:
        """The class names, in byte order."""
        return self.statistics.classes

    def with_smoothing(self, strength: float) -> "Model":
        """Return a copy with a different smoothing strength, such as the best value from a parameter sweep."""
        if strength <= 0:
            raise ValueError(f"the smoothing strength must be positive, not {strength}")
        return replace(
            self, statistics=replace(self.statistics, smoothing=float(strength))
        )

    def for_documents(self, documents: DataFrame) -> "Model":
        """Return a copy pruned for scoring only ``documents``. Useful for a small batch and a large vocabulary."""
        return replace(self, table=prune_to_keys(self.table, occurrences(documents)))

    def term_counts(self) -> DataFrame:
        """Return one row per ``class`` and ``token`` with a positive occurrence count ``n``."""
        return (
            explode_by_class(self.table.rows, self.classes, n="counts")
            .filter("n > 0")
            .select("class", "token", "n")
        )

    def class_statistics(self) -> DataFrame:
        """Return one row per ``class`` with its ``class_docs`` and ``class_tokens``."""
        rows = zip(
            self.classes, self.statistics.class_docs, self.statistics.class_tokens
        )
        return create_local_dataframe(
            self.table.rows.sparkSession,
            rows,
            "class string, class_docs bigint, class_tokens bigint",
        )

    def with_statistics(self, df: DataFrame) -> DataFrame:
        """Add ``class_docs``, ``class_tokens``, ``n_docs`` and ``vocab_size``. Requires a ``class`` column."""
        index = class_index("class", self.classes)
        return df.withColumns(
            {
                "class_docs": lit_array(self.statistics.class_docs)[index],
                "class_tokens": lit_array(self.statistics.class_tokens)[index],
                "n_docs": lit(self.statistics.n_docs).cast("bigint"),
                "vocab_size": lit(self.statistics.vocab_size).cast("bigint"),
            }
        )

    def with_estimates(self, df: DataFrame) -> DataFrame:
        """Add the model statistics, ``loglik`` and ``logprior``. Requires a ``class`` column and a count ``n``."""
        m = float(self.statistics.smoothing)
        return self.with_statistics(df).withColumns(
            {
                "loglik": log(
                    (col("n") + try_divide(lit(m), "vocab_size"))
                    / (col("class_tokens") + m)
                ),
                "logprior": lit_array(self.statistics.log_priors())[
                    class_index("class", self.classes)
                ],
            }
        )

    def require_whole_vocabulary(self) -> None:
        """Raise `ValueError` unless the table holds the full vocabulary, which is required for adding counts."""
        if self.table.n_rows != self.statistics.vocab_size:
            raise ValueError(
                "this model does not hold its whole vocabulary, so counts cannot be added to it"
            )

    def counts_plus(self, deltas: DataFrame) -> DataFrame:
        """Return the sum of the model's count table, including the sentinel row, and the ``deltas`` count table."""
        self.require_whole_vocabulary()
        sentinel_row = self.table.rows.sparkSession.range(1, numPartitions=1).select(
            lit(DOCUMENT_SENTINEL).alias("token"),
            lit(self.statistics.n_docs).alias("total"),
            lit_array(self.statistics.class_docs).alias("counts"),
        )
        return upsert(
            self.table,
            sentinel_row.unionByName(deltas),
            lambda counts: merge_counts(counts, len(self.classes)),
        )


def count_by_class(
    documents: DataFrame, classes: Sequence[str], **options: Sequence
) -> DataFrame:
    """Build the per-class count table for labelled documents. ``options`` are forwarded to `count_tokens`."""
    return count_tokens(
        documents, multi_hot_encode("labels", classes), len(classes), **options
    )


def model_from_counts(
    counts: DataFrame, classes: Sequence[str], store: Store = materialize
) -> Model:
    """Build a model by materializing a per-class count table and deriving its statistics."""
    materialized = materialize_counts(counts, len(classes), store)
    statistics = ModelStatistics(
        classes,
        materialized.group_docs,
        materialized.group_tokens,
        materialized.n_docs,
        materialized.table.n_rows,
    )
    return Model(materialized.table, statistics)


def train(
    documents: DataFrame,
    classes: Sequence[str] = NEWS_CLASSES,
    *,
    allow_empty: bool = False,
) -> Model:
    """Train a model on documents with ``labels`` and ``tokens``. An empty vocabulary raises unless ``allow_empty``."""
    classes = normalize_classes(classes)
    model = model_from_counts(count_by_class(documents, classes), classes)
    if not allow_empty:
        model.statistics.require_usable()
    return model


def class_statistics(documents: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute ``class_docs``, ``class_tokens``, ``n_docs`` and ``logprior`` per ``class`` without shuffling tokens."""
    width = len(classes)
    totals = documents.select(
        multi_hot_encode("labels", classes).alias("member"),
        size("tokens").alias("n_tokens"),
    ).agg(
        expr("count(*) AS n_docs"),
        elementwise("nvl(sum(member[{i}]), 0)", width).alias("docs"),
        elementwise("nvl(sum(member[{i}] * n_tokens), 0)", width).alias("tokens"),
    )
    logprior = log((col("class_docs") + 1 / width) / (col("n_docs") + 1))
    return explode_by_class(
        totals, classes, class_docs="docs", class_tokens="tokens"
    ).select(
        "class", "class_docs", "class_tokens", "n_docs", logprior.alias("logprior")
    )


def model_to_dataframe(model: Model) -> DataFrame:
    """Flatten the model into a table of term counts and statistics. Classes with no tokens get an empty-token row."""
    placeholder_rows = (
        model.class_statistics()
        .filter("class_tokens = 0")
        .selectExpr("class", "'' AS token", "0L AS n")
    )
    return model.with_statistics(model.term_counts().unionByName(placeholder_rows))


def compare_counts(before: Model, after: Model) -> DataFrame:
    """Return ``n_before`` and ``n_after`` for every ``class`` and ``token`` in either model. Missing counts are 0."""
    old_counts = before.table.rows.selectExpr("token", "counts old")
    new_counts = after.table.rows.selectExpr("token", "counts new")
    comparison = explode_by_class(
        old_counts.join(new_counts, "token", "full"),
        after.classes,
        n_before="old",
        n_after="new",
    )
    return comparison.select("class", "token", "n_before", "n_after").fillna(0)


def likelihood_table(model: Model) -> DataFrame:
    """Return ``n`` and ``loglik`` per ``class`` and vocabulary ``token``. The empty token represents unseen tokens."""
    model.statistics.require_usable()
    counts = model.table.rows
    unseen_row = create_local_dataframe(
        counts.sparkSession,
        [("", [0] * len(model.classes))],
        "token string, counts array<bigint>",
    )
    with_logliks = (
        counts.select("token", "counts")
        .union(unseen_row)
        .withColumn("logliks", model.statistics.log_likelihoods())
    )
    return explode_by_class(
        with_logliks, model.classes, n="counts", loglik="logliks"
    ).select("class", "token", "n", "loglik")
