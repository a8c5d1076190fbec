"""Token counting for multiple document groups in a single scan and shuffle.

A *count table* has one row per ``token`` with ``total``, its occurrences in all documents, and ``counts``, its
occurrences in each group. The groups are usually the classes. Map-side partial aggregation means that even the most
frequent token shuffles only one row per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wordodds.functions.arrays import elementwise
from wordodds.operators.lookup import LookupTable, materialize_with_metrics
from wordodds.storage.scratch import Store, materialize

# The tokenizer never emits an empty token. One is appended to each document, so its row holds the document counts.
DOCUMENT_SENTINEL = ""
IS_SENTINEL = f"token = '{DOCUMENT_SENTINEL}'"
IS_TOKEN = f"token <> '{DOCUMENT_SENTINEL}'"


def marked_occurrences(documents: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per ``token`` occurrence, plus one sentinel row per document."""
    return documents.selectExpr(
        "*", f"explode(array_append(tokens, '{DOCUMENT_SENTINEL}')) AS token"
    ).drop("tokens")


def count_tokens(
    documents: DataFrame,
    weights: Column,
    width: int,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Build the count table for ``documents``, including the document sentinel row.

    ``weights`` is an array of the document's weight in each of ``width`` groups. ``by`` lists additional grouping
    columns and ``also`` lists additional aggregates.
    """
    return (
        marked_occurrences(documents.withColumn("weights", weights))
        .groupBy("token", *by)
        .agg(
            expr("count(*) AS total"),
            elementwise("sum(weights[{i}])", width).alias("counts"),
            *also,
        )
    )


def merge_counts(counts: DataFrame, width: int) -> DataFrame:
    """Sum a union of count tables into one row per token."""
    sums = elementwise("sum(counts[{i}])", width)
    return counts.groupBy("token").agg(
        expr("sum(total) AS total"), sums.alias("counts")
    )


@dataclass(frozen=True)
class MaterializedCounts:
    """A materialized count table, excluding the sentinel row, and its totals."""

    table: LookupTable
    n_docs: int
    group_docs: Sequence[float]
    group_tokens: Sequence[float]
    group_vocab: Sequence[int]


def materialize_counts(
    counts: DataFrame, width: int, store: Store = materialize, n_vocabularies: int = 0
) -> MaterializedCounts:
    """Materialize a count table and compute each group's document and token totals in the same pass.

    Vocabulary sizes are also computed for the first ``n_vocabularies`` groups.
    """
    table, metrics = materialize_with_metrics(
        counts,
        "token",
        width + 1,
        lambda df: store(df.filter(IS_TOKEN)),
        n_docs=expr(f"max(if({IS_SENTINEL}, total, NULL))"),
        group_docs=expr(f"max(if({IS_SENTINEL}, counts, NULL))"),
        group_tokens=elementwise(
            f"nvl(sum(if({IS_TOKEN}, counts[{{i}}], 0)), 0)", width
        ),
        group_vocab=elementwise(
            f"nvl(sum(if({IS_TOKEN} AND counts[{{i}}] > 0, 1, 0)), 0)", n_vocabularies
        ),
    )
    if metrics["group_docs"] is None:
        return MaterializedCounts(
            table, **metrics | {"n_docs": 0, "group_docs": [0] * width}
        )
    return MaterializedCounts(replace(table, n_rows=table.n_rows - 1), **metrics)


def corpus_size(documents: DataFrame) -> DataFrame:
    """Return a single row with ``n_docs``, ``n_tokens`` and ``vocab_size`` (the exact distinct token count)."""
    return (
        marked_occurrences(documents)
        .groupBy("token")
        .count()
        .selectExpr(
            f"nvl(sum(count) FILTER (WHERE {IS_SENTINEL}), 0) AS n_docs",
            f"nvl(sum(count) FILTER (WHERE {IS_TOKEN}), 0) AS n_tokens",
            f"count_if({IS_TOKEN}) AS vocab_size",
        )
    )
